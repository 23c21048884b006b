"""Stream the backlog of pending files in a landing area.

A file stream over the landing area itself would collect every file name on the driver, on each poll and again
for each batch. Instead, executors list the files and write the listing to Parquet pages of one batch each, so
the file stream only has to track the pages.
"""

from __future__ import annotations

import math
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.sources.folders import NO_SUCCESS_MARKER, Folder
from wakehouse.sources.landing import LISTING, LandingArea
from wakehouse.sources.scratch import ScratchSpace


class Backlog:
    """A folder of pages of LISTING rows. Pages persist across restarts so that processing can resume."""

    def __init__(self, landing: LandingArea, path: str, files_per_page: int):
        if files_per_page < 1:
            raise ValueError("a page must hold at least one file")
        self.spark = landing.spark
        self.landing = landing
        self.files_per_page = files_per_page
        self.root = Folder(self.spark, path)
        self.root.create()
        self._one_change_at_a_time = Lock()

    def add_new_files(self) -> None:
        """List the landing area and write pages for visible files that are not already in the backlog."""
        with self._one_change_at_a_time, ScratchSpace(self.spark) as scratch:
            known_df = self.spark.read.schema(LISTING).parquet(
                self.root.uri, recursiveFileLookup=True
            )
            new_df, metrics = scratch.keep_and_measure(
                self.landing.visible_files().join(
                    known_df, known_df.columns, "left_anti"
                )
            )
            if metrics["rows"]:
                writer = _partition_by_page(
                    new_df, metrics["rows"], self.files_per_page
                ).write.options(**NO_SUCCESS_MARKER)
                writer.parquet(self.root.path(self.root.reserve("listing-")))

    def stream(self) -> DataFrame:
        """Stream LISTING rows, one page per micro-batch, with the page name in a `page` column."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True, maxFilesPerTrigger=1
        )
        pages_df = reader.schema(LISTING).parquet(self.root.uri)
        return pages_df.withColumn(
            "page", F.substring_index("_metadata.file_path", "/", -2)
        )

    def strike_off(self, page: str) -> None:
        """Delete a fully processed page, but only if this process wrote it."""
        with self._one_change_at_a_time:
            self.root.discard(page)


def _partition_by_page(scan_df: DataFrame, row_count: int, page_size: int) -> DataFrame:
    """Repartition a Parquet scan so that every partition except the last has exactly `page_size` rows."""
    if row_count <= page_size:
        return scan_df.coalesce(1)
    indexed_df = scan_df.selectExpr(
        "*", "_metadata.file_name AS part", "_metadata.row_index AS place"
    )
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        indexed_df.groupBy("part")
        .count()
        .select("part", F.zeroifnull(F.sum("count").over(window)).alias("start"))
    )
    page_no = F.expr(f"int((start + place) DIV {page_size})")
    return (
        indexed_df.join(offsets_df, "part")
        .repartitionById(math.ceil(row_count / page_size), page_no)
        .select(*scan_df.columns)
    )
