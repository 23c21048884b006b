"""Load landing files into the warehouse exactly once.

Each batch of files is read and validated once. Its rows, registry entries and quarantine entries are then
committed in a single transaction, and only after that are its files archived from the landing area. As a
result, crashes, redeliveries and concurrent workers can neither lose nor duplicate records.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.ingest.batch import (
    DUPLICATE,
    FileBatch,
    LoadReport,
    BatchListing,
    is_rejected,
)
from wakehouse.ingest.bronze import payload_columns
from wakehouse.ingest.merge import event_weeks
from wakehouse.ingest.quarantine import rejected_text
from wakehouse.ingest.records import (
    LANDED_FILE_KEY,
    OK,
    READ_FILE_COLUMNS,
    ReadLimits,
    file_verdicts,
    read_landing_records,
)
from wakehouse.ingest.sensors import validate_as_gps, is_loadable
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import run_concurrently
from wakehouse.sources.landing import LandingArea
from wakehouse.sources.object_store import format_error
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Warehouse, WriteRefused
from wakehouse.tables import MEASUREMENTS, REGISTRY

log = logging.getLogger(__name__)

_HASH_BITS = 64
_READING_COLUMNS = [
    name for name in MEASUREMENTS.columns if name not in ("file_key", "recorded_at")
]


@dataclass(frozen=True)
class Loader:
    """Loads files from a landing area into a warehouse, creating any missing tables.

    The measurements table has only the GPS columns. With `keep_raw`, every record is also written to the bronze
    layer with its full payload, from which tables for other sensor types can be built.
    """

    landing: LandingArea
    warehouse: Warehouse
    keep_raw: bool = False
    limits: ReadLimits = ReadLimits()

    def load(self, listing: DataFrame | None = None) -> LoadReport:
        """Load the listed files (all landing files by default) as one batch, then archive the processed files."""
        listing = self.landing.listing() if listing is None else listing
        with ScratchSpace(self.warehouse.spark) as scratch:
            batch = self.read(listing, self.warehouse.snapshot(), scratch)
            report = self.warehouse.transact(batch.write)
            if report.offered_files:
                batch.clear_landing()
        log.info("%s", report)
        return report

    def try_each(
        self, listing: DataFrame, snapshot: Snapshot, scratch: ScratchSpace
    ) -> DataFrame:
        """Load files like `load`, but isolate and report read, write and archive failures per file.

        Returns rows of `file_key` with the `verdict` for a written file or the `error_text` for a failure.
        """
        batch = self.read(listing, snapshot, scratch)
        failures = [
            batch.outcomes.where(F.isnotnull("error_text")),
            *self._write_around_failures(batch),
        ]
        failed = union_by_name(
            *(files.select("file_key", "error_text") for files in failures)
        )
        written = (
            batch.only(lambda rows: rows.join(failed, "file_key", "left_anti"))
            if failures[1:]
            else batch
        )
        return union_by_name(
            written.readable.select("file_key", "verdict"),
            failed,
            written.clear_landing(),
        )

    def read(
        self, listing: DataFrame, snapshot: Snapshot, scratch: ScratchSpace
    ) -> FileBatch:
        """Parse and validate the listed files. Files already registered in `snapshot` are not opened."""
        batch_listing = BatchListing.of(listing, scratch)
        if not batch_listing.volume.files:
            empty = batch_listing.files.withColumn("verdict", F.lit(OK))
            return FileBatch(
                self.landing,
                scratch,
                snapshot,
                batch_listing,
                records=empty,
                outcomes=empty,
            )

        registered = batch_listing.entries_in(snapshot, REGISTRY)
        new_files = batch_listing.files.join(registered, "file_key", "left_anti")
        duplicate_files = batch_listing.files.join(registered, "file_key", "left_semi")

        raw_columns = (
            ["record_no", "timestamp_text", *payload_columns()] if self.keep_raw else []
        )
        records, blocks = read_landing_records(
            self.landing, new_files, batch_listing.volume, self.limits
        )
        validated = validate_as_gps(records).select(
            *READ_FILE_COLUMNS,
            "file_fault",
            "names_seen",
            "fault",
            rejected_text(),
            *_READING_COLUMNS,
            *raw_columns,
        )
        records, metrics = scratch.keep_and_measure(
            union_by_name(
                validated,
                duplicate_files.select(
                    *LANDED_FILE_KEY, F.lit(DUPLICATE).alias("file_fault")
                ),
            ),
            weeks=event_weeks(),
            loadable=F.count_if(is_loadable()),
            faults=F.count_if(~is_loadable()),
        )
        return FileBatch(
            self.landing,
            scratch,
            snapshot,
            batch_listing,
            records,
            self._outcomes(records, batch_listing, scratch),
            blocks,
            loadable_records=metrics["loadable"],
            has_faults=metrics["faults"] > 0,
            event_weeks=metrics["weeks"],
            keep_raw=self.keep_raw,
        )

    def _outcomes(
        self, records: DataFrame, batch_listing: BatchListing, scratch: ScratchSpace
    ) -> DataFrame:
        """Return each file's status. The few rejected files are re-read to avoid materializing every file's text."""
        if self.limits.tasks(self.landing.spark, batch_listing.volume) == 1:
            records = records.coalesce(1)
        needs_text = is_rejected() & F.expr("error_text IS NULL AND in_blocks IS FALSE")
        statuses = file_verdicts(records, is_loadable(), READ_FILE_COLUMNS)
        statuses, metrics = scratch.keep_and_measure(
            statuses, rejected=F.count_if(needs_text)
        )
        without_text = statuses.where(~needs_text).withColumn(
            "file_text", F.lit(None).cast("string")
        )
        if not metrics["rejected"]:
            return without_text
        rejected = batch_listing.spread(statuses.where(needs_text).drop("error_text"))
        return union_by_name(
            without_text, scratch.keep(self.landing.read_texts(rejected))
        )

    def _write_around_failures(
        self, batch: FileBatch, depth: int = 0
    ) -> list[DataFrame]:
        """Write as many of the batch's files as possible, and return the failed files with their `error_text`.

        If the error does not identify the failing files, the batch is bisected to isolate them. If even an empty
        write fails, the problem is with the warehouse rather than a file, and the error is raised.
        """
        try:
            log.info("%s", self.warehouse.transact(batch.write))
            return []
        except WriteRefused as write_error:
            failed_files = write_error.files.join(
                batch.readable, "file_key", "left_semi"
            )
            if failed_files.isEmpty():
                raise
            remaining = batch.only(
                lambda rows: rows.join(failed_files, "file_key", "left_anti")
            )
            return [failed_files, *self._write_around_failures(remaining, depth)]
        except Exception as error:
            if not depth:
                self._write_nothing()
            if batch.readable.count() <= 1 or depth == _HASH_BITS:
                return [
                    batch.readable.withColumn("error_text", F.lit(format_error(error)))
                ]
        hash_bit = F.getbit(F.xxhash64("file_key"), F.lit(depth))
        sub_batches = [
            batch.only(methodcaller("where", hash_bit == bit)) for bit in (0, 1)
        ]
        sub_batches = [
            sub_batch for sub_batch in sub_batches if not sub_batch.readable.isEmpty()
        ]
        return [
            files
            for sub_batch in sub_batches
            for files in self._write_around_failures(sub_batch, depth + 1)
        ]

    def _write_nothing(self) -> None:
        tx = self.warehouse.begin()
        for table in (MEASUREMENTS, REGISTRY):
            tx.append(table, tx.base.read_folders(table, []))


def load_landing(
    spark: SparkSession, landing_path: str, warehouse_path: str, encoded: bool = False
) -> LoadReport:
    """Load all files from `landing_path` into the warehouse at `warehouse_path`."""
    return Loader(
        LandingArea(spark, landing_path, encoded), Warehouse(spark, warehouse_path)
    ).load()


def load_concurrently(
    landing: LandingArea, warehouse_path: str, listings: Sequence[DataFrame]
) -> list[LoadReport]:
    """Run one worker per listing concurrently. Listings may overlap.

    Workers share only the warehouse tables, so they could equally run as separate applications.
    """
    spark = landing.spark
    workers = [
        partial(Loader(landing, Warehouse(spark, warehouse_path)).load, listing)
        for listing in listings
    ]
    return run_concurrently(spark, workers)
