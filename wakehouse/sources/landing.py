"""The landing area where ships upload their files, laid out as ROOT/BUCKET/KEY.

Listing, reading and archiving are separate steps over DataFrames of file names, and all three run on executors.
Spark's built-in file readers would read files before the registry can filter them out, skip empty files, read
a very large file in a single task, and fail a whole batch if one enqueued file is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakehouse.session import (
    ARROW_BATCH_BYTES,
    core_count,
    configure_session,
    create_small_dataframe,
)
from wakehouse.sources.folders import Folder
from wakehouse.sources.object_store import ARCHIVE_FOLDER, ObjectStore
from wakehouse.sources.scratch import checkpoint

DEFAULT_BUCKET = "telemetry"
LISTING = (
    "bucket_name string, file_key string, size_bytes bigint, modified_at timestamp"
)

# Matches paths that Spark's readers treat as hidden or still being copied.
_HIDDEN_PATH = r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)"
_ARROW_BATCH_ROWS = 10_000


class LandingArea:
    """Files uploaded by ships that have not been archived yet.

    With `encoded=True`, each file is stored under its URL-encoded key in a hash-sharded folder. This supports file
    systems that cannot represent every object key as a path, such as both `a` and `a/b`, or a key with a colon.
    """

    def __init__(self, spark: SparkSession, path: str, encoded: bool = False):
        self.spark = configure_session(spark)
        self.root = Folder(spark, path)
        self.store = ObjectStore(self.root.uri, encoded)

    def listing(self) -> DataFrame:
        """Return one LISTING row per file without reading it, parallelizing by ship and then by each ship's entries."""
        folders = [name for name in self.root.subfolders() if name != ARCHIVE_FOLDER]
        buckets = [(self.store.original_name(name), "", None, None) for name in folders]
        entries_df = create_small_dataframe(self.spark, buckets, LISTING)
        for _level in ("bucket", "ship"):
            expanded_df = _map_rows_in_arrow(
                entries_df, self.store.open_folders, LISTING
            )
            entries_df = expanded_df.repartition(core_count(self.spark), "file_key")
        return _map_rows_in_arrow(
            entries_df, partial(self.store.open_folders, recursive=True), LISTING
        )

    def visible_files(self) -> DataFrame:
        """Return the `listing` without empty or hidden files, which may be in-progress uploads."""
        files_df = self.listing().where(F.col("size_bytes") > 0)
        is_hidden = F.concat_ws("/", "bucket_name", "file_key").rlike(_HIDDEN_PATH)
        return files_df if self.store.encoded else files_df.where(~is_hidden)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Open each file by `bucket_name` and `file_key`, adding `size_bytes`, or `error_text` on failure."""
        return _map_rows_in_arrow(
            keys_df,
            self.store.look_up,
            f"{keys_df.schema.toDDL()}, size_bytes bigint, error_text string",
        )

    def read_texts(self, files_df: DataFrame) -> DataFrame:
        """Read each listed file into `file_text`, or set `error_text` on failure. Each file must fit in one value."""
        contents_df = _map_rows_in_arrow(
            files_df,
            self.store.read,
            f"{files_df.schema.toDDL()}, content binary, error_text string",
        )
        return contents_df.withColumn(
            "file_text", F.make_valid_utf8(F.col("content").cast("string"))
        ).drop("content")

    def read_blocks(
        self, files_df: DataFrame, block_bytes: int, num_partitions: int
    ) -> DataFrame:
        """Read each listed file as one row per block, with `block_no` and `content`, or `error_text` on failure."""
        last_block = F.floor(F.col("size_bytes") / block_bytes)
        block_no = F.explode(F.sequence(F.lit(0), last_block)).alias("block_no")
        blocks_df = files_df.select("bucket_name", "file_key", block_no).repartition(
            num_partitions, "file_key", "block_no"
        )
        read = partial(self.store.read, block_bytes=block_bytes)
        return _map_rows_in_arrow(
            blocks_df,
            read,
            f"{blocks_df.schema.toDDL()}, content binary, error_text string",
        )

    def archive(self, files_df: DataFrame) -> DataFrame:
        """Move files to a new archive folder, deleting nothing. Return those that failed to move, with the error."""
        folder = (
            f"{ARCHIVE_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
        )
        move = partial(self.store.move, folder=folder)
        failed_df = _map_rows_in_arrow(
            files_df.select("bucket_name", "file_key"),
            move,
            "file_key string, error_text string",
        )
        return checkpoint(failed_df)


def _map_rows_in_arrow(
    rows: DataFrame, operation: Callable[[list[dict]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Run an ObjectStore operation on the executors, emitting its output in Arrow batches of bounded size.

    The buffer is flushed before a row would push it over the limit, so an oversized row gets its own batch.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in operation(batch.to_pylist()):
                row_bytes = len(row.get("content") or b"")
                if buffer and (
                    buffer_bytes + row_bytes > ARROW_BATCH_BYTES
                    or len(buffer) >= _ARROW_BATCH_ROWS
                ):
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
                buffer.append(row)
                buffer_bytes += row_bytes
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
