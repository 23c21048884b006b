"""Core table definitions: schemas and storage layouts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_upload_time
from wakehouse.functions.times import HOUR, WEEK, time_bucket_index

OTHER_PARTITION = -1


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the expression that derives it from each row."""

    column: str
    rule: Callable[[], Column]

    def value(self) -> Column:
        """Return the partition value expression, falling back to OTHER_PARTITION when the rule evaluates to null."""
        return F.coalesce(self.rule().cast("int"), F.lit(OTHER_PARTITION))


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema (column names and SQL types), and storage layout.

    `partitioning` determines a row's partition directory. `sub_partitioning` clusters rows within a partition without
    adding directories: it is stored as an extra sort column, enabling data skipping with Parquet statistics.
    `write_key` is the column used to detect write conflicts: concurrent writers cannot both insert the same value.
    `max_rows_per_file` keeps readers from loading too many very large rows at once; 0 means unlimited.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    sub_partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    write_key: str | None = None
    max_rows_per_file: int = 0

    @classmethod
    def shaped_like(cls, name: str, rows: DataFrame) -> Table:
        """Create an unpartitioned table definition from a DataFrame's schema."""
        return cls(name, dict(rows.dtypes))

    @property
    def divisions(self) -> list[Partitioning]:
        """The partition and sub-partition specs, omitting any that are unset."""
        return [spec for spec in (self.partitioning, self.sub_partitioning) if spec]

    @property
    def stored_order(self) -> list[str]:
        """The columns that define the sort order within each data file."""
        return [*(spec.column for spec in self.divisions), *self.sort_by]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for `DataFrameReader.schema`."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


def weekly_partitioning(partition_col: str, timestamp_col: str) -> Partitioning:
    """Partition by seven-day intervals of a timestamp column.

    Rows arrive up to nine days late, so daily partitions would spread each small load across ten files.
    Rows are sorted within each partition, so Parquet statistics provide finer-grained data skipping.
    """
    return Partitioning(partition_col, lambda: time_bucket_index(timestamp_col, WEEK))


def weeks_between(start: datetime, end: datetime | None = None) -> range:
    """Return the `weekly_partitioning` values covering `start` to `end` inclusive, open-ended if `end` is None."""
    return range(
        int(start.timestamp() // WEEK),
        int(end.timestamp() // WEEK) + 1 if end else 1 << 31,
    )


MEASUREMENTS = Table(
    "measurements",
    {
        "file_key": "string",
        "measurement": "string",
        "source_id": "string",
        "event_ts": "timestamp",
        "date": "date",
        "latitude": "double",
        "longitude": "double",
        "speed_knots": "double",
        "recorded_at": "timestamp",
    },
    weekly_partitioning("event_week", "event_ts"),
    sort_by=("event_ts", "source_id"),
)

# Label for measurement directories written by the loader. Their source files were registered together with their rows,
# and each row's date is within one day of its event timestamp. Neither is assumed for rows from other writers.
LOADER_LABEL = "loaded"

LEGACY_MEASUREMENTS = Table(
    "legacy_measurements",
    {
        name: sql_type
        for name, sql_type in MEASUREMENTS.columns.items()
        if name != "file_key"
    },
)

BY_UPLOAD_WEEK = Partitioning(
    "upload_week", lambda: time_bucket_index(key_upload_time(F.col("file_key")), WEEK)
)
BY_UPLOAD_HOUR = Partitioning(
    "upload_hour", lambda: time_bucket_index(key_upload_time(F.col("file_key")), HOUR)
)

REGISTRY = Table(
    "processed_files",
    {"file_key": "string"},
    BY_UPLOAD_WEEK,
    BY_UPLOAD_HOUR,
    write_key="file_key",
)

QUARANTINE = Table(
    "quarantined_inputs",
    {
        "file_key": "string",
        "reason": "string",
        "raw_text": "string",
        "first_seen": "timestamp",
    },
    BY_UPLOAD_WEEK,
    BY_UPLOAD_HOUR,
    write_key="file_key",
)

# Binary chunks of quarantined files too large for a single value. `reference` matches the quarantine row's raw_text.
QUARANTINED_PARTS = Table(
    "quarantined_parts",
    {
        "file_key": "string",
        "reference": "string",
        "block_no": "bigint",
        "content": "binary",
        "first_seen": "timestamp",
    },
    BY_UPLOAD_WEEK,
    max_rows_per_file=16,
)

LANDING_FILES = Table(
    "landing_files",
    {
        "file_key": "string",
        "bucket_name": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
        "file_text": "string",
    },
)

# Metadata-only projection of LANDING_FILES, since landing zone reports do not need the file contents.
LANDING_LISTING = Table(
    LANDING_FILES.name,
    {
        name: sql_type
        for name, sql_type in LANDING_FILES.columns.items()
        if name != "file_text"
    },
)

FILE_MESSAGES = Table(
    "file_messages",
    {
        "message_id": "bigint",
        "enqueued_at": "timestamp",
        "message_json": "string",
        "retry_count": "int",
    },
    weekly_partitioning("queue_week", "enqueued_at"),
    sort_by=("enqueued_at",),
    write_key="message_id",
)

FILE_ATTEMPTS = Table(
    "file_attempts",
    {
        "attempt_id": "bigint",
        "message_id": "bigint",
        "worker_id": "string",
        "file_key": "string",
        "retry_count": "int",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "error_text": "string",
    },
    weekly_partitioning("start_week", "started_at"),
)

RAW_RECORD_KEY = ("file_key", "record_no")

RAW_RECORDS = Table(
    "raw_records",
    {
        "file_key": "string",
        "record_no": "int",
        "source_id": "string",
        "measurement": "string",
        "timestamp_text": "string",
        "values_json": "string",
        "loaded_at": "timestamp",
    },
)

CORE_TABLES = (
    MEASUREMENTS,
    REGISTRY,
    QUARANTINE,
    FILE_MESSAGES,
    FILE_ATTEMPTS,
    RAW_RECORDS,
)
