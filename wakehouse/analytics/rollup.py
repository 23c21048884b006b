"""Incrementally maintained daily rollup per ship."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Transaction
from wakehouse.tables import MEASUREMENTS, Partitioning, Table

# Store sums and counts instead of averages, because averages are not additive.
DAILY_ROLLUP = Table(
    "daily_rollup",
    {
        "date": "date",
        "source_id": "string",
        "records": "bigint",
        "speed_count": "bigint",
        "speed_sum": "double",
        "min_speed": "double",
        "max_speed": "double",
        "last_seen": "timestamp",
    },
    Partitioning("week_no", lambda: F.floor(F.unix_date("date") / 7)),
    sort_by=("date", "source_id"),
)

# Functions that merge partial aggregates for the same day and ship.
_ROLLUP_AGGREGATES = {
    "records": F.sum,
    "speed_count": F.sum,
    "speed_sum": F.sum,
    "min_speed": F.min,
    "max_speed": F.max,
    "last_seen": F.max,
}

_PROCESSED_VERSION_KEY = "daily_rollup_version"


def advance_rollup(tx: Transaction, source: Table = MEASUREMENTS) -> int:
    """Merge newly appended rows from a table in the same warehouse into the rollup, and return their count.

    New rows are identified by commit version rather than event time, and only their folders are read. The processed
    version is committed with the rollup, so reruns are idempotent. Late-arriving rows update their original dates,
    and only affected weekly partitions are rewritten. If existing source rows changed, the rollup is fully rebuilt.
    """
    processed_version = tx.base.marks.get(_PROCESSED_VERSION_KEY)
    new_folders = (
        None
        if processed_version is None
        else tx.base.appended_since(processed_version, source)
    )
    if new_folders == []:
        return 0
    rows = (
        tx.base.read(source)
        if new_folders is None
        else tx.base.read_folders(source, new_folders)
    )
    speed = F.col("speed_knots")
    partials = rows.where(F.isnotnull("date")).withColumns(
        {
            "records": F.lit(1),
            "speed_count": speed.isNotNull().cast("int"),
            "speed_sum": speed,
            "min_speed": speed,
            "max_speed": speed,
            "last_seen": F.col("event_ts"),
        }
    )

    with ScratchSpace(tx.base.spark) as scratch:
        increment, stats = scratch.keep_and_measure(
            _merge_totals(partials),
            records=F.sum("records"),
            weeks=F.collect_set(DAILY_ROLLUP.partitioning.value()),
        )
        if new_folders is None:
            tx.replace(DAILY_ROLLUP, increment)
        else:
            tx.update(
                DAILY_ROLLUP,
                stats["weeks"],
                lambda existing: _merge_totals(existing.unionByName(increment)),
            )
    tx.marks[_PROCESSED_VERSION_KEY] = tx.base.version
    return stats["records"] or 0


def read_rollup(snapshot: Snapshot) -> DataFrame:
    """Read the record count, speed statistics and latest event time for each ship and date."""
    avg_speed = F.try_divide("speed_sum", "speed_count").alias("avg_speed")
    return snapshot.read(DAILY_ROLLUP).select(
        "date", "source_id", "records", avg_speed, "min_speed", "max_speed", "last_seen"
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("date", "source_id").agg(
        *(agg(name).alias(name) for name, agg in _ROLLUP_AGGREGATES.items())
    )
