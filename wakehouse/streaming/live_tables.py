"""Tables maintained incrementally from a stream of measurements.

Ship data can arrive days late and ship clocks can jump by years, so these streams use no watermark. Spark's state
would grow unbounded without one, so each micro-batch is aggregated and merged directly into the target table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakehouse.analytics.cards import latest_positions
from wakehouse.functions.times import DAY, HOUR, time_bucket_index, slot_start
from wakehouse.operators.intervals import merge_spans, aggregate_slot_spans
from wakehouse.sources.changes import ChangeFeedReader
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Transaction, Warehouse
from wakehouse.streaming.runner import (
    Source,
    start_stream,
    start_upserts,
    transact_once,
)
from wakehouse.tables import MEASUREMENTS, Partitioning, Table

HOURLY_COUNTS = Table(
    "hourly_counts",
    {
        "hour_start": "timestamp",
        "records": "bigint",
        "avg_speed": "double",
        "max_speed": "double",
    },
    Partitioning("year_no", lambda: time_bucket_index("hour_start", 365 * DAY)),
)

LATEST_POSITIONS = Table(
    "latest_positions",
    {
        "source_id": "string",
        "event_ts": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "speed_knots": "double",
        "positions_seen": "bigint",
    },
    Partitioning("ship_group", lambda: F.pmod(F.xxhash64("source_id"), F.lit(4))),
    sort_by=("source_id",),
)

REPORTING_SESSIONS = Table(
    "reporting_sessions",
    {
        "source_id": "string",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "readings": "bigint",
    },
    Partitioning("end_day", lambda: time_bucket_index("last_ts", DAY)),
    sort_by=("source_id", "first_ts"),
)

# The stored schemas include extra columns needed for incremental merges.
_HOURLY_TOTALS = replace(
    HOURLY_COUNTS,
    columns={**HOURLY_COUNTS.columns, "speeds": "bigint", "speed_sum": "double"},
)
_POSITIONS = replace(
    LATEST_POSITIONS, columns={**LATEST_POSITIONS.columns, "recorded_at": "timestamp"}
)


def start_hourly_counts(
    measurements: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain HOURLY_COUNTS with record counts and speed statistics per UTC hour, including all late records."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("records", "speeds", "speed_sum"))
        hourly = totals.groupBy("hour_start").agg(
            *sums, F.max("max_speed").alias("max_speed")
        )
        return hourly.withColumn("avg_speed", F.try_divide("speed_sum", "speeds"))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        speed = F.col("speed_knots")
        timestamped = batch.where(F.isnotnull("event_ts"))
        totals = {
            "records": F.lit(1),
            "speeds": speed.isNotNull().cast("int"),
            "speed_sum": speed,
            "max_speed": speed,
        }
        return merge_totals(
            timestamped.withColumns(
                {"hour_start": slot_start("event_ts", HOUR), **totals}
            )
        )

    return start_upserts(
        measurements, warehouse, _HOURLY_TOTALS, aggregate_batch, merge_totals, every
    )


def start_latest_positions(
    measurements: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain LATEST_POSITIONS with each ship's latest position. Late data never overwrites a newer position."""

    def merge_positions(positions: DataFrame) -> DataFrame:
        return latest_positions(positions, F.sum("positions_seen"))

    return start_upserts(
        measurements, warehouse, _POSITIONS, latest_positions, merge_positions, every
    )


def start_reporting_sessions(
    measurements: Source,
    warehouse: Warehouse,
    pause_sec: int = 900,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain REPORTING_SESSIONS by sessionizing each ship's measurements with a maximum gap of `pause_sec`.

    Each batch is aggregated into spans and merged with the stored sessions in the affected day partitions.
    A late file can therefore bridge two existing sessions, and other partitions are not rewritten.
    """
    keys, table = ["source_id"], REPORTING_SESSIONS
    first_day = F.floor((F.unix_seconds("first_ts") - pause_sec) / DAY)
    last_day = F.floor((F.unix_seconds("last_ts") + pause_sec) / DAY)
    affected_days = F.array_distinct(
        F.flatten(F.collect_set(F.sequence(first_day, last_day)))
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            spans = aggregate_slot_spans(batch, keys, "event_ts", pause_sec).drop(
                "slot"
            )
            spans, metrics = scratch.keep_and_measure(spans, days=affected_days)

            def merge_sessions(tx: Transaction) -> None:
                days = _expand_to_session_end_days(metrics["days"], tx.base)
                tx.update(
                    table,
                    days,
                    lambda sessions: merge_spans(
                        sessions.unionByName(spans), keys, pause_sec
                    ),
                )

            if metrics["rows"]:
                transact_once(warehouse, table.name, batch_id, merge_sessions)

    return start_stream(measurements, warehouse, table.name, handle_batch, every)


def start_live_tables(
    warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain all three live tables from the MEASUREMENTS change feed of the same warehouse."""
    starters = {
        HOURLY_COUNTS.name: start_hourly_counts,
        LATEST_POSITIONS.name: start_latest_positions,
        REPORTING_SESSIONS.name: start_reporting_sessions,
    }
    return [
        start(ChangeFeedReader(warehouse, name, [MEASUREMENTS]), warehouse, every=every)
        for name, start in starters.items()
    ]


def _expand_to_session_end_days(days: list[int], snapshot: Snapshot) -> set[int]:
    """Return the given days plus the end day of every session that overlaps one of them."""
    later_sessions = snapshot.read(REPORTING_SESSIONS, range(min(days) + 1, 1 << 31))
    candidates = later_sessions.where(
        F.col("first_ts") < F.timestamp_seconds(F.lit((max(days) + 1) * DAY))
    )
    start = time_bucket_index("first_ts", DAY)
    end = time_bucket_index("last_ts", DAY)
    overlapping = candidates.where(
        (start < end) & F.exists(F.lit(days), lambda day: day.between(start, end))
    )
    return {*days, *overlapping.agg(F.collect_set(end)).first()[0]}
