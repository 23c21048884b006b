"""Missing data alerts: silent ships, reporting gaps and pipeline-wide ingestion stalls."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_ship
from wakehouse.functions.times import HOUR, time_bucket_index, whole_seconds_between
from wakehouse.operators.intervals import gaps
from wakehouse.operators.shapes import union_by_name


def last_load_times(measurements: DataFrame) -> DataFrame:
    """Return each ship's latest load time as `last_recorded_at`."""
    return measurements.groupBy("source_id").agg(
        F.max("recorded_at").alias("last_recorded_at")
    )


def silent_ships(
    load_times: DataFrame,
    listing: DataFrame,
    now: datetime,
    max_staleness: timedelta = timedelta(days=1),
) -> DataFrame:
    """Find ships whose `last_load_times` entry is older than `max_staleness` and count files landed since then.

    Pending files indicate an ingestion problem; no pending files indicates a problem with the ship or its uplink.
    """
    stale_ships = load_times.where(
        F.isnotnull("source_id") & (F.col("last_recorded_at") < now - max_staleness)
    )
    files = listing.select(
        key_ship(F.col("file_key")).alias("source_id"), "modified_at"
    )
    # An inner join with a fresh shuffle on both sides lets Spark split the skewed partition of a high-volume ship.
    pending_files = files.join(stale_ships.hint("rebalance"), "source_id").where(
        F.col("modified_at") > F.col("last_recorded_at")
    )
    return (
        union_by_name(stale_ships, pending_files)
        .groupBy("source_id", "last_recorded_at")
        .agg(
            whole_seconds_between("last_recorded_at", F.lit(now)).alias("silent_sec"),
            F.count("modified_at").alias("waiting_files"),
        )
    )


def reporting_gaps(measurements: DataFrame, max_gap_sec: int = 900) -> DataFrame:
    """Find gaps longer than `max_gap_sec` in each ship's readings, across all its files and sensor types."""
    return gaps(measurements, ["source_id"], "event_ts", max_gap_sec)


def ingest_stalls(
    measurements: DataFrame, messages: DataFrame, max_gap_sec: int = 900
) -> DataFrame:
    """Find periods longer than `max_gap_sec` with no writes and count the messages that arrived during each.

    The range join is bucketed by hour. Stalls do not overlap, so each message is compared with only a few.
    """
    columns = ["stall_start", "stall_end", "stall_sec"]
    stalls = gaps(measurements, [], "recorded_at", max_gap_sec).toDF(*columns)
    hours = F.explode(
        F.sequence(
            time_bucket_index("stall_start", HOUR), time_bucket_index("stall_end", HOUR)
        )
    )
    arrivals = (
        messages.select(
            "message_id",
            "enqueued_at",
            time_bucket_index("enqueued_at", HOUR).alias("hour"),
        )
        .join(stalls.withColumn("hour", hours), "hour")
        .where(
            (F.col("enqueued_at") > F.col("stall_start"))
            & (F.col("enqueued_at") <= F.col("stall_end"))
        )
    )
    return (
        union_by_name(stalls, arrivals)
        .groupBy(*columns)
        .agg(F.count_distinct("message_id").alias("messages_arrived"))
    )
