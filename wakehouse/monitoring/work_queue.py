"""Work queue metrics over time: duplicate announcements, queue depth, wait times and required workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    slot_start,
    whole_seconds_between,
)
from wakehouse.ingest.messages import decode, is_announcement, filter_with_file_key
from wakehouse.operators.running import integer_distribution, running_totals
from wakehouse.operators.shapes import unpivot, union_by_name


def duplicate_announcements(messages: DataFrame) -> DataFrame:
    """Find files announced more than once, with their retry counts and first and last announcement times."""
    announced_at = F.when(is_announcement(), F.col("enqueued_at")).alias("announced_at")
    return (
        filter_with_file_key(messages)
        .select("message_id", "file_key", announced_at)
        .distinct()
        .groupBy("file_key")
        .agg(
            F.count("announced_at").alias("announcements"),
            F.count_if(F.col("announced_at").isNull()).alias("retries"),
            F.min("announced_at").alias("first_at"),
            F.max("announced_at").alias("last_at"),
        )
        .where(F.col("announcements") > 1)
    )


def message_queue_intervals(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each message's queue `arrival` and `departure` times. `departure` is null while it is still queued.

    Departure is the earliest finish time of any attempt, failed or not, clamped to be no earlier than arrival.
    """
    queued = F.min("enqueued_at")
    finished = F.min("finished_at")
    return (
        union_by_name(
            messages.select("message_id", "enqueued_at"),
            attempts.select("message_id", "finished_at"),
        )
        .groupBy("message_id")
        .agg(
            queued.alias("arrival"),
            F.when(finished.isNotNull(), F.greatest(queued, finished)).alias(
                "departure"
            ),
        )
        .where(F.col("arrival").isNotNull())
    )


def queue_depth(
    messages: DataFrame, attempts: DataFrame, slot_sec: int = MINUTE
) -> DataFrame:
    """Return the `arrived` and `departed` counts and the closing `depth` for each `slot_start` with traffic."""
    slots = (
        unpivot(
            message_queue_intervals(messages, attempts),
            [],
            {"arrival": "in", "departure": "out"},
            "way",
            "moment",
        )
        .where(F.col("moment").isNotNull())
        .groupBy(slot_start("moment", slot_sec).alias("slot_start"))
        .agg(
            F.count_if(F.col("way") == "in").alias("arrived"),
            F.count_if(F.col("way") == "out").alias("departed"),
        )
        .withColumn("change", F.col("arrived") - F.col("departed"))
    )
    return running_totals(
        slots,
        [],
        "slot_start",
        time_bucket_index("slot_start", DAY),
        {"depth": "change"},
    ).drop("change")


def wait_by_size(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Summarize the wait until first delivery in whole seconds, by order of magnitude of file size in bytes.

    Small files should not wait longer than large ones, but may be delayed by head-of-line blocking.
    """
    message_sizes = (
        decode(messages, ["size"])
        .where(F.col("size") > 0)
        .select("message_id", "size", "enqueued_at")
    )
    delivered = (
        union_by_name(message_sizes, attempts.select("message_id", "started_at"))
        .groupBy("message_id")
        .agg(
            *(F.min(name).alias(name) for name in ("size", "enqueued_at", "started_at"))
        )
        .dropna()
        .withColumn(
            "from_bytes", F.expr("CAST(rpad('1', length(string(size)), '0') AS BIGINT)")
        )
    )
    wait_sec = whole_seconds_between("enqueued_at", "started_at")
    return integer_distribution(delivered, ["from_bytes"], wait_sec, percent=99).toDF(
        "from_bytes", "messages", "avg_wait_sec", "max_wait_sec", "p99_wait_sec"
    )


def estimate_required_workers(
    messages: DataFrame, attempts: DataFrame, utilization: float = 0.7
) -> DataFrame:
    """Estimate the workers needed to drain the queue in each UTC hour with traffic, alongside the active count.

    An hour's workload is its starting `backlog` plus the messages that `arrived`. Each message is assumed to take
    the mean duration of a finished attempt. `utilization` is the target fraction of the hour that a worker is busy.
    """
    finished = (
        attempts.where(F.isnotnull("finished_at"))
        .select("attempt_id", "started_at", "finished_at")
        .distinct()
    )
    mean_sec = finished.agg(
        F.avg(seconds_between("started_at", "finished_at"))
    ).scalar()
    active_workers = attempts.groupBy(
        slot_start("started_at", HOUR).alias("slot_start")
    ).agg(F.count_distinct("worker_id").alias("active_workers"))
    workload = F.col("depth") + F.col("departed")
    return (
        queue_depth(messages, attempts, HOUR)
        .join(active_workers, "slot_start", "left")
        .select(
            F.col("slot_start").alias("hour_start"),
            (workload - F.col("arrived")).alias("backlog"),
            "arrived",
            F.zeroifnull("active_workers").alias("active_workers"),
            F.ceil(workload * mean_sec / (HOUR * utilization)).alias("needed_workers"),
        )
    )
