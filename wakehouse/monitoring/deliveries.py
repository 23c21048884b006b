"""Reports on the workers' delivery attempt log. The log contains duplicate rows, so attempts are deduplicated."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_ship
from wakehouse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    WEEK,
    micros_between,
    time_bucket_index,
    slot_start,
)
from wakehouse.ingest.messages import RETRY_LIMIT
from wakehouse.operators.intervals import aggregate_slot_spans, with_session_start
from wakehouse.operators.running import running_totals
from wakehouse.operators.shapes import unpivot, union_by_name
from wakehouse.tables import Table

# Errors caused by the file or the message itself, so retries cannot succeed.
PERMANENT_ERRORS = ("JSONDecodeError", "SchemaError")
DURATION_BOUNDS_SEC = (1, 5, 10, 30, 60, 300, 900)

_COUNTERS = (
    "rows_processed",
    "files_processed",
    "failures",
    "dead_letters",
    "delete_failures",
)
SHIP_METRICS = Table(
    "ship_load_metrics", {"source_id": "string", **dict.fromkeys(_COUNTERS, "bigint")}
)


def has_failed() -> Column:
    """Return whether an attempt ended in an error."""
    return F.col("error_text").isNotNull()


def has_succeeded() -> Column:
    """Return whether an attempt finished without an error."""
    return F.col("finished_at").isNotNull() & ~has_failed()


def is_dead_letter(retry_limit: int = RETRY_LIMIT) -> Column:
    """Return whether an attempt failed with no retries left."""
    return has_failed() & (F.col("retry_count") >= retry_limit)


def error_type(error_column: str = "error_text") -> Column:
    """Extract the error type, which is the text before the first colon."""
    return F.substring_index(error_column, ":", 1)


def delivery_status(attempts: DataFrame) -> DataFrame:
    """Return each file's status ('done', 'dead_letter', 'retrying' or 'in_flight') and its last error."""
    status = (
        F.when(F.bool_or(has_succeeded()), "done")
        .when(F.bool_or(is_dead_letter()), "dead_letter")
        .when(F.bool_or(has_failed()), "retrying")
        .otherwise("in_flight")
    )
    last_failure = F.max(
        F.when(has_failed(), F.struct("started_at", "attempt_id", "error_text"))
    )
    file_attempts = attempts.where(F.col("file_key").isNotNull())
    return (
        _deduplicate_attempts(
            file_attempts,
            "file_key",
            "retry_count",
            "started_at",
            "finished_at",
            "error_text",
        )
        .groupBy("file_key")
        .agg(
            status.alias("status"),
            F.count("*").alias("attempts"),
            F.count("error_text").alias("failures"),
            F.max("started_at").alias("last_started_at"),
            last_failure["error_text"].alias("last_error"),
        )
    )


def error_classes(
    attempts: DataFrame, permanent_errors: Collection[str] = PERMANENT_ERRORS
) -> DataFrame:
    """Classify each error type as 'permanent' or 'transient' and count its failures and wasted retries."""
    failures = attempts.where(has_failed()).withColumn("error_type", error_type())
    is_permanent = F.col("error_type").isin(*permanent_errors)
    return (
        _deduplicate_attempts(failures, "error_type", "file_key", "retry_count")
        .groupBy("error_type")
        .agg(
            F.when(is_permanent, "permanent")
            .otherwise("transient")
            .alias("error_class"),
            F.count("*").alias("failures"),
            F.count_distinct("file_key").alias("files"),
            F.count_if(F.col("retry_count") >= RETRY_LIMIT).alias("dead_letters"),
            F.count_if(is_permanent & (F.col("retry_count") > 0)).alias(
                "wasted_retries"
            ),
        )
    )


def ship_load_metrics(measurements: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the SHIP_METRICS rows. Attempts are attributed to ships by file key prefix."""
    loads = measurements.groupBy("source_id").agg(
        F.count("*").alias("rows_processed"),
        F.count_distinct("file_key").alias("files_processed"),
    )
    ship_attempts = attempts.where(F.col("file_key").contains("/")).select(
        "attempt_id",
        key_ship(F.col("file_key")).alias("source_id"),
        has_failed().cast("int").alias("failures"),
        is_dead_letter().cast("int").alias("dead_letters"),
        F.col("error_text")
        .startswith("DeleteError:")
        .cast("int")
        .alias("delete_failures"),
    )
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTERS)
    return (
        union_by_name(loads, ship_attempts.distinct()).groupBy("source_id").agg(*totals)
    )


def duration_histogram(
    attempts: DataFrame, bounds_sec: Sequence[int] = DURATION_BOUNDS_SEC
) -> DataFrame:
    """Count finished attempts per worker that took at most each `upper_bound` in seconds; '+Inf' counts all."""
    duration = micros_between("started_at", "finished_at").alias("duration")
    counts = {
        str(bound): F.count_if(F.col("duration") <= bound * MICROS_PER_SECOND)
        for bound in bounds_sec
    }
    counts["+Inf"] = F.count("*")
    wide = (
        _deduplicate_attempts(
            attempts.where(F.col("finished_at").isNotNull()), "worker_id", duration
        )
        .groupBy("worker_id")
        .agg(*(count.alias(bound) for bound, count in counts.items()))
    )
    return unpivot(
        wide,
        ["worker_id"],
        {bound: bound for bound in counts},
        "upper_bound",
        "attempts",
    )


def worker_throughput(attempts: DataFrame) -> DataFrame:
    """Count attempts by outcome and sum their durations in seconds, per worker and UTC start hour."""
    busy_micros = F.sum(micros_between("started_at", "finished_at").cast("double"))
    return (
        _deduplicate_attempts(
            attempts,
            "worker_id",
            "started_at",
            "finished_at",
            has_failed().alias("has_failed"),
        )
        .groupBy("worker_id", slot_start("started_at", HOUR).alias("hour_start"))
        .agg(
            F.count_if(~F.col("has_failed") & F.col("finished_at").isNotNull()).alias(
                "succeeded"
            ),
            F.count_if("has_failed").alias("failed"),
            F.count_if(~F.col("has_failed") & F.col("finished_at").isNull()).alias(
                "unfinished"
            ),
            F.coalesce(busy_micros / MICROS_PER_SECOND, F.lit(0.0)).alias("busy_sec"),
        )
    )


def dead_letter_growth(attempts: DataFrame) -> DataFrame:
    """Return the hourly, rolling 24-hour and cumulative counts for each UTC hour with dead letters."""
    dead_letters = attempts.where(is_dead_letter() & F.col("finished_at").isNotNull())
    hourly = (
        _deduplicate_attempts(
            dead_letters, time_bucket_index("finished_at", HOUR).alias("hour")
        )
        .groupBy("hour")
        .count()
    )

    # Add each count in its own hour and subtract it 24 hours later, so the rolling sum becomes a running total.
    hour, count = F.col("hour"), F.col("count")
    increment = F.struct(
        hour.alias("hour"), count.alias("dead_letters"), count.alias("change")
    )
    decrement = F.struct(
        (hour + 24).alias("hour"),
        (count * 0).alias("dead_letters"),
        (-count).alias("change"),
    )
    changes = (
        hourly.select(F.inline(F.array(increment, decrement)))
        .groupBy(F.timestamp_seconds(hour * HOUR).alias("hour_start"))
        .agg(
            F.sum("dead_letters").alias("dead_letters"), F.sum("change").alias("change")
        )
    )
    totals = {"last_24h": "change", "total_so_far": "dead_letters"}
    growth = running_totals(
        changes, [], "hour_start", time_bucket_index("hour_start", WEEK), totals
    )
    return growth.where(F.col("dead_letters") > 0).drop("change")


def crash_loops(
    attempts: DataFrame,
    now: datetime,
    timeout_sec: int = 900,
    max_gap_sec: int = 300,
    min_crashes: int = 3,
) -> DataFrame:
    """Find per-worker sessions of at least `min_crashes` crashes, each within `max_gap_sec` of the previous one.

    A crash is an attempt that is still unfinished more than `timeout_sec` after it started.
    """
    is_timed_out = F.col("finished_at").isNull() & (
        F.col("started_at") < now - timedelta(seconds=timeout_sec)
    )
    crashes = _deduplicate_attempts(
        attempts.where(is_timed_out), "worker_id", "started_at", "file_key"
    )
    keys = ["worker_id"]
    sessions = with_session_start(
        aggregate_slot_spans(crashes, keys, "started_at", max_gap_sec),
        keys,
        max_gap_sec,
    )
    return (
        crashes.withColumn("slot", time_bucket_index("started_at", max_gap_sec))
        .join(sessions, [*keys, "slot"])
        .groupBy(*keys, F.col("session_start").alias("first_at"))
        .agg(
            F.max("started_at").alias("last_at"),
            F.count("*").alias("crashes"),
            F.count_distinct("file_key").alias("files"),
        )
        .where(F.col("crashes") >= min_crashes)
    )


def _deduplicate_attempts(attempts: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per attempt, selecting only the required columns before the shuffle."""
    return attempts.select("attempt_id", *columns).distinct()
