"""Ingestion latency metrics, end to end and per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import load_lag, utc_day
from wakehouse.ingest.messages import filter_with_file_key
from wakehouse.operators.evaluation import split_group
from wakehouse.operators.running import integer_distribution
from wakehouse.operators.shapes import union_by_name

LATENCY_LIMIT_SEC = 900


def daily_latency(
    measurements: DataFrame, limit_sec: int = LATENCY_LIMIT_SEC
) -> DataFrame:
    """Return the mean, exact p99 and maximum lag per UTC load date, and whether p99 is below the limit."""
    timestamped = _filter_timestamped(measurements).withColumn(
        "load_day", utc_day("recorded_at")
    )
    return integer_distribution(
        timestamped, ["load_day"], load_lag(), percent=99
    ).select(
        "load_day",
        "row_count",
        F.col("mean").alias("avg_sec"),
        F.col("percentile").alias("p99_sec"),
        F.col("greatest").alias("max_sec"),
        (F.col("percentile") < limit_sec).alias("passed"),
    )


def late_arrivals(
    measurements: DataFrame, limit_sec: int = LATENCY_LIMIT_SEC
) -> DataFrame:
    """Count each ship's rows and files with lag above the limit, and rows timestamped after their load time."""
    is_late = load_lag() > limit_sec
    return (
        _filter_timestamped(measurements)
        .groupBy("source_id")
        .agg(
            F.count("*").alias("timed_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(load_lag() < 0).alias("early_rows"),
            (F.count_if(is_late) / F.count("*")).alias("late_share"),
            F.count_distinct(F.when(is_late, F.col("file_key"))).alias("late_files"),
        )
    )


def lag_percentiles(measurements: DataFrame, sketch_size: int = 8000) -> DataFrame:
    """Estimate each ship's p50, p95 and p99 lag using KLL sketches.

    Results are exact up to `sketch_size` rows. Above that, the default size gives a rank error within about 0.04%.
    """
    estimates = (
        F.kll_sketch_get_quantile_bigint("lags", F.lit(percent / 100)).alias(
            f"p{percent}_sec"
        )
        for percent in (50, 95, 99)
    )
    return (
        _filter_timestamped(measurements)
        .groupBy("source_id", split_group())
        .agg(F.kll_sketch_agg_bigint(load_lag(), sketch_size).alias("lags"))
        .groupBy("source_id")
        .agg(F.kll_merge_agg_bigint("lags", sketch_size).alias("lags"))
        .select(
            "source_id",
            F.kll_sketch_get_n_bigint("lags").alias("row_count"),
            *estimates,
        )
    )


def latency_breakdown(
    messages: DataFrame, attempts: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Break down each loaded file's latency into ship uplink time, queue wait and load time.

    The stage boundaries are the file's latest reading, first message, first attempt and first write.
    """
    timestamps = union_by_name(
        filter_with_file_key(messages).select("file_key", "enqueued_at"),
        attempts.select("file_key", "started_at"),
        measurements.select("file_key", "event_ts", "recorded_at"),
    )
    read_at, queued_at, started_at, written_at = (
        F.col(name) for name in ("read", "queued", "started", "written")
    )
    return (
        timestamps.where(F.col("file_key").isNotNull())
        .groupBy("file_key")
        .agg(
            F.unix_seconds(F.max("event_ts")).alias("read"),
            F.unix_seconds(F.min("enqueued_at")).alias("queued"),
            F.unix_seconds(F.min("started_at")).alias("started"),
            F.unix_seconds(F.min("recorded_at")).alias("written"),
        )
        .dropna(subset=["queued", "started", "written"])
        .select(
            "file_key",
            (queued_at - read_at).alias("link_sec"),
            (started_at - queued_at).alias("queue_sec"),
            (written_at - started_at).alias("load_sec"),
            (written_at - read_at).alias("total_sec"),
        )
    )


def _filter_timestamped(measurements: DataFrame) -> DataFrame:
    return measurements.where(F.col("event_ts").isNotNull())
