"""Quick warehouse summaries for operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.analytics.cards import get_latest_readings
from wakehouse.functions.times import load_lag
from wakehouse.session import run_concurrently


def ship_overview(measurements: DataFrame) -> DataFrame:
    """Return each ship's row count, latest event time, and mean and maximum load lag."""
    return measurements.groupBy("source_id").agg(
        F.count("*").alias("row_count"),
        F.max("event_ts").alias("latest"),
        F.round(F.avg(load_lag()), 2).alias("avg_lag_sec"),
        F.max(load_lag()).alias("max_lag_sec"),
    )


def describe_table(measurements: DataFrame, sample_rows: int = 10) -> str:
    """Format the table's schema, row count and latest rows as text."""
    latest_json = get_latest_readings(measurements, sample_rows).select(
        F.to_json(F.struct("*"))
    )
    row_count, sample = run_concurrently(
        measurements.sparkSession, [measurements.count, latest_json.collect]
    )
    lines = [
        f"Schema: {measurements.schema.simpleString()}",
        f"Rows: {row_count:,}",
        "Newest rows:",
    ]
    return "\n".join([*lines, *(f"  {text}" for (text,) in sample)])
