"""Running totals and exact percentiles that avoid sorting all rows of a key in one task.

Both split each key's rows into range buckets. Rows are sorted only within their bucket, and the only window
over an entire key processes one row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.functions.times import floor_div


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each `name: column` in `totals`.

    Rows must be unique and non-null on `keys` and `order_col`, and `bucket` must be non-decreasing in `order_col`.
    """
    rows = rows.withColumn("bucket", bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        rows.groupBy(*keys, "bucket")
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in totals
            }
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(bucket_offsets, [*keys, "bucket"])
        .withColumns(
            {
                name: F.col(name) + F.sum(column).over(bucket_window)
                for name, column in totals.items()
            }
        )
        .drop("bucket")
    )


def integer_distribution(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    percent: int,
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute the `row_count`, `mean`, `greatest` and exact interpolated `percentile` of an integer column per key.

    Keys and values must not be null. Equal values are counted before the shuffle, and only the one or two
    buckets containing the percentile are sorted. Without keys, returns a single row, all null for empty input.
    """
    # The join below infers no null filter for a non-nullable bucket, so both uses of `counts` share one scan.
    counts = rows.groupBy(*keys, F.coalesce(value, F.lit(0)).alias("value")).agg(
        F.count("*").alias("times")
    )
    counts = counts.withColumn("bucket", F.shiftright("value", bucket_bits))

    running_window = Window.partitionBy(*keys).orderBy("bucket")
    key_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = counts.groupBy(*keys, "bucket").agg(
        F.sum("times").alias("bucket_rows"),
        F.sum(F.col("value").cast("double") * F.col("times")).alias("bucket_sum"),
        F.max("value").alias("bucket_max"),
    )
    buckets = buckets.withColumns(
        {
            "rows_before": F.sum("bucket_rows").over(running_window)
            - F.col("bucket_rows"),
            "row_count": F.sum("bucket_rows").over(key_window),
            "total": F.sum("bucket_sum").over(key_window),
            "greatest": F.max("bucket_max").over(key_window),
        }
    )

    # Ranks are scaled by 100 so that a percentile ending in 5 is not affected by floating-point error.
    scaled_rank = (F.col("row_count") - 1) * percent
    lower = floor_div(scaled_rank, 100)
    upper = floor_div(scaled_rank + 99, 100)
    weight = scaled_rank % 100
    offset = F.col("rows_before")
    target_buckets = buckets.where(
        (offset <= upper) & (lower < offset + F.col("bucket_rows"))
    )
    window = Window.partitionBy(*keys, "bucket").orderBy("value")
    ranked = counts.join(target_buckets, [*keys, "bucket"]).withColumn(
        "end", offset + F.sum("times").over(window)
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(rank < F.col("end"), F.col("value")))

    percentile = (
        value_at(lower) * 100 + (value_at(upper) - value_at(lower)) * F.max(weight)
    ) / 100
    return ranked.groupBy(*keys).agg(
        F.max("row_count").alias("row_count"),
        (F.max("total") / F.max("row_count")).alias("mean"),
        F.max("greatest").alias("greatest"),
        percentile.alias("percentile"),
    )
