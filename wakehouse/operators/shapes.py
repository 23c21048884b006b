"""Reshaping for charts and audits: unpivoting, histograms and per-table row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_BIN_WIDTH = 0.5


def unpivot(
    rows: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot to long format, with one row for each `column: label` in `labels`. Null values are kept."""
    return rows.unpivot(
        list(keys),
        [F.col(column).alias(label) for column, label in labels.items()],
        name,
        value,
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union aligns several tables by key in a single shuffle, with map-side partial aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by_key_per_table(key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key found in any of the tables, with a row count column named after each table."""
    tagged = (
        rows.select(key, F.lit(index).alias("origin"))
        for index, rows in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("origin") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return union_by_name(*tagged).groupBy(key).agg(*counts)


def histogram(rows: DataFrame, column: str, max_bins: int) -> DataFrame:
    """Compute a histogram of a column's finite values: `bin_no`, `bin_start`, `bin_end` and `readings`.

    The bin width is the smallest of 0.5, 1, 2, 5, 10, 20, 50 and so on that covers all values with `max_bins` bins.
    Every width is a multiple of the minimum, so one scan counts minimum-width bins, which are then merged.
    """
    value = F.col(column)
    base_bins = (
        rows.where(~F.isnan(value) & (F.abs(value) < float("inf")))
        .groupBy(_round_down(value, _MIN_BIN_WIDTH).alias("start"))
        .agg(F.count("*").alias("readings"))
    )

    # Referencing the counts here too gives both uses of `base_bins` the same plan, so Spark computes it once.
    bounds = base_bins.where(F.col("readings") > 0).agg(
        F.min("start").alias("low"), F.max("start").alias("high")
    )
    exponents = F.sequence(F.lit(0), F.lit(308))
    steps = F.transform(
        exponents,
        lambda exponent: F.array(*(F.pow(10.0, exponent) * step for step in (1, 2, 5))),
    )
    widths = F.array_prepend(F.flatten(steps), _MIN_BIN_WIDTH)

    def fits_max_bins(width: Column) -> Column:
        return (
            _round_down(F.col("high") / width, 1.0)
            - _round_down(F.col("low") / width, 1.0)
            < max_bins
        )

    bin_width = bounds.select(F.array_min(F.filter(widths, fits_max_bins))).scalar()
    bin_start = F.col("bin_no") * F.col("width")
    return (
        base_bins.withColumn("width", bin_width)
        .groupBy(F.floor(F.col("start") / F.col("width")).alias("bin_no"), "width")
        .agg(F.sum("readings").alias("readings"))
        .withColumns({"bin_start": bin_start, "bin_end": bin_start + F.col("width")})
        .select("bin_no", "bin_start", "bin_end", "readings")
    )


def _round_down(value: Column, step: float) -> Column:
    """Round down to a multiple of `step` as a double. `floor` returns a bigint, which overflows for huge values."""
    remainder = value % step
    return value - remainder - F.when(remainder < 0, step).otherwise(0.0)
