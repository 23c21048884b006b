"""Timestamp counts and filters that avoid shuffling a full row per timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import MICROS_PER_SECOND


def count_distinct_timestamps(
    rows: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Return partial counts in `output_col` that sum to each key's number of distinct non-null timestamps.

    Readings are about a second apart, so each row covers 64 seconds as a bitmap. Fractional timestamps are still
    counted exactly, but pack less densely. A key's null timestamps produce one row with a null count.
    """
    bit_index = f"pmod(unix_seconds(`{time_col}`), 64)"
    block_start = F.expr(
        f"unix_micros(`{time_col}`) - {bit_index} * {MICROS_PER_SECOND} AS block_start"
    )
    count = F.expr(
        f"bit_count(bit_or(shiftleft(1L, CAST({bit_index} AS INT)))) AS `{output_col}`"
    )
    return rows.groupBy(*keys, block_start).agg(count).drop("block_start")


def filter_latest(rows: DataFrame, timestamps: DataFrame, n: int) -> DataFrame:
    """Return the rows at or after the `n`-th latest of `timestamps`, or all rows if there are fewer than `n`.

    `timestamps` holds a single column of `rows`, and only that column is scanned eagerly. The other columns
    are then read only where the timestamp meets the threshold.
    """
    (time_col,) = timestamps.columns
    latest = timestamps.dropna().orderBy(F.desc(time_col)).limit(n)
    num_found, threshold = latest.agg(
        F.count("*"), F.unix_micros(F.min(time_col))
    ).first()
    return (
        rows.where(F.col(time_col) >= F.timestamp_micros(F.lit(threshold)))
        if num_found == n
        else rows
    )
