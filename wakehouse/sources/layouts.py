"""Repartitioning and sorting strategies applied before a write to control data file size and clustering."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.operators.evaluation import split_count
from wakehouse.session import core_count
from wakehouse.tables import Table

# Takes a DataFrame that already has the table's partition columns and returns it ready to write.
Layout = Callable[[DataFrame, Table], DataFrame]

# The minimum avoids small files; the maximum yields files of about 128 MB.
MIN_ROWS_PER_FILE = 50_000
MAX_ROWS_PER_FILE = 4_000_000

# Target sort size per task. Rows take ten times their on-disk size in memory, and far more if they compress well.
SORT_BYTES_PER_TASK = 384 << 20

_SORT_BYTES_PER_ROW = 40
_SORT_BYTES_PER_VALUE = 8
_SMALL_WRITE_TASKS = 4
_NO_SHUFFLE_MAX_ROWS = 500


def as_given(rows: DataFrame, _table: Table) -> DataFrame:
    """Return the rows unchanged, avoiding a shuffle for copies and rewrites with well-sized input partitions."""
    return rows


def balanced(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance into one sorted file per small partition, letting Spark split large partitions across tasks."""
    if not table.partitioning:
        return rows
    return rows.hint("rebalance", table.partitioning.column).sortWithinPartitions(
        *table.stored_order
    )


def whole_partitions(rows: DataFrame, table: Table) -> DataFrame:
    """Repartition to write one sorted file per table partition, in parallel. Only for inputs known to be small."""
    if not table.partitioning:
        return rows
    repartitioned = rows.repartition(_SMALL_WRITE_TASKS, table.partitioning.column)
    return repartitioned.sortWithinPartitions(*table.stored_order)


def in_one_task(rows: DataFrame, table: Table) -> DataFrame:
    """Sort in a single task to avoid a shuffle. Only for very small inputs."""
    return (
        rows.coalesce(1).sortWithinPartitions(*table.stored_order)
        if table.stored_order
        else rows
    )


def clustered_layout(num_partitions: int) -> Layout:
    """Return a layout that range-partitions by the table's sort order, so each task writes a narrow key range.

    Range boundaries are sampled, so partitions stay balanced even when the data is skewed by time or ship. The
    input partition ID breaks ties, which allows a single hot key to be split across tasks.
    """

    def apply_layout(rows: DataFrame, table: Table) -> DataFrame:
        sort_columns = table.stored_order
        repartitioned = rows.repartitionByRange(
            num_partitions, *sort_columns, F.spark_partition_id()
        )
        return (
            repartitioned.sortWithinPartitions(*sort_columns)
            if sort_columns
            else repartitioned
        )

    return apply_layout


def estimate_sort_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the memory, in bytes, needed to sort the rows."""
    row_bytes = F.lit(
        _SORT_BYTES_PER_ROW + _SORT_BYTES_PER_VALUE * len(rows.columns)
    ).cast("bigint")
    for name, sql_type in rows.dtypes:
        if sql_type.startswith(
            ("string", "binary", "variant", "array", "map", "struct")
        ):
            row_bytes += F.zeroifnull(F.octet_length(F.col(f"`{name}`").cast("string")))
    return F.zeroifnull(F.sum(row_bytes))


def sized_for(spark: SparkSession, row_count: int) -> Layout:
    """Choose a layout by row count: one file per partition if small, otherwise clustered with a capped file size."""
    if row_count <= _NO_SHUFFLE_MAX_ROWS:
        return in_one_task
    parallelism = min(row_count // MIN_ROWS_PER_FILE, core_count(spark))
    num_partitions = max(parallelism, math.ceil(row_count / MAX_ROWS_PER_FILE))
    return clustered_layout(num_partitions) if num_partitions > 1 else whole_partitions


def scan_copy_layout(scan: DataFrame) -> Layout:
    """Choose a layout for copying a file scan, shuffling only if there are fewer input splits than cores."""
    return as_given if split_count(scan) >= core_count(scan.sparkSession) else balanced
