"""Control where and how often expensive expressions are evaluated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.session import core_count

MAX_TASKS_PER_SPLIT = 32
_SPLITS_PER_GROUP = 1000


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown so later filters use the computed values.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would re-parse
    a JSON string for every field tested. Filters on a generator's output are not pushed down.
    """
    computed = F.explode(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
    return (
        rows.withColumn("computed", computed)
        .drop(*columns)
        .select("*", "computed.*")
        .drop("computed")
    )


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan by `keys` if it has too few splits for the cluster. Large inputs are not shuffled.

    JSON compresses so well that a table with only a few splits can take minutes to parse.
    """
    num_splits = split_count(scan)
    num_tasks = min(core_count(scan.sparkSession), num_splits * MAX_TASKS_PER_SPLIT)
    return scan.repartition(num_tasks, *keys) if num_splits < num_tasks else scan


def split_count(scan: DataFrame) -> int:
    """Return the number of input splits in a file scan, as a proxy for its size. Does not trigger a job."""
    return scan.rdd.getNumPartitions()


def split_group() -> Column:
    """Return an extra grouping key for merging sketches in two stages.

    Every task emits one sketch per key. If a key occurs in a million splits, a single task cannot merge
    all of its sketches, so they are first merged in groups of a thousand.
    """
    return F.floor(F.spark_partition_id() / _SPLITS_PER_GROUP).alias("split_group")
