"""Table storage reports: schema drift, data file statistics and checksums for validating rewrites."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.operators.shapes import union_by_name
from wakehouse.session import create_small_dataframe
from wakehouse.sources.catalog import Tables
from wakehouse.tables import MEASUREMENTS


def daily_checksums(measurements: DataFrame) -> DataFrame:
    """Compute control totals per stored date, which must be unchanged after any table rewrite."""
    uploads = measurements.groupBy("date", "source_id", "file_key").agg(
        F.count("*").alias("row_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.sum("speed_knots").alias("sum_speed"),
    )
    return uploads.groupBy("date").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("source_id").alias("ships"),
        F.count_distinct("file_key").alias("uploads"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("sum_speed").alias("sum_speed"),
    )


def column_differences(
    df: DataFrame, expected: Mapping[str, str]
) -> list[tuple[str, str, str, str]]:
    """Return each column's name, expected type, actual type and status ('ok', 'missing', 'extra', 'type_changed')."""
    actual = dict(df.dtypes)

    def get_status(name: str) -> str:
        if name not in actual:
            return "missing"
        if name not in expected:
            return "extra"
        return "ok" if actual[name] == expected[name] else "type_changed"

    return [
        (name, expected.get(name), actual.get(name), get_status(name))
        for name in {**expected, **actual}
    ]


def schema_drift(
    source: Tables,
    table_names: Iterable[str],
    expected: Mapping[str, str] = MEASUREMENTS.columns,
) -> DataFrame:
    """Compare stored tables with the expected columns. Only their schemas are read."""
    rows = [
        (name, *column)
        for name in table_names
        for column in column_differences(source.stored(name), expected)
    ]
    ddl = "table_name string, column_name string, expected_type string, actual_type string, status string"
    return create_small_dataframe(source.spark, rows, ddl)


def file_sizes(data_files: DataFrame) -> DataFrame:
    """Aggregate a file listing into `num_files` and `total_bytes`."""
    return data_files.agg(
        F.count("*").alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
    )


def table_file_stats(
    source: Tables, table_names: Iterable[str], min_avg_kb: float = 1
) -> DataFrame:
    """Report each table's data file count and size, and whether the average size is at least `min_avg_kb`."""
    partial_stats = [
        stats.withColumn("table_name", F.lit(name))
        for name in table_names
        for stats in (
            file_sizes(source.data_files(name)),
            source.stored(name).agg(F.count("*").alias("rows")),
        )
    ]
    avg_kb = F.coalesce(
        F.round(F.try_divide(F.max("total_bytes") / 1024, F.max("num_files")), 1),
        F.lit(0.0),
    )
    return (
        union_by_name(*partial_stats)
        .groupBy("table_name")
        .agg(
            F.max("num_files").alias("num_files"),
            F.max("total_bytes").alias("total_bytes"),
            avg_kb.alias("avg_kb"),
            (avg_kb >= min_avg_kb).alias("passed"),
            F.max("rows").alias("row_count"),
        )
    )
