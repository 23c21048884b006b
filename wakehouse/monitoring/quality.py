"""Data quality checks for duplicate readings, out-of-range values and inconsistently spelled names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import utc_day
from wakehouse.operators.instants import count_distinct_timestamps
from wakehouse.operators.intervals import with_overlap_count
from wakehouse.operators.shapes import unpivot, union_by_name
from wakehouse.sources.scratch import checkpoint

# Inclusive (min, max) range of plausible values for each column.
VALID_RANGES = {"latitude": (-90, 90), "longitude": (-180, 180), "speed_knots": (0, 25)}


def double_loaded_files(measurements: DataFrame) -> DataFrame:
    """Find files that were written more than once or contain duplicate (ship, event time) keys."""
    file_rows = measurements.where(F.isnotnull("file_key"))
    writes = file_rows.groupBy("file_key", "recorded_at").count()
    # A ship's null timestamps count as a single key.
    key_counts = count_distinct_timestamps(
        file_rows, ["file_key", "source_id"], "event_ts", "keys"
    ).fillna({"keys": 1})
    return (
        union_by_name(writes, key_counts)
        .groupBy("file_key")
        .agg(
            F.sum("count").alias("table_rows"),
            F.sum("keys").alias("distinct_keys"),
            F.count("recorded_at").alias("writes"),
        )
        .where((F.col("writes") > 1) | (F.col("table_rows") > F.col("distinct_keys")))
    )


def overlapping_uploads(measurements: DataFrame) -> DataFrame:
    """Find files whose event time range overlaps other files from the same ship, and count the overlaps.

    The merge key includes the file key, so readings repeated across files are loaded twice.
    """
    uploads = (
        measurements.where(
            F.col("file_key").isNotNull() & F.col("event_ts").isNotNull()
        )
        .groupBy("source_id", "file_key")
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    return with_overlap_count(uploads, ["source_id"], "overlapping_files").where(
        F.col("overlapping_files") > 0
    )


def value_quality(measurements: DataFrame) -> DataFrame:
    """Count rows with missing or invalid values per sensor type. A row may fail more than one check."""

    def is_missing(name: str) -> Column:
        return F.col(name).isNull()

    def is_out_of_range(name: str) -> Column:
        return ~F.col(name).between(*VALID_RANGES[name])

    violations = {
        "no_file_key": is_missing("file_key"),
        "no_time": is_missing("event_ts"),
        "no_speed": is_missing("speed_knots"),
        "no_position": is_missing("latitude") | is_missing("longitude"),
        "bad_position": is_out_of_range("latitude") | is_out_of_range("longitude"),
        "bad_speed": is_out_of_range("speed_knots"),
        "date_mismatch": F.col("date") != utc_day("event_ts"),
    }
    return measurements.groupBy("measurement").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )


def name_variants(
    measurements: DataFrame, columns: Sequence[str] = ("source_id", "measurement")
) -> DataFrame:
    """Find names that differ from a more frequent spelling only in case, accents or surrounding spaces.

    All reports match names exactly, so each variant appears as a separate ship or sensor type.
    """
    combinations = measurements.groupBy(*columns).agg(F.count("*").alias("row_count"))
    spellings = checkpoint(
        unpivot(
            combinations,
            ["row_count"],
            {name: name for name in columns},
            "column_name",
            "spelling",
        )
        .groupBy("column_name", "spelling")
        .agg(F.sum("row_count").alias("row_count"))
    ).withColumn("name", F.collate(F.trim("spelling"), "UNICODE_CI_AI"))
    most_frequent = F.min(F.struct((-F.col("row_count")).alias("rank"), "spelling"))
    canonical = spellings.groupBy("column_name", "name").agg(
        most_frequent["spelling"].alias("usual_spelling"),
        F.max("row_count").alias("usual_row_count"),
    )
    with_canonical = spellings.join(canonical, ["column_name", "name"]).drop("name")
    return with_canonical.where(F.col("spelling") != F.col("usual_spelling"))
