"""Completeness audits that reconcile files against the registry, the queue and the raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.ingest.merge import flatten_raw_records
from wakehouse.ingest.messages import filter_with_file_key
from wakehouse.monitoring.deliveries import is_dead_letter
from wakehouse.operators.instants import count_distinct_timestamps
from wakehouse.operators.shapes import count_by_key_per_table, union_by_name


def rows_per_file(measurements: DataFrame, registry: DataFrame) -> DataFrame:
    """Count `table_rows` and `registry_rows` for each file that appears in either table."""
    counts = count_by_key_per_table(
        "file_key", {"table_rows": measurements, "registry_rows": registry}
    )
    return counts.where(F.col("file_key").isNotNull())


def registry_differences(measurements: DataFrame, registry: DataFrame) -> DataFrame:
    """Find files with rows but no registry entry ('unregistered'), or a registry entry but no rows ('no_rows')."""
    problem = F.when(F.col("registry_rows") == 0, "unregistered").when(
        F.col("table_rows") == 0, "no_rows"
    )
    return (
        rows_per_file(measurements, registry)
        .select("file_key", problem.alias("problem"), "table_rows", "registry_rows")
        .where(F.col("problem").isNotNull())
    )


def registration_per_ship(measurements: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the rows, source files and registered source files for each ship."""
    uploads = measurements.groupBy("source_id", "file_key").agg(
        F.count("*").alias("table_rows")
    )
    registered = registry.select("file_key", F.lit(True).alias("registered")).distinct()
    return (
        uploads.join(registered, "file_key", "left")
        .groupBy("source_id")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            F.count("file_key").alias("files"),
            F.count("registered").alias("registered_files"),
        )
    )


def file_states(
    listing: DataFrame,
    messages: DataFrame,
    registry: DataFrame,
    quarantine: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Classify each file that appears in the landing area listing or in a queue message.

    Its `state` is the first match among 'processed', 'quarantined', 'dead_letter', 'pending' (still
    in the landing area) and 'lost'.
    """
    tables_by_state = {
        "processed": registry,
        "quarantined": quarantine,
        "dead_letter": attempts.where(is_dead_letter()),
        "pending": listing,
    }
    state = F.coalesce(
        *(F.when(F.col(name) > 0, name) for name in tables_by_state), F.lit("lost")
    )
    return (
        count_by_key_per_table(
            "file_key", {**tables_by_state, "messages": filter_with_file_key(messages)}
        )
        .select(
            "file_key",
            state.alias("state"),
            (F.col("messages") > 0).alias("announced"),
            (F.col("pending") > 0).alias("in_landing"),
        )
        .where(F.col("announced") | F.col("in_landing"))
    )


@dataclass(frozen=True)
class LossCheck:
    """The number of files in each state. The check passes if no files are lost."""

    files_per_state: Mapping[str, int]
    passed: bool


def check_no_loss(states: DataFrame) -> LossCheck:
    """Count the files per state in a `file_states` result and check that none are lost."""
    counts = dict(states.groupBy("state").count().collect())
    return LossCheck(counts, passed="lost" not in counts)


def partial_loads(
    raw_records: DataFrame, measurements: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find files that have some readings in the table, but fewer than in the raw layer.

    Readings are counted by distinct ship and timestamp, so duplicates and reloads cannot mask missing data. A
    `registered` file is the more serious case: loaders will skip it, so only a merge can complete it.
    """
    upload_key = ["file_key", "source_id"]
    combined = union_by_name(
        count_distinct_timestamps(
            flatten_raw_records(raw_records), upload_key, "event_ts", "raw_readings"
        ),
        count_distinct_timestamps(
            measurements, upload_key, "event_ts", "table_readings"
        ),
        registry.select("file_key", F.lit(True).alias("registered")),
    )
    return (
        combined.groupBy("file_key")
        .agg(
            F.sum("raw_readings").alias("raw_readings"),
            F.sum("table_readings").alias("table_readings"),
            (F.count("registered") > 0).alias("registered"),
        )
        .where(F.col("table_readings") < F.col("raw_readings"))
    )
