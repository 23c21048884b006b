"""Insert-only merge into the measurements table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.ingest.sensors import validate_as_gps, is_loadable, with_payload
from wakehouse.operators.evaluation import repartition_small_scan
from wakehouse.operators.joins import (
    prefilter_by_batch_keys,
    anti_join_small,
    anti_join,
)
from wakehouse.sources.layouts import sized_for
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Transaction
from wakehouse.tables import MEASUREMENTS, RAW_RECORD_KEY, REGISTRY

MERGE_KEY = ["file_key", "source_id", "event_ts"]


def flatten_raw_records(raw_records: DataFrame) -> DataFrame:
    """Convert loadable raw records to the measurements schema, using `loaded_at` as `recorded_at`."""
    loadable = validate_as_gps(
        with_payload(repartition_small_scan(raw_records, *RAW_RECORD_KEY))
    ).where(is_loadable())
    return loadable.withColumnRenamed("loaded_at", "recorded_at").select(
        *MEASUREMENTS.columns
    )


def merge_insert_only(tx: Transaction, rows: DataFrame) -> int:
    """Insert rows whose MERGE_KEY is not already in the table, and return the number inserted.

    Existing rows are never updated. Null keys never match, so rows without an event time are always inserted.
    `rows` is not deduplicated. If two writers concurrently merge rows from the same file, one must retry.
    """
    spark = tx.base.spark
    with ScratchSpace(spark) as scratch:
        rows, batch_metrics = scratch.keep_and_measure(
            rows.select(*MEASUREMENTS.columns), weeks=event_weeks()
        )
        files, file_metrics = scratch.keep_and_measure(
            rows.select("file_key").distinct()
        )
        existing = prefilter_by_batch_keys(
            tx.base.read(MEASUREMENTS, batch_metrics["weeks"]),
            files,
            "file_key",
            file_metrics["rows"],
        )
        keyed_table = replace(MEASUREMENTS, write_key="file_key")
        return tx.append(
            keyed_table,
            anti_join_small(rows, existing, MERGE_KEY, scratch),
            sized_for(spark, batch_metrics["rows"]),
        )


def append_and_register(tx: Transaction, rows: DataFrame) -> int:
    """Append measurement rows unchanged and register any new files. Return the number of rows appended."""
    files = rows.select("file_key").dropna().distinct()
    tx.append(REGISTRY, anti_join(files, tx.base.read(REGISTRY), ["file_key"]))
    return tx.append(MEASUREMENTS, rows)


def event_weeks() -> Column:
    """Collect the measurements partitions that could contain a match for rows with a non-null event time."""
    return F.collect_set(
        F.when(F.isnotnull("event_ts"), MEASUREMENTS.partitioning.value())
    )
