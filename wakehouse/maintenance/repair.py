"""Repair duplicate loads and registry inconsistencies left by other loaders, and migrate older table schemas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.ingest.merge import MERGE_KEY
from wakehouse.operators.joins import prefilter_by_batch_keys
from wakehouse.operators.shapes import union_by_name
from wakehouse.sources.layouts import scan_copy_layout
from wakehouse.sources.scratch import ScratchSpace, checkpoint
from wakehouse.sources.warehouse import Transaction, Warehouse
from wakehouse.tables import MEASUREMENTS, REGISTRY, Table

log = logging.getLogger(__name__)


def migrate(warehouse: Warehouse, table: Table = MEASUREMENTS) -> list[str]:
    """Add the declared columns missing from the stored table's schema, and return their names.

    No data files are rewritten: existing rows read the new columns as null. This is a no-op for an up-to-date table.
    """
    return warehouse.transact(lambda tx: tx.declare(table))


def remove_double_loads(tx: Transaction) -> int:
    """Deduplicate reloaded files by keeping the first write of each merge key. Return the number of rows removed.

    Null timestamps in the key compare as equal. Duplicates within a single write and rows without a file key are kept.
    Only rows from files written more than once are compared, and only their weeks are rewritten.
    """
    measurements = tx.base.read(MEASUREMENTS)
    reloaded_files = (
        measurements.where(F.col("file_key").isNotNull())
        .groupBy("file_key")
        .agg((F.min("recorded_at") < F.max("recorded_at")).alias("again"))
        .where("again")
    )
    with ScratchSpace(tx.base.spark) as scratch:
        files, file_metrics = scratch.keep_and_measure(reloaded_files)
        candidates = prefilter_by_batch_keys(
            measurements.where(F.isnotnull("file_key")),
            files,
            "file_key",
            file_metrics["rows"],
        )
        duplicates = (
            candidates.groupBy(*MERGE_KEY)
            .agg(
                F.min("recorded_at").alias("first_write"),
                F.max("recorded_at").alias("last_write"),
            )
            .where("first_write < last_write")
        )
        duplicates, metrics = scratch.keep_and_measure(
            duplicates, weeks=F.collect_set(MEASUREMENTS.partitioning.value())
        )

        removed_count = 0
        if metrics["rows"]:
            table = tx.base.as_stored(MEASUREMENTS)
            folders = tx.base.folders_of(MEASUREMENTS, metrics["weeks"])
            affected = tx.base.read_folders(table, folders)
            key_conditions = [
                affected[name].eqNullSafe(duplicates[name]) for name in MERGE_KEY
            ]
            repaired = affected.join(
                duplicates,
                [*key_conditions, F.expr("recorded_at > first_write")],
                "left_anti",
            )
            retained_count = tx.rewrite(
                table, folders, repaired, scan_copy_layout(affected)
            )
            removed_count = affected.count() - retained_count
    log.info("Removed %d rows of double loads", removed_count)
    return removed_count


def rebuild_registry(tx: Transaction, measurements: DataFrame) -> DataFrame:
    """Overwrite the registry with one entry for each file in `measurements`.

    Returns the new entries, with each file's first write time and whether it was previously registered.
    """
    old_registry = tx.base.read(REGISTRY).withColumn("registered", F.lit(True))
    entries = checkpoint(
        union_by_name(measurements.select("file_key", "recorded_at"), old_registry)
        .groupBy("file_key")
        .agg(
            F.min("recorded_at").alias("loaded_at"),
            (F.count("registered") > 0).alias("was_registered"),
        )
        .dropna()
    )
    tx.rewrite(REGISTRY, tx.base.folders_of(REGISTRY), entries)
    return entries
