"""Remove table versions past their retention period, along with the data that only they reference."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.maintenance.layout import folder_sizes
from wakehouse.operators.joins import with_match_flag
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import create_small_dataframe
from wakehouse.sources.scratch import checkpoint
from wakehouse.sources.warehouse import VERSIONS_FOLDER, Snapshot, Warehouse

DEFAULT_RETENTION = timedelta(days=7)


def folder_statuses(
    warehouse: Warehouse, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Return the `status`, `files` and `bytes` of every version folder and data folder.

    A superseded version is retained for `retention`, which must exceed the duration of the longest query or load.

    - 'live': part of the latest version.
    - 'retained': part of an older version within retention, or written too recently to be considered orphaned.
    - 'removable': not needed by any reader.
    """
    cutoff = datetime.now(UTC) - retention
    history = warehouse.history()
    version_at_cutoff = F.max(F.when(F.col("published_at") <= cutoff, F.col("version")))
    latest, oldest_retained = history.agg(
        F.max("version"), F.zeroifnull(version_at_cutoff)
    ).first()

    folder_refs = history.select(
        "version", F.explode(F.flatten(F.map_values("folders"))).alias("folder")
    )
    latest_refs = folder_refs.groupBy("folder").agg(F.max("version").alias("version"))
    snapshot = warehouse.snapshot(latest)
    data_folders = folder_sizes(
        snapshot, [name for name in snapshot.names() if snapshot.root.exists(name)]
    )
    version_folders = history.selectExpr("folder", "version", "1L AS files", "bytes")
    status = (
        F.when(F.col("version") == latest, "live")
        .when(
            (F.col("version") >= oldest_retained) | (F.col("last_write") >= cutoff),
            "retained",
        )
        .otherwise("removable")
    )
    return union_by_name(
        data_folders.join(latest_refs, "folder", "left"), version_folders
    ).select(
        F.substring_index("folder", "/", 1).alias("table_name"),
        "folder",
        status.alias("status"),
        "files",
        "bytes",
    )


def vacuum(warehouse: Warehouse, retention: timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Delete removable folders, and return `folder_statuses` with the deleted ones marked 'removed'.

    Only folders written by the current process, such as a long-running loader, are deleted. The rest stay 'removable'
    for the storage owner to delete. Version folders are deleted first, so no version references missing data.
    """
    owned_folders = create_small_dataframe(
        warehouse.spark, zip(warehouse.root.own_folders()), "made string"
    )
    report = folder_statuses(warehouse, retention)
    flagged = with_match_flag(
        report.withColumn("made", F.substring_index("folder", "/", 2)),
        owned_folders,
        "made",
        "is_own",
    )
    status = F.expr("IF(is_own AND status = 'removable', 'removed', status)")
    report = checkpoint(flagged.withColumn("status", status).select(*report.columns))
    for predicate in (
        F.col("table_name") == VERSIONS_FOLDER,
        F.col("table_name") != VERSIONS_FOLDER,
    ):
        for (folder,) in (
            report.where(predicate)
            .where("status = 'removed'")
            .select("folder")
            .toLocalIterator()
        ):
            warehouse.root.discard(folder)
    return report


def vacuum_summary(report: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Aggregate a `vacuum` report by table and status. Live rows are counted by reading the remaining data."""
    live_counts = (
        snapshot.stored(name).agg(
            F.lit(name).alias("table_name"),
            F.lit("live").alias("status"),
            F.count("*").alias("row_count"),
        )
        for name in snapshot.names()
    )
    totals = (F.sum(name).alias(name) for name in ("files", "bytes", "row_count"))
    return (
        union_by_name(report, *live_counts)
        .groupBy("table_name", "status")
        .agg(F.count("folder").alias("folders"), *totals)
    )
