"""Open stored tables for reading and register them as SQL views."""

from __future__ import annotations

import logging
from collections.abc import Container, Iterable
from datetime import UTC, date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.session import (
    configure_session,
    run_concurrently,
    create_small_dataframe,
)
from wakehouse.sources.folders import Folder, data_files
from wakehouse.sources.layouts import scan_copy_layout
from wakehouse.sources.live_views import register_live_view
from wakehouse.sources.warehouse import (
    VERSIONS_FOLDER,
    Snapshot,
    Transaction,
    Warehouse,
    labels_of,
    partition_of,
)
from wakehouse.tables import LOADER_LABEL, MEASUREMENTS, REGISTRY, Table, weeks_between

log = logging.getLogger(__name__)


class Export:
    """A read-only folder that holds each table as a Parquet file or folder called NAME.parquet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.root = Folder(spark, path)

    def names(self) -> list[str]:
        """Return the names of all tables."""
        return [
            name.removesuffix(".parquet")
            for name in self.root.entries()
            if name.endswith(".parquet")
        ]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.root.exists(f"{name}.parquet")

    def read(self, table: Table, partitions: Container[int] | None = None) -> DataFrame:
        """Read a table with its declared schema. Exports are unpartitioned, so `partitions` is ignored."""
        return self.spark.read.schema(table.ddl).parquet(self._path(table.name))

    def stored(self, name: str, partitions: Container[int] | None = None) -> DataFrame:
        """Read a table with its stored schema."""
        return self.spark.read.parquet(self._path(name))

    def data_files(self, name: str) -> DataFrame:
        """List a table's data files."""
        return data_files(self.spark, [self._path(name)])

    def _path(self, name: str) -> str:
        return self.root.path(f"{name}.parquet")


Tables = Export | Snapshot


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Return the latest snapshot if the path is a warehouse; otherwise open it as a Parquet export."""
    export = Export(spark, path)
    return (
        Warehouse(spark, path).snapshot()
        if export.root.exists(VERSIONS_FOLDER)
        else export
    )


def read_table(
    spark: SparkSession,
    path: str,
    table: Table,
    partitions: Container[int] | None = None,
) -> DataFrame:
    """Read a table from a warehouse or export. Pruning is best-effort: rows outside `partitions` may be returned."""
    return _open_and_check_tables(spark, path, table).read(table, partitions)


def read_tables(spark: SparkSession, path: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same warehouse snapshot or export."""
    source = _open_and_check_tables(spark, path, *tables)
    return [source.read(table) for table in tables]


def read_measurements_since(source: Tables, start_date: date) -> DataFrame:
    """Read the measurements, pruning weekly partitions known to have no `date` on or after `start_date`."""
    if isinstance(source, Export):
        return source.read(MEASUREMENTS)
    weeks = weeks_between(
        datetime.combine(start_date - timedelta(days=1), time.min, UTC)
    )
    folders = source.folders_of(MEASUREMENTS)
    selected = [
        folder
        for folder in folders
        if partition_of(folder) in weeks or LOADER_LABEL not in labels_of(folder)
    ]
    return source.read_folders(MEASUREMENTS, selected)


def copy_tables(
    tx: Transaction, source: Tables, tables: Iterable[Table]
) -> dict[str, int]:
    """Copy the given tables that are missing from the warehouse, and return the row count of each copy."""
    scans = {
        table: source.read(table) for table in tables if not tx.base.has(table.name)
    }
    copy_jobs = [
        partial(tx.append, table, scan_df, scan_copy_layout(scan_df))
        for table, scan_df in scans.items()
    ]
    return {
        table.name: count
        for table, count in zip(scans, run_concurrently(source.spark, copy_jobs))
    }


def register_views(
    source: Tables, tables: Iterable[Table] = (MEASUREMENTS, REGISTRY)
) -> list[str]:
    """Register tables as session views under their unqualified names, without copying data.

    A table that does not exist yet is registered as empty, so dashboards can start before the first load.
    Warehouse views are live: each query reads the latest version as of its start. A path with no tables is
    treated as a warehouse that has not been created yet.
    """
    if isinstance(source, Export) and not source.names():
        source = Warehouse(source.spark, source.root.uri).snapshot()
    view_names = []
    for table in tables:
        if isinstance(source, Snapshot):
            register_live_view(source, table)
        else:
            _register_snapshot_view(source, table)
        view_names.append(table.name)
    return view_names


def register_all_views(source: Tables) -> None:
    """Register every stored table, including the dashboard panels, as a temp view pinned to this snapshot."""
    for table in (MEASUREMENTS, REGISTRY):
        _register_snapshot_view(source, table)
    for name in set(source.names()) - {MEASUREMENTS.name, REGISTRY.name}:
        source.stored(name).createOrReplaceTempView(name)


def describe_views(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Return the row count and column names of each view."""

    def describe_view(name: str) -> DataFrame:
        view_df = spark.table(name)
        return view_df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(",".join(view_df.columns)).alias("column_names"),
        )

    return reduce(DataFrame.unionByName, map(describe_view, view_names))


def _register_snapshot_view(source: Tables, table: Table) -> None:
    df = (
        source.stored(table.name)
        if source.has(table.name)
        else create_small_dataframe(source.spark, [], table.ddl)
    )
    df.createOrReplaceTempView(table.name)


def _open_and_check_tables(spark: SparkSession, path: str, *tables: Table) -> Tables:
    """Open the tables and warn about any missing from a warehouse, which would otherwise silently read as empty."""
    source = open_tables(spark, path)
    for table in tables:
        if isinstance(source, Snapshot) and not source.has(table.name):
            log.warning(
                "%s has no table %s yet; it is taken as empty", path, table.name
            )
    return source
