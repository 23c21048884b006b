"""Maintenance commands that modify a warehouse in place. They can run concurrently with ingestion."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakehouse.analytics.cards import publish_cards
from wakehouse.analytics.dashboards import publish_dashboards
from wakehouse.analytics.metrics import Period
from wakehouse.analytics.rollup import advance_rollup
from wakehouse.ingest import quarantine
from wakehouse.ingest.batch import LOAD_LOG
from wakehouse.maintenance import layout, repair, retention
from wakehouse.maintenance.backfill import BackfillReport, backfill_values
from wakehouse.maintenance.vacuum import DEFAULT_RETENTION, folder_statuses
from wakehouse.sources.landing import LandingArea
from wakehouse.sources.warehouse import Transaction, Warehouse
from wakehouse.streaming.consumer import DEAD_LETTERS
from wakehouse.streaming.queue_wait import ARRIVALS, QUEUE_WAITS
from wakehouse.tables import (
    CORE_TABLES,
    MEASUREMENTS,
    RAW_RECORDS,
    REGISTRY,
    weeks_between,
)

_APPENDED_TABLES = (*CORE_TABLES, LOAD_LOG, DEAD_LETTERS, ARRIVALS, QUEUE_WAITS)


def refresh(spark: SparkSession, warehouse: str, *, now: datetime) -> None:
    """Publish all dashboard cards, panels and the daily rollup from a single warehouse snapshot."""
    period = Period.last_days(now)

    def publish(tx: Transaction) -> None:
        publish_cards(tx, tx.base, now)
        publish_dashboards(
            tx,
            tx.base.read(
                MEASUREMENTS, weeks_between(period.with_previous().start, now)
            ),
            period,
        )
        advance_rollup(tx)

    Warehouse(spark, warehouse).transact(publish)


def compact(
    spark: SparkSession, warehouse: str, target_mb: int = layout.TARGET_FILE_BYTES >> 20
) -> None:
    """Compact the small files created by appends into fewer clustered files, and log file counts and sizes."""
    target = Warehouse(spark, warehouse)
    for table in _APPENDED_TABLES:
        if target.snapshot().has(table.name):
            layout.compact(target, table, target_mb << 20)


def vacuum(
    spark: SparkSession, warehouse: str, days: float = DEFAULT_RETENTION.days
) -> DataFrame:
    """List unreferenced folders past the retention period. They are safe to delete, but are left in place."""
    return folder_statuses(Warehouse(spark, warehouse), timedelta(days=days)).where(
        "status = 'removable'"
    )


def apply_retention(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    days: float = 30,
    *,
    now: datetime,
) -> DataFrame:
    """Delete expired registry and quarantine entries, and report kept and dropped row counts per table."""
    listing = LandingArea(spark, landing).listing()
    counts = Warehouse(spark, warehouse).transact(
        lambda tx: retention.apply_retention(tx, listing, now, timedelta(days=days))
    )
    return counts.groupBy("table_name").sum("kept_rows", "dropped_rows")


def expire(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    hours: float = 24,
    clear: bool = False,
    *,
    now: datetime,
) -> DataFrame:
    """List landing files whose TTL has expired; with --clear, move them to the archive."""
    area = LandingArea(spark, landing)
    registry = Warehouse(spark, warehouse).read(REGISTRY)
    return retention.expire_landing(
        area.listing(), registry, now, timedelta(hours=hours), area if clear else None
    )


def migrate(spark: SparkSession, warehouse: str) -> str:
    """Add missing columns to an older measurements table schema without rewriting its data."""
    return f"Added columns: {', '.join(repair.migrate(Warehouse(spark, warehouse))) or 'none'}"


def remove_double_loads(spark: SparkSession, warehouse: str) -> str:
    """Remove duplicate rows caused by loading the same file more than once."""
    return f"{Warehouse(spark, warehouse).transact(repair.remove_double_loads)} rows removed"


def backfill(spark: SparkSession, warehouse: str) -> BackfillReport:
    """Backfill missing measurement values from the raw layer, whose payloads may use different field names."""
    return Warehouse(spark, warehouse).transact(
        lambda tx: backfill_values(tx, tx.base.read(RAW_RECORDS))
    )


def rebuild_registry(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the registry with one entry per file that has rows, and list the previously unregistered files."""
    entries = Warehouse(spark, warehouse).transact(
        lambda tx: repair.rebuild_registry(tx, tx.base.read(MEASUREMENTS))
    )
    return entries.where("NOT was_registered")


def replay_quarantine(spark: SparkSession, warehouse: str) -> str:
    """Revalidate quarantined files and records, and load those that now pass."""
    return f"{Warehouse(spark, warehouse).transact(quarantine.replay_quarantine)} rows recovered"
