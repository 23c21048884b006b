"""Ingestion commands. Streaming commands run until stopped if --every sets a trigger interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from wakehouse.ingest.batch import LoadReport
from wakehouse.ingest.loader import Loader
from wakehouse.ingest.messages import RETRY_LIMIT, announcements
from wakehouse.monitoring.landing import find_unprocessed_files
from wakehouse.sources.catalog import Export, copy_tables
from wakehouse.sources.landing import DEFAULT_BUCKET, LandingArea
from wakehouse.sources.message_queue import MessageQueue
from wakehouse.sources.warehouse import Warehouse
from wakehouse.streaming.consumer import Consumer
from wakehouse.streaming.landing import FILES_PER_BATCH, watch_landing
from wakehouse.streaming.live_tables import start_live_tables
from wakehouse.streaming.queue_wait import start_queue_waits_from_warehouse
from wakehouse.streaming.runner import await_streams
from wakehouse.tables import CORE_TABLES, LANDING_LISTING, QUARANTINE, REGISTRY


def load(
    spark: SparkSession, landing: str, warehouse: str, keep_raw: bool = False
) -> LoadReport:
    """Load all files in a landing area as a single batch.

    With --keep-raw, all records are also written to the raw layer with their full payloads.
    """
    return Loader(
        LandingArea(spark, landing), Warehouse(spark, warehouse), keep_raw
    ).load()


def watch(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    keep_raw: bool = False,
) -> None:
    """Load files as they arrive in a landing area.

    Exits once all available files are processed, unless --every sets a trigger interval such as "30 seconds".
    """
    watch_landing(
        Loader(LandingArea(spark, landing), Warehouse(spark, warehouse), keep_raw),
        files_per_batch,
        every,
    )


def consume(
    spark: SparkSession,
    queue: str,
    landing: str,
    warehouse: str,
    every: str | None = None,
    retry_limit: int = RETRY_LIMIT,
    retry_pause_sec: float = 1.0,
    default_bucket: str = DEFAULT_BUCKET,
    name: str = "consumer",
    keep_raw: bool = False,
) -> None:
    """Load the files referenced by queue messages, and dead-letter those that cannot be fetched.

    Exits once the queue is drained, unless --every sets a trigger interval such as "30 seconds".
    """
    loader = Loader(LandingArea(spark, landing), Warehouse(spark, warehouse), keep_raw)
    consumer = Consumer(loader, retry_limit, default_bucket, retry_pause_sec, name)
    await_streams([consumer.start(MessageQueue(spark, queue).stream(), every)])


def announce(
    spark: SparkSession,
    landing: str,
    queue: str,
    bucket: str = DEFAULT_BUCKET,
    registered_types: Sequence[str] = ("gps",),
    warehouse: str | None = None,
    min_age_sec: int = 900,
    *,
    now: datetime,
) -> None:
    """Publish queue notifications for the files under a ship prefix.

    With --warehouse, only files that are older than --min-age-sec and neither registered nor quarantined are
    included, to avoid overloading slow consumers.
    """
    listing = LandingArea(spark, landing).listing()
    if warehouse:
        snapshot = Warehouse(spark, warehouse).snapshot()
        listing = find_unprocessed_files(
            listing,
            snapshot.read(REGISTRY),
            snapshot.read(QUARANTINE),
            now,
            min_age_sec,
        )
    MessageQueue(spark, queue).publish(
        announcements(listing, now, bucket, registered_types)
    )


def list_landing(spark: SparkSession, landing: str, warehouse: str) -> str:
    """Save the current file listing of a landing area to a warehouse for downstream reports."""
    return f"{Warehouse(spark, warehouse).replace(LANDING_LISTING, LandingArea(spark, landing).listing())} files"


def import_tables(spark: SparkSession, export: str, warehouse: str) -> dict[str, int]:
    """Import tables from a folder of NAME.parquet files into a warehouse that does not have them yet."""
    source = Export(spark, export)
    available_tables = [table for table in CORE_TABLES if source.has(table.name)]
    return Warehouse(spark, warehouse).transact(
        lambda tx: copy_tables(tx, source, available_tables)
    )


def follow(spark: SparkSession, warehouse: str, every: str | None = None) -> None:
    """Update the live tables of a warehouse: hourly counts, positions, sessions and queue wait times.

    Exits once they have caught up, unless --every sets a trigger interval such as "30 seconds".
    """
    target = Warehouse(spark, warehouse)
    await_streams(
        [
            *start_live_tables(target, every),
            start_queue_waits_from_warehouse(target, every),
        ]
    )
