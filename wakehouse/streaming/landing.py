"""Continuous ingestion from a landing area."""

from __future__ import annotations

import logging
from dataclasses import replace
from threading import Event, Thread

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakehouse.ingest.batch import LOAD_LOG
from wakehouse.ingest.bronze import BRONZE
from wakehouse.ingest.loader import Loader
from wakehouse.sources.backlog import Backlog
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.streaming.runner import StreamMaintenance, start_stream
from wakehouse.tables import MEASUREMENTS, QUARANTINE, REGISTRY

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
LOADED_TABLES = (MEASUREMENTS, REGISTRY, QUARANTINE, BRONZE, LOAD_LOG)

_PAGE_POLL_INTERVAL = "1 second"


class _ContinuousLoad(StreamingQuery):
    """A streaming query over backlog pages that periodically polls the landing area for new files while idle."""

    def __init__(
        self, query: StreamingQuery, backlog: Backlog, poll_interval_sec: float
    ):
        super().__init__(query._jsq)
        self._backlog = backlog
        self._pause_sec = poll_interval_sec
        self._stopped = Event()
        self._lister = Thread(
            target=inheritable_thread_target(backlog.spark)(self._keep_listing),
            daemon=True,
        )
        self._lister.start()

    def processAllAvailable(self) -> None:
        """Block until the files currently in the landing area have been processed."""
        self._backlog.add_new_files()
        super().processAllAvailable()

    def stop(self) -> None:
        """Stop the query and the polling thread."""
        self._stopped.set()
        super().stop()
        self._lister.join()

    def _keep_listing(self) -> None:
        while not self._stopped.wait(self._pause_sec) and self.isActive:
            try:
                if not self.status["isDataAvailable"]:
                    self._backlog.add_new_files()
            except Exception:
                log.warning(
                    "Cannot list %s just now",
                    self._backlog.landing.root.uri,
                    exc_info=True,
                )


def start_loading(
    loader: Loader,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    maintenance: StreamMaintenance = StreamMaintenance(),
) -> StreamingQuery:
    """Load arriving files in batches of at most `files_per_batch`, recording each batch's metrics in the load log.

    There is no watermark, so late records are never dropped. A batch replayed after a restart adds nothing because
    its files are already registered. If `every` is set, the landing area is polled at that interval.
    """
    warehouse = loader.warehouse
    maintenance = replace(maintenance, tables=LOADED_TABLES)
    poll_interval_sec = _interval_to_seconds(warehouse.spark, every) if every else None
    backlog = Backlog(
        loader.landing, warehouse.root.path("_streams/landing_backlog"), files_per_batch
    )

    def load_page(listing: DataFrame, _batch_id: int) -> None:
        page, file_count = listing.agg(F.max("page"), F.count("*")).first()
        if file_count > files_per_batch:
            # This page was left by a previous run with a larger batch size.
            _load_in_pages(loader, listing, files_per_batch)
        else:
            loader.load(listing)
        if page:
            backlog.strike_off(page)

    loader.landing.root.create()
    backlog.add_new_files()
    trigger = _PAGE_POLL_INTERVAL if every else None
    query = start_stream(
        backlog.stream(), warehouse, "landing_pages", load_page, trigger, maintenance
    )
    return _ContinuousLoad(query, backlog, poll_interval_sec) if every else query


def load_pending_files(loader: Loader, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Load all files currently in the landing area, in batches of at most `files_per_batch`."""
    _load_in_pages(loader, loader.landing.listing(), files_per_batch)


def watch_landing(
    loader: Loader,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    sweep_interval_sec: float = 600,
    maintenance: StreamMaintenance = StreamMaintenance(),
) -> None:
    """Run `start_loading` until all available files are processed or, if `every` is set, until stopped.

    The stream skips empty and hidden files, so a batch load picks up any remaining files periodically and once
    more when the query terminates.
    """
    query = start_loading(loader, files_per_batch, every, maintenance)
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(sweep_interval_sec)
            if terminated or not query.status["isDataAvailable"]:
                load_pending_files(loader, files_per_batch)
    finally:
        query.stop()


def _load_in_pages(loader: Loader, listing: DataFrame, files_per_batch: int) -> None:
    with ScratchSpace(loader.warehouse.spark) as scratch:
        for page in scratch.keep_in_pages(listing, files_per_batch):
            loader.load(page)


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    return spark.sql(
        "SELECT unix_millis(timestamp_millis(0) + CAST(? AS INTERVAL)) / 1e3",
        [interval],
    ).first()[0]
