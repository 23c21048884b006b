"""Start streaming queries that write to a warehouse and apply each micro-batch exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakehouse.maintenance.layout import compact
from wakehouse.maintenance.vacuum import vacuum
from wakehouse.sources.changes import ChangeFeedReader
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Transaction, Warehouse
from wakehouse.tables import Table

log = logging.getLogger(__name__)

# A streaming DataFrame, or a change feed of rows appended to warehouse tables.
Source = DataFrame | ChangeFeedReader

_maintenance_lock = Lock()


@dataclass(frozen=True)
class StreamMaintenance:
    """Periodic compaction and vacuuming to limit the directories and versions a stream accumulates.

    Every `batches` micro-batches, compacts `tables` and vacuums data written by this process that has been unused
    for the `retention` period. Retention must exceed the longest query, load, or change feed consumer downtime.
    """

    batches: int = 30
    retention: timedelta = timedelta(days=1)
    tables: Sequence[Table] = ()

    def after_batch(self, warehouse: Warehouse, batch_id: int) -> None:
        """Run maintenance if due. Failures are logged without stopping the stream, since the next run catches up."""
        if (batch_id + 1) % self.batches:
            return
        try:
            with _maintenance_lock:
                snapshot = warehouse.snapshot()
                for table in self.tables:
                    if len(snapshot.folders_of(table)) > 1:
                        compact(warehouse, table)
                vacuum(warehouse, self.retention)
        except Exception:
            log.warning("The upkeep of %s failed", warehouse.root.uri, exc_info=True)


def start_stream(
    source: Source,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    maintenance: StreamMaintenance = StreamMaintenance(),
) -> StreamingQuery:
    """Start a streaming query, checkpointed under `stream_name` in the warehouse so it resumes after a restart.

    With a `trigger_interval` such as "30 seconds", the query runs until stopped. Otherwise, it processes
    all available data and terminates.
    """
    is_change_feed = isinstance(source, ChangeFeedReader)

    def process_batch_with_maintenance(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            source.rows_of(batch_df) if is_change_feed else batch_df, batch_id
        )
        maintenance.after_batch(warehouse, batch_id)

    writer = (source.versions() if is_change_feed else source).writeStream
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", warehouse.root.path(f"_streams/{stream_name}")
    ).trigger(**trigger)
    return writer.foreachBatch(process_batch_with_maintenance).start()


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def transact_once(
    warehouse: Warehouse,
    stream_name: str,
    batch_id: int,
    job: Callable[[Transaction], object],
) -> None:
    """Run a micro-batch's job in a transaction, skipping it if the batch is already committed.

    Spark can replay the last batch after a restart. The batch ID is committed atomically with the batch's
    output, which makes the replay idempotent.
    """

    def apply_if_uncommitted(tx: Transaction) -> None:
        last_id = tx.base.marks.get(stream_name, -1)
        if batch_id < last_id:
            raise RuntimeError(
                f"Stream {stream_name} has lost its saved progress: batch {last_id} is applied already"
            )
        if batch_id > last_id:
            job(tx)
            tx.marks[stream_name] = batch_id

    warehouse.transact(apply_if_uncommitted)


def start_upserts(
    source: Source,
    warehouse: Warehouse,
    table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream upserts into an aggregate table, rewriting only the partitions affected by each micro-batch.

    `aggregate` converts a batch into rows of the target table, and `merge` combines rows that share a key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            new_df, metrics = scratch.keep_and_measure(
                aggregate(batch_df),
                partitions=F.collect_set(table.partitioning.value()),
            )

            def upsert(tx: Transaction) -> None:
                tx.update(
                    table,
                    metrics["partitions"],
                    lambda existing_df: merge(existing_df.unionByName(new_df)),
                )

            if metrics["rows"]:
                transact_once(warehouse, table.name, batch_id, upsert)

    return start_stream(source, warehouse, table.name, process_batch, trigger_interval)
