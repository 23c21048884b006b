"""Live consumer lag: the time from enqueuing a message to the start of each processing attempt.

A stream-stream join would either drop late rows at the watermark or keep unbounded state. Instead, both sides are
stored in weekly warehouse partitions, and each micro-batch reads only the days that can contain a match.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakehouse.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    day_pushdown_filter,
    collect_epoch_days,
    days_to_week_buckets,
)
from wakehouse.operators.joins import prefilter_by_batch_keys
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import run_concurrently
from wakehouse.sources.changes import ChangeFeedReader
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Transaction, Warehouse
from wakehouse.streaming.runner import (
    Source,
    StreamMaintenance,
    start_stream,
    transact_once,
)
from wakehouse.tables import FILE_ATTEMPTS, FILE_MESSAGES, Table, weekly_partitioning

_IDENTITY = {"attempt_id": "bigint", "message_id": "bigint", "worker_id": "string"}

# Join state: every message and attempt seen so far, with its enqueue or start time. Messages have a null attempt_id.
ARRIVALS = Table(
    "queue_wait_arrivals",
    {**_IDENTITY, "moment": "timestamp"},
    weekly_partitioning("arrival_week", "moment"),
    sort_by=("moment",),
)

QUEUE_WAITS = Table(
    "queue_waits",
    {**_IDENTITY, "started_at": "timestamp", "wait_sec": "double"},
    weekly_partitioning("start_week", "started_at"),
)


def start_queue_waits(
    messages: DataFrame,
    attempts: DataFrame,
    warehouse: Warehouse,
    max_wait_sec: int = DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Append each attempt that started within `max_wait_sec` of its enqueue time to QUEUE_WAITS exactly once.

    The result is unaffected by out-of-order, late or duplicate records on either stream.
    """
    return _start_matching(
        _union_arrivals(messages, attempts), warehouse, max_wait_sec, every
    )


def start_queue_waits_from_warehouse(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain QUEUE_WAITS from the messages and attempts that consumers record in the same warehouse."""
    arrivals = ChangeFeedReader(
        warehouse, QUEUE_WAITS.name, [FILE_MESSAGES, FILE_ATTEMPTS], _union_arrivals
    )
    return _start_matching(arrivals, warehouse, DAY, every)


def _union_arrivals(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    return union_by_name(
        attempts.selectExpr(*_IDENTITY, "started_at AS moment"),
        messages.selectExpr("message_id", "enqueued_at AS moment"),
    )


def _start_matching(
    arrivals: Source, warehouse: Warehouse, max_wait_sec: int, every: str | None
) -> StreamingQuery:
    max_wait_days = math.ceil(max_wait_sec / DAY)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            batch, metrics = scratch.keep_and_measure(
                batch, days=collect_epoch_days("moment")
            )
            days = {
                day + offset
                for day in metrics["days"]
                for offset in range(-max_wait_days, max_wait_days + 1)
            }

            def match_arrivals(tx: Transaction) -> None:
                existing = tx.base.read(ARRIVALS, days_to_week_buckets(days)).where(
                    day_pushdown_filter("moment", days)
                )
                combined = union_by_name(
                    prefilter_by_batch_keys(
                        existing, batch, "message_id", metrics["rows"]
                    ),
                    batch.selectExpr("*", "true is_new"),
                )
                deduped = scratch.keep(
                    combined.groupBy(*ARRIVALS.columns).agg(
                        F.expr("every(is_new IS TRUE) AS is_new")
                    )
                )
                outputs = {
                    QUEUE_WAITS: _compute_new_waits(deduped, max_wait_sec),
                    ARRIVALS: deduped.where("is_new"),
                }
                run_concurrently(
                    warehouse.spark,
                    [partial(tx.append, *output) for output in outputs.items()],
                )

            if metrics["rows"]:
                transact_once(warehouse, QUEUE_WAITS.name, batch_id, match_arrivals)

    maintenance = StreamMaintenance(tables=(ARRIVALS, QUEUE_WAITS))
    return start_stream(
        arrivals, warehouse, QUEUE_WAITS.name, handle_batch, every, maintenance
    )


def _compute_new_waits(arrivals: DataFrame, max_wait_sec: int) -> DataFrame:
    """Compute waits from deduplicated arrivals, requiring `is_new` on either side so each pair is emitted once."""
    messages = arrivals.where(F.isnull("attempt_id"))
    messages = messages.selectExpr(
        "message_id", "moment AS enqueued_at", "is_new AS is_new_message"
    )
    attempts = arrivals.where(F.isnotnull("attempt_id")).withColumnRenamed(
        "moment", "started_at"
    )
    wait_micros = micros_between("enqueued_at", "started_at")
    within_max_wait = wait_micros.between(0, max_wait_sec * MICROS_PER_SECOND)
    pairs = attempts.join(messages, "message_id").where(
        within_max_wait & F.expr("is_new OR is_new_message")
    )
    return pairs.withColumn("wait_sec", wait_micros / MICROS_PER_SECOND)
