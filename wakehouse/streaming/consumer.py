"""Queue consumer that loads the files referenced by messages and records the outcome of every message."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakehouse.functions.times import (
    day_pushdown_filter,
    collect_epoch_days,
    days_to_week_buckets,
)
from wakehouse.ingest.batch import DUPLICATE
from wakehouse.ingest.loader import Loader
from wakehouse.ingest.messages import RETRY_LIMIT, decode
from wakehouse.ingest.records import LANDED_FILE_KEY, OK, InputSize, repartition_files
from wakehouse.ingest.registry import entries_uploaded_in, upload_hours
from wakehouse.operators.joins import prefilter_by_batch_keys, anti_join
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import run_concurrently
from wakehouse.sources.landing import DEFAULT_BUCKET
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Transaction
from wakehouse.streaming.landing import LOADED_TABLES
from wakehouse.streaming.runner import StreamMaintenance, start_stream
from wakehouse.tables import (
    FILE_ATTEMPTS,
    FILE_MESSAGES,
    MEASUREMENTS,
    QUARANTINE,
    REGISTRY,
    Table,
)

HANDLED_MESSAGES = replace(
    FILE_MESSAGES,
    columns={**FILE_MESSAGES.columns, "file_key": "string", "outcome": "string"},
)
DEAD_LETTERS = Table("dead_letters", {**FILE_MESSAGES.columns, "error_text": "string"})
_LOGS = (HANDLED_MESSAGES, FILE_ATTEMPTS, DEAD_LETTERS)

# File outcomes, highest precedence first. If several messages reference a file, the highest-precedence one is used.
OUTCOMES = ("loaded", "duplicate", "rejected", "failed", "not_found", "unreadable")


@dataclass(frozen=True)
class MessageBatch:
    """A deduplicated batch of messages with their `bucket_name` and `file_key`, and the hours and days they cover."""

    messages: DataFrame
    received_at: datetime
    count: int
    upload_hours: list[int]
    enqueued_days: list[int]

    @classmethod
    def of(
        cls, messages: DataFrame, default_bucket: str, scratch: ScratchSpace
    ) -> MessageBatch:
        """Deduplicate and decode the messages, materializing the result so that they are decoded only once."""
        received_at = datetime.now(UTC)
        decoded, metrics = scratch.keep_and_measure(
            decode(messages.distinct(), ["bucket_name", "file_key"], default_bucket),
            upload_hours=upload_hours(),
            enqueued=collect_epoch_days("enqueued_at"),
        )
        return cls(
            decoded,
            received_at,
            metrics["rows"],
            metrics["upload_hours"],
            metrics["enqueued"],
        )

    def entries_in(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Return the registry or quarantine entries that may match the files in this batch."""
        return self.narrow(entries_uploaded_in(snapshot, table, self.upload_hours))

    def not_handled_in(self, snapshot: Snapshot) -> DataFrame:
        """Return unhandled messages. Redeliveries keep their enqueue time, so only the batch's days are scanned."""
        handled = snapshot.read(FILE_MESSAGES, days_to_week_buckets(self.enqueued_days))
        handled = self.narrow(
            handled.where(day_pushdown_filter("enqueued_at", self.enqueued_days)),
            "message_id",
        )
        return anti_join(self.messages, handled, ["message_id"])

    def narrow(self, rows: DataFrame, key: str = "file_key") -> DataFrame:
        """Prefilter stored rows at scan time, skipping keys that are not in this batch."""
        return prefilter_by_batch_keys(rows, self.messages, key, self.count)


@dataclass(frozen=True)
class Consumer:
    """Processes a message stream in micro-batches. Consumers that share a warehouse must have unique names.

    Each attempt fetches, loads and cleans up a message's file. If any step fails, the message is retried until its
    retry count reaches `retry_limit`, then written to DEAD_LETTERS with its last error. Every attempt is logged in
    FILE_ATTEMPTS with its own error. A message is complete once its HANDLED_MESSAGES row is committed, which happens
    last; if the consumer stops between the load and that commit, the replay finds the file already registered.
    """

    loader: Loader
    retry_limit: int = RETRY_LIMIT
    default_bucket: str = DEFAULT_BUCKET
    retry_pause_sec: float = 1.0
    name: str = "consumer"
    upkeep: StreamMaintenance = StreamMaintenance()

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream with the FILE_MESSAGES schema."""
        warehouse = self.loader.warehouse
        maintenance = replace(self.upkeep, tables=(*LOADED_TABLES, *_LOGS))
        return start_stream(
            messages,
            warehouse,
            self.name,
            lambda rows, _: self.handle(rows),
            every,
            maintenance,
        )

    def handle(self, messages: DataFrame) -> None:
        """Process one batch idempotently. Failed messages are retried together after a shared delay."""
        warehouse = self.loader.warehouse
        retryable = F.isnotnull("error_text") & (F.col("retries") < self.retry_limit)
        with ScratchSpace(warehouse.spark) as scratch:
            batch = MessageBatch.of(messages, self.default_bucket, scratch)
            snapshot = warehouse.snapshot()
            pending, attempts = (
                batch.not_handled_in(snapshot).withColumn("retries", _retry_count()),
                [],
            )
            while True:
                results = self._try(pending, batch, scratch)
                results, metrics = scratch.keep_and_measure(
                    results, again=F.count_if(retryable)
                )
                attempts.append(results)
                if not metrics["again"]:
                    break
                sleep(self.retry_pause_sec)
                pending = (
                    results.where(retryable)
                    .select(*pending.columns)
                    .withColumn("retries", F.col("retries") + 1)
                )
            warehouse.transact(
                lambda tx: self._record(tx, union_by_name(*attempts), snapshot)
            )

    def _try(
        self, pending: DataFrame, batch: MessageBatch, scratch: ScratchSpace
    ) -> DataFrame:
        """Attempt each message once, adding its `outcome`, `error_text`, `started_at` and `finished_at`."""
        started_at = datetime.now(UTC)
        snapshot = self.loader.warehouse.snapshot()
        num_tasks = InputSize(files=batch.count, total_bytes=0, largest_bytes=0).tasks(
            snapshot.spark
        )
        requested = repartition_files(
            pending.select(*LANDED_FILE_KEY).distinct(), num_tasks
        )
        lookups, metrics = scratch.keep_and_measure(
            self.loader.landing.look_up(requested), files=F.count("size_bytes")
        )
        candidates = [
            lookups.selectExpr(
                "file_key",
                "error_text",
                "IF(file_key IS NULL, 'unreadable', 'not_found') AS outcome",
            ),
            batch.entries_in(snapshot, REGISTRY).selectExpr(
                "file_key", "'duplicate' AS outcome"
            ),
            batch.entries_in(snapshot, QUARANTINE).selectExpr(
                "file_key", "'rejected' AS outcome"
            ),
        ]
        if metrics["files"]:
            load_results = self.loader.try_each(
                lookups.where(F.isnotnull("size_bytes")), snapshot, scratch
            )
            outcome_expr = f"decode(verdict, NULL, 'failed', '{OK}', 'loaded', '{DUPLICATE}', 'duplicate', 'rejected')"
            candidates.append(
                load_results.selectExpr(
                    "file_key", "error_text", f"{outcome_expr} AS outcome"
                )
            )
        results = pending.join(
            _classify_file_outcomes(union_by_name(*candidates)),
            F.expr("file_key <=> named_file"),
        ).drop("named_file")
        return results.withColumns(
            {"started_at": F.lit(started_at), "finished_at": F.lit(datetime.now(UTC))}
        )

    def _record(self, tx: Transaction, results: DataFrame, snapshot: Snapshot) -> None:
        """Record all attempts, skipping messages that another consumer has handled since `snapshot`."""
        results = anti_join(
            results, tx.base.read_added(FILE_MESSAGES, snapshot), ["message_id"]
        )
        attempts = results.withColumns(
            {
                "attempt_id": F.xxhash64("message_id", "retries"),
                "worker_id": F.lit(self.name),
                "retry_count": F.col("retries"),
            }
        )
        retries_exhausted = F.isnotnull("error_text") & (
            F.col("retries") >= self.retry_limit
        )
        outputs = {
            HANDLED_MESSAGES: results.groupBy(*FILE_MESSAGES.columns, "file_key").agg(
                _best_outcome()
            ),
            FILE_ATTEMPTS: attempts,
            DEAD_LETTERS: attempts.where(retries_exhausted).hint("rebalance"),
        }
        run_concurrently(
            tx.base.spark, [partial(tx.append, *output) for output in outputs.items()]
        )


def summarize_file_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the outcome, message count and loaded row count for each file referenced by a handled message."""
    handled = snapshot.read(HANDLED_MESSAGES).select("file_key", "outcome")
    return (
        union_by_name(
            handled,
            snapshot.read(MEASUREMENTS)
            .where(F.isnotnull("file_key"))
            .select("file_key"),
        )
        .groupBy("file_key")
        .agg(
            _best_outcome(),
            F.count("outcome").alias("messages"),
            F.count_if(F.isnull("outcome")).alias("table_rows"),
        )
        .where(F.col("messages") > 0)
    )


def summarize_file_attempts(snapshot: Snapshot) -> DataFrame:
    """Return each attempted file's outcome (done or dead letter), attempt count, last error and loaded row count."""
    attempts = snapshot.read(FILE_ATTEMPTS).select(
        "file_key", "attempt_id", "started_at", "error_text"
    )
    dead_letters = decode(snapshot.read(DEAD_LETTERS), ["file_key"]).select(
        "file_key", F.lit(True).alias("dead")
    )
    measurements = snapshot.read(MEASUREMENTS).select(
        "file_key", F.lit(True).alias("stored")
    )
    return (
        union_by_name(attempts, dead_letters, measurements)
        .groupBy("file_key")
        .agg(
            F.expr("IF(count(dead) > 0, 'dead_letter', 'done') AS outcome"),
            F.count("attempt_id").alias("tries"),
            F.expr(
                "max_by(error_text, started_at) FILTER (WHERE error_text IS NOT NULL) AS last_error"
            ),
            F.count("stored").alias("table_rows"),
        )
        .where("tries > 0")
    )


def _classify_file_outcomes(candidates: DataFrame) -> DataFrame:
    """Resolve an attempt's candidate outcomes to one `outcome` per `named_file`, with `error_text` on failure.

    A null `named_file` means the message has no file key. A missing file is an error only if no other outcome applies.
    """
    error_text = """CASE outcome WHEN 'unreadable' THEN 'SchemaError: the message names no file'
                                 WHEN 'not_found' THEN any_error ELSE failure END"""
    return (
        candidates.groupBy(F.col("file_key").alias("named_file"))
        .agg(
            F.max("error_text").alias("any_error"),
            F.expr("max(IF(outcome = 'failed', error_text, NULL)) AS failure"),
            _best_outcome(),
        )
        .select("named_file", "outcome", F.expr(error_text).alias("error_text"))
    )


def _retry_count() -> Column:
    """Return the retry count, treating null or negative values as 0 so that no message gets extra attempts."""
    return F.greatest("retry_count", F.lit(0))


def _best_outcome() -> Column:
    """Return an aggregate expression selecting the `outcome` with the highest precedence in OUTCOMES."""
    precedence = F.lit(list(OUTCOMES))
    return F.element_at(
        precedence, F.min(F.array_position(precedence, F.col("outcome"))).cast("int")
    ).alias("outcome")
