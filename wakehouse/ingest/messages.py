"""Decode and build file-ready messages, and route failed deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_ship, key_type
from wakehouse.functions.json_values import as_integer, as_string, with_json_fields
from wakehouse.functions.times import floor_div, parse_iso_timestamp
from wakehouse.operators.joins import anti_join
from wakehouse.session import run_concurrently
from wakehouse.sources.landing import DEFAULT_BUCKET
from wakehouse.sources.layouts import MIN_ROWS_PER_FILE
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Transaction
from wakehouse.tables import Table

RETRY_LIMIT = 3
WORK_QUEUE = "files"
DEAD_LETTER_QUEUE = "files.dlq"

# Approximate row size, used to estimate a file's output before it is read.
BYTES_PER_ROW = 150

# Maps each decoded column to its source field in the message body.
MESSAGE_FIELDS = {
    "file_key": "file_key",
    "source_id": "source_id",
    "measurement": "measurement",
    "bucket_name": "source_bucket",
    "size": "size",
    "published_at": "timestamp",
}

_ROUTE_COLUMNS = {
    "attempt_id": "bigint",
    "message_id": "bigint",
    "target_queue": "string",
    "next_retry_count": "int",
    "error_header": "string",
    "message_json": "string",
}
OUTBOXES = {
    WORK_QUEUE: Table("retry_outbox", _ROUTE_COLUMNS, write_key="attempt_id"),
    DEAD_LETTER_QUEUE: Table(
        "dead_letter_outbox", _ROUTE_COLUMNS, write_key="attempt_id"
    ),
}


def decode(
    messages: DataFrame,
    columns: Sequence[str] = tuple(MESSAGE_FIELDS),
    default_bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Decode the given MESSAGE_FIELDS columns (all by default) from each message body.

    All decoded columns are null unless the body is exactly one complete JSON object. A field that is missing or
    has the wrong type is treated as null without affecting the others.
    """
    parsed = with_json_fields(
        messages, "message_json", [MESSAGE_FIELDS[name] for name in columns], "body"
    )
    values = {
        name: (as_integer if name == "size" else as_string)(
            f"body.{MESSAGE_FIELDS[name]}"
        )
        for name in columns
    }
    if "bucket_name" in values:
        values["bucket_name"] = F.when(
            F.isnotnull("body"),
            F.coalesce(values["bucket_name"], F.lit(default_bucket)),
        )
    decoded = parsed.withColumns(values).drop("body")
    return (
        decoded.withColumn("published_at", parse_iso_timestamp("published_at"))
        if "published_at" in values
        else decoded
    )


def filter_with_file_key(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode `file_key` and the given columns, keeping only messages with a non-null `file_key`."""
    return decode(messages, ["file_key", *columns]).where(F.isnotnull("file_key"))


def is_announcement() -> Column:
    """Check whether a message is an original file notification rather than a retry."""
    return F.coalesce("retry_count", F.lit(0)) == 0


def estimate_output_files(
    messages: DataFrame,
    bytes_per_row: int = BYTES_PER_ROW,
    rows_per_file: int = MIN_ROWS_PER_FILE,
) -> DataFrame:
    """Estimate each input file's row count and output file count from the size reported in its messages."""
    estimated_rows = floor_div(F.col("size"), bytes_per_row)
    output_parts = F.greatest(floor_div(estimated_rows, rows_per_file), F.lit(1))
    return (
        filter_with_file_key(messages, "size")
        .groupBy("file_key")
        .agg(F.coalesce(F.max("size"), F.lit(0)).alias("size"))
        .withColumns(
            {
                "estimated_rows": estimated_rows,
                "output_parts": output_parts,
                "single_file": output_parts == 1,
            }
        )
    )


def announcements(
    listing: DataFrame,
    published_at: datetime,
    bucket: str = DEFAULT_BUCKET,
    registered_types: Sequence[str] = ("gps",),
) -> DataFrame:
    """Rebuild a file-ready message from the key of each file under a ship prefix in `bucket`.

    Unregistered types fall back to the first registered type. The message includes the bucket name only if it
    differs from the default.
    """
    key = F.col("file_key")
    known_type = F.when(F.col("key_type").isin(*registered_types), F.col("key_type"))
    body = [
        key,
        "source_id",
        "measurement",
        F.lit(published_at.isoformat()).alias("timestamp"),
        "size",
    ]
    if bucket != DEFAULT_BUCKET:
        body.append(F.lit(bucket).alias("source_bucket"))
    return (
        listing.where((F.col("bucket_name") == bucket) & key.contains("/"))
        .select(
            key,
            key_ship(key).alias("source_id"),
            key_type(key).alias("key_type"),
            "size_bytes",
        )
        .withColumn("measurement", F.coalesce(known_type, F.lit(registered_types[0])))
        .withColumn("size", F.col("size_bytes"))
        .withColumn("message_json", F.to_json(F.struct(*body)))
        .drop("size_bytes")
    )


def route_failures(
    attempts: DataFrame, messages: DataFrame, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Route failed deliveries to the work queue or, at the retry limit, to the dead-letter queue with their error."""
    failures = attempts.where(F.col("error_text").isNotNull())
    failures = failures.select(
        "attempt_id", "message_id", "retry_count", "error_text"
    ).distinct()
    retries_exhausted = F.col("retry_count") >= retry_limit
    return failures.join(
        messages.select("message_id", "message_json").distinct(), "message_id", "left"
    ).select(
        "attempt_id",
        "message_id",
        F.when(retries_exhausted, DEAD_LETTER_QUEUE)
        .otherwise(WORK_QUEUE)
        .alias("target_queue"),
        (F.col("retry_count") + F.when(retries_exhausted, 0).otherwise(1)).alias(
            "next_retry_count"
        ),
        F.when(retries_exhausted, F.col("error_text")).alias("error_header"),
        "message_json",
    )


def post_routes(tx: Transaction, routes: DataFrame) -> dict[str, int]:
    """Append each route to its queue's outbox, skipping attempts already routed. Return counts by queue."""
    with ScratchSpace(tx.base.spark) as scratch:
        new_routes = scratch.keep(
            anti_join(routes, read_outboxes(tx.base), ["attempt_id"])
        )
        writes = [
            partial(tx.append, outbox, new_routes.where(F.col("target_queue") == queue))
            for queue, outbox in OUTBOXES.items()
        ]
        return dict(zip(OUTBOXES, run_concurrently(tx.base.spark, writes)))


def read_outboxes(snapshot: Snapshot) -> DataFrame:
    """Return the union of the retry and dead-letter outboxes."""
    return snapshot.read(OUTBOXES[WORK_QUEUE]).unionByName(
        snapshot.read(OUTBOXES[DEAD_LETTER_QUEUE])
    )
