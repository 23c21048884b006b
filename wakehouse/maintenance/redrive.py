"""Redrive dead-lettered messages for another round of retries once the underlying outage is resolved."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_ship, key_type
from wakehouse.monitoring.deliveries import (
    PERMANENT_ERRORS,
    delivery_status,
    error_type,
)
from wakehouse.operators.joins import anti_join

# Deduplication key for redriven messages. A file gets a new message only after it has failed again.
REDRIVE_KEY = ("file_key", "after_failures")


def build_redrive_messages(
    attempts: DataFrame, listing: DataFrame, registry: DataFrame, now: datetime
) -> DataFrame:
    """Build a new `message_json` for each retryable dead-lettered file.

    A file is retryable if its last error was transient, it is not registered, and it is still in the landing area.
    The message uses the file's actual bucket, which also corrects notifications that named the wrong one.
    """
    files = delivery_status(attempts).withColumn("error_type", error_type("last_error"))
    retryable = files.where(
        (F.col("status") == "dead_letter")
        & ~F.col("error_type").isin(*PERMANENT_ERRORS)
    )
    body = F.struct(
        "file_key",
        key_ship(F.col("file_key")).alias("source_id"),
        key_type(F.col("file_key")).alias("measurement"),
        F.lit(now.isoformat()).alias("timestamp"),
        F.col("size_bytes").alias("size"),
        F.col("bucket_name").alias("source_bucket"),
        F.col("failures").alias("after_failures"),
    )
    return anti_join(
        retryable.join(listing, "file_key"), registry, ["file_key"]
    ).select(
        "file_key",
        "bucket_name",
        "size_bytes",
        "failures",
        "error_type",
        F.to_json(body).alias("message_json"),
    )
