"""Landing area reports. They use the file listing and never read file contents."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_ship
from wakehouse.functions.times import whole_seconds_between
from wakehouse.ingest.messages import is_announcement, filter_with_file_key
from wakehouse.operators.joins import anti_join, with_match_flag
from wakehouse.operators.shapes import union_by_name

LANDING_TTL = timedelta(days=1)


def inventory(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Count files, bytes and unprocessed files per bucket and ship prefix."""
    prefix = F.coalesce(key_ship(F.col("file_key")), F.lit(""))
    return (
        with_match_flag(listing, registry, "file_key", "processed")
        .groupBy("bucket_name", prefix.alias("prefix"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            F.min("modified_at").alias("oldest_at"),
            F.count_if(~F.col("processed")).alias("unprocessed_files"),
        )
    )


def find_unprocessed_files(
    listing: DataFrame,
    registry: DataFrame,
    quarantine: DataFrame,
    now: datetime,
    min_age_sec: int = 900,
) -> DataFrame:
    """Return listed files older than `min_age_sec` that are neither registered nor quarantined."""
    processed_keys = registry.select("file_key").union(quarantine.select("file_key"))
    old_files = listing.where(
        F.col("modified_at") < now - timedelta(seconds=min_age_sec)
    )
    return anti_join(old_files, processed_keys, ["file_key"])


def orphan_report(
    unprocessed_files: DataFrame, messages: DataFrame, now: datetime
) -> DataFrame:
    """Report the age of each file from `find_unprocessed_files` and whether any message announced it."""
    age_sec = whole_seconds_between("modified_at", F.lit(now)).alias("age_sec")
    flagged = with_match_flag(
        unprocessed_files, filter_with_file_key(messages), "file_key", "announced"
    )
    return flagged.select("file_key", "bucket_name", "size_bytes", age_sec, "announced")


def expired_files(
    listing: DataFrame, registry: DataFrame, now: datetime, ttl: timedelta = LANDING_TTL
) -> DataFrame:
    """Return files whose TTL has expired. If `processed` is false, the file's records were never loaded."""
    expired = listing.where(F.col("modified_at") <= now - ttl)
    expired = expired.select("file_key", "bucket_name", "size_bytes", "modified_at")
    return with_match_flag(expired, registry, "file_key", "processed")


def upload_metrics(listing: DataFrame, messages: DataFrame) -> DataFrame:
    """Count announced or currently listed files, their bytes and announcement anomalies per ship prefix.

    An unannounced file means that the ship's message was lost; a reannouncement means that it was resent.
    """
    announced = filter_with_file_key(messages.where(is_announcement()), "size").select(
        "message_id", "file_key", "size"
    )
    files = (
        union_by_name(announced.distinct(), listing.select("file_key", "size_bytes"))
        .where(F.col("file_key").contains("/"))
        .groupBy("file_key")
        .agg(
            F.coalesce(F.max("size_bytes"), F.max("size")).alias("size"),
            F.count("message_id").alias("times"),
        )
    )
    return files.groupBy(key_ship(F.col("file_key")).alias("source_id")).agg(
        F.count("*").alias("files"),
        F.try_sum("size").alias("total_bytes"),
        F.count_if(F.col("times") == 0).alias("unannounced_files"),
        F.sum(F.greatest(F.col("times") - 1, F.lit(0))).alias("reannouncements"),
    )
