"""Landing area plans: file inventory, orphan detection and retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakehouse.ingest.messages import announcements
from wakehouse.maintenance.retention import expire_landing
from wakehouse.monitoring import landing
from wakehouse.plans.defaults import AS_OF, output_queue
from wakehouse.plans.sql_parts import MESSAGES, NOW, micros_between
from wakehouse.sources.catalog import read_table, read_tables
from wakehouse.sources.landing import DEFAULT_BUCKET, LandingArea
from wakehouse.tables import FILE_MESSAGES, LANDING_FILES, QUARANTINE, REGISTRY


def landing_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Summarize file counts, sizes and unprocessed files per bucket and ship prefix."""
    return landing.inventory(*read_tables(spark, path, LANDING_FILES, REGISTRY))


LANDING_INVENTORY_SQL = """
SELECT bucket_name, CASE WHEN contains(file_key, '/') THEN split_part(file_key, '/', 1) ELSE '' END AS prefix,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(size_bytes) AS largest_bytes,
       min(modified_at) AS oldest_at,
       count(*) FILTER (file_key NOT IN (SELECT file_key FROM processed_files)) AS unprocessed_files
FROM landing_files GROUP BY bucket_name, prefix
"""


def upload_metrics_per_ship(spark: SparkSession, path: str) -> DataFrame:
    """Count each ship's uploaded files and bytes, files with no notification, and duplicate notifications."""
    return landing.upload_metrics(
        *read_tables(spark, path, LANDING_FILES, FILE_MESSAGES)
    )


UPLOAD_METRICS_PER_SHIP_SQL = f"""
SELECT split_part(file_key, '/', 1) AS source_id, count(*) AS files,
       TRY_CAST(sum(coalesce(size_bytes, size)) AS BIGINT) AS total_bytes,
       count(*) - count(times) AS unannounced_files, CAST(coalesce(sum(times - 1), 0) AS BIGINT) AS reannouncements
FROM (SELECT file_key, max(size) AS size, count(*) AS times FROM {MESSAGES}
      WHERE coalesce(retry_count, 0) = 0 GROUP BY file_key)
FULL JOIN landing_files USING (file_key)
WHERE contains(file_key, '/') GROUP BY ALL
"""


def orphan_files(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Find landing files that are overdue for loading and are neither registered nor quarantined."""
    *tables, messages = read_tables(
        spark, path, LANDING_FILES, REGISTRY, QUARANTINE, FILE_MESSAGES
    )
    return landing.orphan_report(
        landing.find_unprocessed_files(*tables, now), messages, now
    )


ORPHAN_FILES_SQL = f"""
SELECT file_key, bucket_name, size_bytes, {micros_between("modified_at", NOW)} // 1000000 AS age_sec,
       file_key IN (SELECT file_key FROM {MESSAGES} WHERE file_key IS NOT NULL) AS announced
FROM landing_files ANTI JOIN processed_files USING (file_key) ANTI JOIN quarantined_inputs USING (file_key)
WHERE modified_at < {NOW} - INTERVAL 900 SECONDS
"""


def expire_landing_files(
    spark: SparkSession,
    path: str,
    now: datetime = AS_OF,
    archive_from: str | None = None,
) -> DataFrame:
    """List landing files that are at least 24 hours old and whether each was processed.

    This is a dry run unless `archive_from` names a landing area, whose expired files are then moved to its archive.
    """
    landing_area = LandingArea(spark, archive_from) if archive_from else None
    return expire_landing(
        *read_tables(spark, path, LANDING_FILES, REGISTRY), now, clear_from=landing_area
    )


EXPIRE_LANDING_FILES_SQL = f"""
SELECT file_key, bucket_name, size_bytes, modified_at,
       file_key IN (SELECT file_key FROM processed_files) AS processed
FROM landing_files WHERE modified_at <= {NOW} - INTERVAL 24 HOURS
"""


def reannounce_landing_files(
    spark: SparkSession,
    path: str,
    bucket: str = DEFAULT_BUCKET,
    registered_types: Sequence[str] = ("gps",),
    output: str | None = None,
) -> DataFrame:
    """Publish a new notification for each file under a ship prefix to the `output` queue and return the messages."""
    messages = announcements(
        read_table(spark, path, LANDING_FILES),
        datetime.now(UTC),
        bucket,
        registered_types,
    )
    output_queue(spark, output).publish(messages)
    return messages


# The result of `reannounce_landing_files`, excluding message_json, which contains the publish timestamp.
ANNOUNCED_FIELDS_SQL = """
SELECT file_key, source_id,
       split_part(CASE WHEN starts_with(name, source_id || '_') THEN substr(name, length(source_id) + 2)
                       ELSE name END, '_', 1) AS key_type,
       'gps' AS measurement, size_bytes AS size
FROM (SELECT *, split_part(file_key, '/', 1) AS source_id, substr(file_key, length(source_id) + 2) AS name
      FROM landing_files WHERE bucket_name = 'telemetry' AND contains(file_key, '/'))
"""
