"""Plans for monitoring workers and delivery attempts, and for redriving dead letters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakehouse.maintenance.redrive import REDRIVE_KEY, build_redrive_messages
from wakehouse.monitoring import deliveries
from wakehouse.plans.defaults import AS_OF, output_queue, output_warehouse
from wakehouse.plans.sql_parts import ATTEMPTS, NOW, micros_between
from wakehouse.sources.catalog import read_table, read_tables
from wakehouse.sources.scratch import checkpoint
from wakehouse.tables import FILE_ATTEMPTS, LANDING_FILES, MEASUREMENTS, REGISTRY


def file_delivery_status(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's current status based on all its delivery attempts."""
    return deliveries.delivery_status(read_table(spark, path, FILE_ATTEMPTS))


FILE_DELIVERY_STATUS_SQL = f"""
SELECT file_key,
       CASE WHEN bool_or(finished_at IS NOT NULL AND error_text IS NULL) THEN 'done'
            WHEN bool_or(error_text IS NOT NULL AND retry_count >= 3) THEN 'dead_letter'
            WHEN count(error_text) > 0 THEN 'retrying' ELSE 'in_flight' END AS status,
       count(*) AS attempts, count(error_text) AS failures, max(started_at) AS last_started_at,
       last(error_text ORDER BY started_at, attempt_id) FILTER (error_text IS NOT NULL) AS last_error
FROM {ATTEMPTS} WHERE file_key IS NOT NULL GROUP BY file_key
"""


def classify_delivery_errors(spark: SparkSession, path: str) -> DataFrame:
    """Count permanent and transient failures by error type, along with retries wasted on permanent errors."""
    return deliveries.error_classes(read_table(spark, path, FILE_ATTEMPTS))


CLASSIFY_DELIVERY_ERRORS_SQL = f"""
SELECT error_type, CASE WHEN permanent THEN 'permanent' ELSE 'transient' END AS error_class,
       count(*) AS failures, count(DISTINCT file_key) AS files,
       count(*) FILTER (retry_count >= 3) AS dead_letters,
       count(*) FILTER (permanent AND retry_count > 0) AS wasted_retries
FROM (SELECT *, split_part(error_text, ':', 1) AS error_type,
             error_type IN ('JSONDecodeError', 'SchemaError') AS permanent
      FROM {ATTEMPTS} WHERE error_text IS NOT NULL)
GROUP BY error_type, permanent
"""


def ingest_metrics_per_ship(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Write and return per-ship counts of rows, files, failures, dead letters and failed deletes."""
    metrics = deliveries.ship_load_metrics(
        *read_tables(spark, path, MEASUREMENTS, FILE_ATTEMPTS)
    )
    warehouse = output_warehouse(spark, output)
    warehouse.replace(deliveries.SHIP_METRICS, metrics)
    return warehouse.read(deliveries.SHIP_METRICS)


INGEST_METRICS_PER_SHIP_SQL = f"""
WITH loads AS (
    SELECT source_id, count(*) AS loaded, count(DISTINCT file_key) AS files FROM measurements GROUP BY source_id),
tries AS (
    SELECT split_part(file_key, '/', 1) AS source_id, count(error_text) AS failed,
           count(error_text) FILTER (retry_count >= 3) AS dead,
           count(*) FILTER (starts_with(error_text, 'DeleteError:')) AS undeleted
    FROM {ATTEMPTS} WHERE contains(file_key, '/') GROUP BY ALL)
SELECT source_id, coalesce(loaded, 0) AS rows_processed, coalesce(files, 0) AS files_processed,
       coalesce(failed, 0) AS failures, coalesce(dead, 0) AS dead_letters,
       coalesce(undeleted, 0) AS delete_failures
FROM loads FULL JOIN tries USING (source_id)
"""


def processing_latency_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Build a cumulative histogram of processing latency for each worker."""
    return deliveries.duration_histogram(read_table(spark, path, FILE_ATTEMPTS))


PROCESSING_LATENCY_HISTOGRAM_SQL = f"""
SELECT worker_id, upper_bound,
       count(*) FILTER (upper_bound = '+Inf' OR duration <= TRY_CAST(upper_bound AS BIGINT) * 1000000) AS attempts
FROM (SELECT worker_id, {micros_between("started_at", "finished_at")} AS duration,
             unnest(['1', '5', '10', '30', '60', '300', '900', '+Inf']) AS upper_bound
      FROM {ATTEMPTS} WHERE finished_at IS NOT NULL)
GROUP BY worker_id, upper_bound
"""


def worker_throughput_per_hour(spark: SparkSession, path: str) -> DataFrame:
    """Count successful, failed and unfinished attempts per worker and hour, with total processing time."""
    return deliveries.worker_throughput(read_table(spark, path, FILE_ATTEMPTS))


WORKER_THROUGHPUT_PER_HOUR_SQL = f"""
SELECT worker_id, date_trunc('hour', started_at) AS hour_start,
       count(finished_at) FILTER (error_text IS NULL) AS succeeded, count(error_text) AS failed,
       count(*) - succeeded - failed AS unfinished,
       coalesce(sum({micros_between("started_at", "finished_at")}), 0) / 1e6 AS busy_sec
FROM {ATTEMPTS} GROUP BY worker_id, hour_start
"""


def dead_letter_growth(spark: SparkSession, path: str) -> DataFrame:
    """Count dead letters per hour, with rolling 24-hour and cumulative totals."""
    return deliveries.dead_letter_growth(read_table(spark, path, FILE_ATTEMPTS))


DEAD_LETTER_GROWTH_SQL = f"""
SELECT *,
       CAST(sum(dead_letters) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING) AS BIGINT) AS last_24h,
       CAST(sum(dead_letters) OVER (ORDER BY hour_start) AS BIGINT) AS total_so_far
FROM (SELECT date_trunc('hour', finished_at) AS hour_start, count(*) AS dead_letters FROM {ATTEMPTS}
      WHERE error_text IS NOT NULL AND finished_at IS NOT NULL AND retry_count >= 3 GROUP BY ALL)
"""


def redrive_dead_letters(
    spark: SparkSession, path: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Requeue retryable dead-lettered files on the queue at `output` and return them."""
    messages = checkpoint(
        build_redrive_messages(
            *read_tables(spark, path, FILE_ATTEMPTS, LANDING_FILES, REGISTRY), now
        )
    )
    output_queue(spark, output).publish_once(messages, REDRIVE_KEY)
    return messages.drop("message_json")


REDRIVE_DEAD_LETTERS_SQL = f"""
SELECT file_key, bucket_name, size_bytes, failures, split_part(last_error, ':', 1) AS error_type
FROM ({FILE_DELIVERY_STATUS_SQL}) JOIN landing_files USING (file_key) ANTI JOIN processed_files USING (file_key)
WHERE status = 'dead_letter' AND error_type NOT IN ('JSONDecodeError', 'SchemaError')
"""


def worker_crash_loops(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Detect workers that crashed repeatedly during delivery attempts."""
    return deliveries.crash_loops(read_table(spark, path, FILE_ATTEMPTS), now)


WORKER_CRASH_LOOPS_SQL = f"""
WITH crashes AS (
    SELECT *, lag(started_at) OVER (PARTITION BY worker_id ORDER BY started_at) AS previous
    FROM {ATTEMPTS} WHERE finished_at IS NULL AND started_at < {NOW} - INTERVAL 900 SECONDS),
runs AS (
    SELECT *, sum(if({micros_between("previous", "started_at")} > 300000000, 1, 0))
              OVER (PARTITION BY worker_id ORDER BY started_at) AS run_no
    FROM crashes)
SELECT worker_id, min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) AS crashes, count(DISTINCT file_key) AS files
FROM runs GROUP BY worker_id, run_no HAVING count(*) >= 3
"""
