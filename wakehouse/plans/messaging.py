"""Work queue plans: message decoding, failure routing and queue metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakehouse.ingest import messages
from wakehouse.monitoring import work_queue
from wakehouse.plans.defaults import output_warehouse
from wakehouse.plans.sql_parts import ATTEMPTS, MESSAGES, micros_between
from wakehouse.sources.catalog import read_table, read_tables
from wakehouse.tables import FILE_ATTEMPTS, FILE_MESSAGES


def decode_messages(spark: SparkSession, path: str) -> DataFrame:
    """Parse message bodies into typed columns and deduplicate the result."""
    messages_df = read_table(spark, path, FILE_MESSAGES).select(
        "message_id", "message_json"
    )
    return messages.decode(messages_df).drop("message_json").distinct()


DECODE_MESSAGES_SQL = f"""
SELECT message_id, file_key, source_id, measurement, bucket_name, size, published_at FROM {MESSAGES}
"""


def plan_output_files(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the number of output files for each enqueued file from its size."""
    return messages.estimate_output_files(read_table(spark, path, FILE_MESSAGES))


PLAN_OUTPUT_FILES_SQL = f"""
SELECT file_key, size, size // 150 - CAST(size % 150 < 0 AS INTEGER) AS estimated_rows,
       greatest(estimated_rows // 50000, 1) AS output_parts, output_parts = 1 AS single_file
FROM (SELECT file_key, coalesce(max(size), 0) AS size FROM {MESSAGES} WHERE file_key IS NOT NULL GROUP BY file_key)
"""


def route_failed_deliveries(
    spark: SparkSession,
    path: str,
    retry_limit: int = messages.RETRY_LIMIT,
    output: str | None = None,
) -> DataFrame:
    """Write each failed delivery to the retry or dead-letter outbox, and return both outboxes."""
    routes_df = messages.route_failures(
        *read_tables(spark, path, FILE_ATTEMPTS, FILE_MESSAGES), retry_limit
    )
    warehouse = output_warehouse(spark, output)
    warehouse.transact(partial(messages.post_routes, routes=routes_df))
    return messages.read_outboxes(warehouse.snapshot())


ROUTE_FAILED_DELIVERIES_SQL = f"""
SELECT attempt_id, message_id, CASE WHEN retry_count < 3 THEN 'files' ELSE 'files.dlq' END AS target_queue,
       CASE WHEN retry_count < 3 THEN retry_count + 1 ELSE retry_count END AS next_retry_count,
       CASE WHEN retry_count >= 3 THEN error_text END AS error_header, message_json
FROM {ATTEMPTS} LEFT JOIN (SELECT DISTINCT message_id, message_json FROM file_messages) USING (message_id)
WHERE error_text IS NOT NULL
"""


def duplicate_announcements(spark: SparkSession, path: str) -> DataFrame:
    """Return files that were enqueued more than once, not counting retries."""
    return work_queue.duplicate_announcements(read_table(spark, path, FILE_MESSAGES))


DUPLICATE_ANNOUNCEMENTS_SQL = f"""
SELECT file_key, count(*) FILTER (is_first) AS announcements, count(*) FILTER (NOT is_first) AS retries,
       min(enqueued_at) FILTER (is_first) AS first_at, max(enqueued_at) FILTER (is_first) AS last_at
FROM (SELECT *, coalesce(retry_count, 0) = 0 AS is_first FROM {MESSAGES})
WHERE file_key IS NOT NULL GROUP BY file_key HAVING announcements >= 2
"""


def queue_depth_per_minute(spark: SparkSession, path: str) -> DataFrame:
    """Return the queue depth at the end of each minute that had traffic."""
    depth_df = work_queue.queue_depth(
        *read_tables(spark, path, FILE_MESSAGES, FILE_ATTEMPTS)
    )
    return depth_df.withColumnRenamed("slot_start", "minute_start")


QUEUE_DEPTH_PER_MINUTE_SQL = """
WITH queued AS (SELECT DISTINCT message_id, enqueued_at FROM file_messages),
moves AS (
    SELECT enqueued_at AS moment, true AS is_arrival FROM queued
    UNION ALL
    SELECT greatest(enqueued_at, min(finished_at)), false
    FROM queued JOIN file_attempts USING (message_id)
    WHERE finished_at IS NOT NULL GROUP BY message_id, enqueued_at)
SELECT *, CAST(sum(arrived - departed) OVER (ORDER BY minute_start) AS BIGINT) AS depth
FROM (SELECT date_trunc('minute', moment) AS minute_start, count(*) FILTER (is_arrival) AS arrived,
             count(*) FILTER (NOT is_arrival) AS departed
      FROM moves GROUP BY ALL)
"""


def queue_wait_by_size(spark: SparkSession, path: str) -> DataFrame:
    """Summarize time to first delivery by file size, to detect head-of-line blocking by large files."""
    return work_queue.wait_by_size(
        *read_tables(spark, path, FILE_MESSAGES, FILE_ATTEMPTS)
    )


QUEUE_WAIT_BY_SIZE_SQL = f"""
SELECT from_bytes, count(*) AS messages, avg(wait) AS avg_wait_sec, max(wait) AS max_wait_sec,
       quantile_cont(wait, 0.99) AS p99_wait_sec
FROM (SELECT CAST(pow(10, length(CAST(size AS VARCHAR)) - 1) AS BIGINT) AS from_bytes,
             CAST(floor({micros_between("enqueued_at", "min(started_at)")} / 1e6) AS BIGINT) AS wait
      FROM {MESSAGES} JOIN file_attempts USING (message_id) WHERE size > 0 GROUP BY message_id, size, enqueued_at)
GROUP BY from_bytes
"""


def worker_scaling_plan(
    spark: SparkSession, path: str, utilization: float = 0.7
) -> DataFrame:
    """Return the required and active worker counts for each hour."""
    return work_queue.estimate_required_workers(
        *read_tables(spark, path, FILE_MESSAGES, FILE_ATTEMPTS), utilization
    )


WORKER_SCALING_PLAN_SQL = f"""
SELECT *,
       (SELECT count(DISTINCT worker_id) FROM file_attempts WHERE date_trunc('hour', started_at) = hour_start)
           AS active_workers,
       CAST(ceil((backlog + arrived) * (SELECT avg({micros_between("started_at", "finished_at")} / 1e6) FROM {ATTEMPTS})
                 / (3600 * 0.7)) AS BIGINT) AS needed_workers
FROM (SELECT date_trunc('hour', minute_start) AS hour_start,
             first(depth - arrived + departed ORDER BY minute_start) AS backlog,
             CAST(sum(arrived) AS BIGINT) AS arrived
      FROM ({QUEUE_DEPTH_PER_MINUTE_SQL}) GROUP BY hour_start)
"""
