"""Report of active operational alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakehouse.monitoring import alerts
from wakehouse.plans.defaults import AS_OF
from wakehouse.plans.deliveries import WORKER_CRASH_LOOPS_SQL
from wakehouse.plans.sql_parts import ATTEMPTS, NOW, micros_between
from wakehouse.plans.timeliness import SILENT_SHIPS_SQL
from wakehouse.sources.catalog import read_tables
from wakehouse.tables import FILE_ATTEMPTS, FILE_MESSAGES, LANDING_FILES, MEASUREMENTS


def active_alerts(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Return active alerts: queue backlog, stalled loads, new dead letters, crash loops and ships not being loaded."""
    tables = read_tables(
        spark, path, MEASUREMENTS, LANDING_FILES, FILE_MESSAGES, FILE_ATTEMPTS
    )
    return alerts.active_alerts(*tables, now)


ACTIVE_ALERTS_SQL = f"""
SELECT 'queue_backlog' AS alert, 'files' AS subject, count(DISTINCT message_id) AS amount, min(enqueued_at) AS since
FROM file_messages ANTI JOIN (SELECT * FROM file_attempts WHERE finished_at IS NOT NULL) USING (message_id)
WHERE enqueued_at < {NOW} - INTERVAL 900 SECONDS HAVING amount > 0
UNION ALL
SELECT 'nothing_loaded', 'measurements', {micros_between("max(recorded_at)", NOW)} // 1000000, max(recorded_at)
FROM measurements HAVING max(recorded_at) < {NOW} - INTERVAL 900 SECONDS
UNION ALL
SELECT 'dead_letters', split_part(error_text, ':', 1), count(*), min(finished_at) FROM {ATTEMPTS}
WHERE error_text IS NOT NULL AND retry_count >= 3 AND finished_at >= {NOW} - INTERVAL 24 HOURS GROUP BY 2
UNION ALL
SELECT 'crash_loop', worker_id, CAST(sum(crashes) AS BIGINT), min(first_at) FROM ({WORKER_CRASH_LOOPS_SQL})
WHERE last_at >= {NOW} - INTERVAL 24 HOURS GROUP BY worker_id
UNION ALL
SELECT 'ship_not_loaded', source_id, waiting_files, last_recorded_at FROM ({SILENT_SHIPS_SQL}) WHERE waiting_files > 0
"""
