"""Data timeliness plans: load lag, late arrivals, silent ships, reporting gaps and ingest stalls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakehouse.monitoring import latency, silence
from wakehouse.plans.defaults import AS_OF
from wakehouse.plans.sql_parts import LAG, MESSAGES, NOW, micros_between, epoch_seconds
from wakehouse.sources.catalog import read_table, read_tables
from wakehouse.tables import FILE_ATTEMPTS, FILE_MESSAGES, LANDING_FILES, MEASUREMENTS


def daily_latency_sla(spark: SparkSession, path: str) -> DataFrame:
    """Check the 15-minute latency SLA for each load date."""
    return latency.daily_latency(read_table(spark, path, MEASUREMENTS))


DAILY_LATENCY_SLA_SQL = f"""
SELECT CAST(recorded_at AS DATE) AS load_day, count(*) AS row_count, avg({LAG}) AS avg_sec,
       quantile_cont({LAG}, 0.99) AS p99_sec, max({LAG}) AS max_sec, p99_sec < 900 AS passed
FROM measurements WHERE event_ts IS NOT NULL GROUP BY load_day
"""


def late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Count late-arriving records and future-dated records (clock skew) for each ship."""
    return latency.late_arrivals(read_table(spark, path, MEASUREMENTS))


LATE_ARRIVALS_SQL = f"""
SELECT source_id, count(*) AS timed_rows, count(*) FILTER ({LAG} > 900) AS late_rows,
       count(*) FILTER ({LAG} < 0) AS early_rows, late_rows / timed_rows AS late_share,
       count(DISTINCT file_key) FILTER ({LAG} > 900) AS late_files
FROM measurements WHERE event_ts IS NOT NULL GROUP BY source_id
"""


def approx_lag_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Return the approximate median and tail percentiles of load lag for each ship."""
    return latency.lag_percentiles(read_table(spark, path, MEASUREMENTS))


def file_latency_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Break down each file's latency into ship uplink time, queue wait and load time."""
    return latency.latency_breakdown(
        *read_tables(spark, path, FILE_MESSAGES, FILE_ATTEMPTS, MEASUREMENTS)
    )


FILE_LATENCY_BREAKDOWN_SQL = f"""
SELECT file_key, queued - taken AS link_sec, started - queued AS queue_sec, written - started AS load_sec,
       link_sec + queue_sec + load_sec AS total_sec
FROM (SELECT file_key, {epoch_seconds("min(enqueued_at)")} AS queued FROM {MESSAGES} GROUP BY file_key)
JOIN (SELECT file_key, {epoch_seconds("min(started_at)")} AS started FROM file_attempts GROUP BY file_key)
     USING (file_key)
JOIN (SELECT file_key, {epoch_seconds("max(event_ts)")} AS taken, {epoch_seconds("min(recorded_at)")} AS written
      FROM measurements GROUP BY file_key) USING (file_key)
"""


def silent_ships(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Return ships with no data loaded in the last 24 hours, along with their pending file counts."""
    measurements_df, listing_df = read_tables(spark, path, MEASUREMENTS, LANDING_FILES)
    return silence.silent_ships(
        silence.last_load_times(measurements_df), listing_df, now
    )


SILENT_SHIPS_SQL = f"""
SELECT source_id, last_recorded_at, {micros_between("last_recorded_at", NOW)} // 1000000 AS silent_sec,
       (SELECT count(*) FROM landing_files
        WHERE contains(file_key, '/') AND split_part(file_key, '/', 1) = source_id
          AND modified_at > last_recorded_at) AS waiting_files
FROM (SELECT source_id, max(recorded_at) AS last_recorded_at FROM measurements GROUP BY source_id)
WHERE last_recorded_at < {NOW} - INTERVAL 24 HOURS
"""


def reporting_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Find gaps of more than 15 minutes between each ship's consecutive readings."""
    return silence.reporting_gaps(read_table(spark, path, MEASUREMENTS))


REPORTING_GAPS_SQL = f"""
SELECT *, {micros_between("gap_start", "gap_end")} // 1000000 AS gap_sec
FROM (SELECT source_id, lag(event_ts) OVER (PARTITION BY source_id ORDER BY event_ts) AS gap_start,
             event_ts AS gap_end
      FROM measurements WHERE event_ts IS NOT NULL)
WHERE {micros_between("gap_start", "gap_end")} > 900000000
"""


def ingest_stalls(spark: SparkSession, path: str) -> DataFrame:
    """Find periods of more than 15 minutes with no writes, and count the messages enqueued during each."""
    return silence.ingest_stalls(*read_tables(spark, path, MEASUREMENTS, FILE_MESSAGES))


INGEST_STALLS_SQL = f"""
SELECT *, {micros_between("stall_start", "stall_end")} // 1000000 AS stall_sec,
       (SELECT count(DISTINCT message_id) FROM file_messages
        WHERE enqueued_at > stall_start AND enqueued_at <= stall_end) AS messages_arrived
FROM (SELECT lag(recorded_at) OVER (ORDER BY recorded_at) AS stall_start, recorded_at AS stall_end
      FROM (SELECT DISTINCT recorded_at FROM measurements))
WHERE {micros_between("stall_start", "stall_end")} > 900000000
"""
