"""Completeness and data quality audits for the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakehouse.monitoring import audits, inspection, quality, scorecard, storage
from wakehouse.plans.defaults import AS_OF
from wakehouse.plans.sql_parts import LAG, MESSAGES, NOW, loadable_rows
from wakehouse.sources.catalog import open_tables, read_table, read_tables
from wakehouse.sources.scratch import checkpoint
from wakehouse.tables import (
    FILE_ATTEMPTS,
    FILE_MESSAGES,
    LANDING_FILES,
    LEGACY_MEASUREMENTS,
    MEASUREMENTS,
    QUARANTINE,
    RAW_RECORDS,
    REGISTRY,
    weeks_between,
)

log = logging.getLogger(__name__)

_DRIFT_TABLES = (MEASUREMENTS.name, LEGACY_MEASUREMENTS.name, RAW_RECORDS.name)


def warehouse_inspection_report(spark: SparkSession, path: str) -> DataFrame:
    """Log the table's schema, size and latest rows, and return each ship's row count, latest reading and lag."""
    measurements = open_tables(spark, path).stored(MEASUREMENTS.name)
    log.info(inspection.describe_table(measurements))
    return inspection.ship_overview(measurements)


WAREHOUSE_INSPECTION_REPORT_SQL = f"""
SELECT source_id, count(*) AS row_count, max(event_ts) AS latest,
       round(100 * sum({LAG}) / count(event_ts)) / 100 AS avg_lag_sec, max({LAG}) AS max_lag_sec
FROM measurements GROUP BY source_id
"""


def requirements_scorecard(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Check latency, load parallelism, volume, completeness, file size and schema."""
    return scorecard.build_scorecard(
        spark, scorecard.run_checks(open_tables(spark, path), now)
    )


def recent_latency(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Compute the exact p99 and mean load lag for readings from the last 20 minutes."""
    recent = read_table(
        spark, path, MEASUREMENTS, weeks_between(now - scorecard.LATENCY_WINDOW)
    )
    return scorecard.recent_latency(recent, now)


RECENT_LATENCY_SQL = f"""
SELECT count(*) AS recent_rows,
       coalesce(CAST(round(quantile_cont(CAST({LAG} AS DECIMAL(18, 4)), 0.99), 1) AS DOUBLE), 0) AS p99_sec,
       coalesce(round(10 * sum({LAG}) / count(*)) / 10, 0) AS avg_sec
FROM measurements WHERE event_ts >= {NOW} - INTERVAL 20 MINUTES
"""


def busiest_load_minutes(spark: SparkSession, path: str, limit: int = 10) -> DataFrame:
    """Return the minutes with the most distinct ships loaded, as a measure of actual load parallelism."""
    return scorecard.busiest_load_minutes(read_table(spark, path, MEASUREMENTS), limit)


BUSIEST_LOAD_MINUTES_SQL = """
SELECT date_trunc('minute', recorded_at) AS minute_start, count(DISTINCT source_id) AS ships
FROM measurements GROUP BY minute_start ORDER BY ships DESC, minute_start LIMIT 10
"""


def registry_differences(spark: SparkSession, path: str) -> DataFrame:
    """Find files that are in the measurements table but not in the registry, or vice versa."""
    return audits.registry_differences(
        *read_tables(spark, path, MEASUREMENTS, REGISTRY)
    )


REGISTRY_DIFFERENCES_SQL = """
SELECT file_key, 'unregistered' AS problem, count(*) AS table_rows, CAST(0 AS BIGINT) AS registry_rows
FROM measurements ANTI JOIN processed_files USING (file_key) WHERE file_key IS NOT NULL GROUP BY file_key
UNION ALL
SELECT file_key, 'no_rows', 0, count(*) FROM processed_files ANTI JOIN measurements USING (file_key) GROUP BY file_key
"""


def no_loss_audit(spark: SparkSession, path: str) -> DataFrame:
    """Return the state of every file that ever landed or was announced, and log whether any were lost."""
    tables = read_tables(
        spark, path, LANDING_FILES, FILE_MESSAGES, REGISTRY, QUARANTINE, FILE_ATTEMPTS
    )
    states = checkpoint(audits.file_states(*tables))
    check = audits.check_no_loss(states)
    log.log(logging.INFO if check.passed else logging.WARNING, "%s", check)
    return states


NO_LOSS_AUDIT_SQL = f"""
WITH named AS (SELECT file_key FROM {MESSAGES} WHERE file_key IS NOT NULL)
SELECT file_key,
       CASE WHEN file_key IN (SELECT file_key FROM processed_files) THEN 'processed'
            WHEN file_key IN (SELECT file_key FROM quarantined_inputs) THEN 'quarantined'
            WHEN file_key IN (SELECT file_key FROM file_attempts
                              WHERE error_text IS NOT NULL AND retry_count >= 3) THEN 'dead_letter'
            WHEN file_key IN (SELECT file_key FROM landing_files) THEN 'pending' ELSE 'lost' END AS state,
       file_key IN (SELECT file_key FROM named) AS announced,
       file_key IN (SELECT file_key FROM landing_files) AS in_landing
FROM (SELECT file_key FROM named UNION SELECT file_key FROM landing_files)
"""


def partial_loads(spark: SparkSession, path: str) -> DataFrame:
    """Find partially loaded files by reconciling against their records in the raw layer."""
    return audits.partial_loads(
        *read_tables(spark, path, RAW_RECORDS, MEASUREMENTS, REGISTRY)
    )


PARTIAL_LOADS_SQL = f"""
SELECT file_key, raw_readings, table_readings, file_key IN (SELECT file_key FROM processed_files) AS registered
FROM (SELECT file_key, count(DISTINCT (source_id, event_ts)) AS raw_readings
      FROM {loadable_rows("raw_records")} WHERE event_ts IS NOT NULL GROUP BY file_key)
JOIN (SELECT file_key, count(DISTINCT (source_id, event_ts)) AS table_readings
      FROM measurements WHERE event_ts IS NOT NULL GROUP BY file_key) USING (file_key)
WHERE table_readings < raw_readings
"""


def double_loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Find files whose rows were written more than once or have duplicate merge keys."""
    return quality.double_loaded_files(read_table(spark, path, MEASUREMENTS))


DOUBLE_LOADED_FILES_SQL = """
SELECT file_key, count(*) AS table_rows, count(DISTINCT (source_id, event_ts)) AS distinct_keys,
       count(DISTINCT recorded_at) AS writes
FROM measurements WHERE file_key IS NOT NULL GROUP BY file_key HAVING writes > 1 OR table_rows > distinct_keys
"""


def overlapping_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Find files from the same ship with overlapping time ranges."""
    return quality.overlapping_uploads(read_table(spark, path, MEASUREMENTS))


OVERLAPPING_UPLOADS_SQL = """
WITH uploads AS (
    SELECT source_id, file_key, min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM measurements WHERE file_key IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
SELECT a.*, count(*) AS overlapping_files
FROM uploads a JOIN uploads b
  ON a.source_id = b.source_id AND a.file_key <> b.file_key AND a.first_ts <= b.last_ts AND b.first_ts <= a.last_ts
GROUP BY ALL
"""


def value_quality_profile(spark: SparkSession, path: str) -> DataFrame:
    """Count missing and out-of-range values per sensor type."""
    return quality.value_quality(read_table(spark, path, MEASUREMENTS))


VALUE_QUALITY_PROFILE_SQL = """
SELECT measurement, count(*) AS row_count, count(*) - count(file_key) AS no_file_key,
       count(*) - count(event_ts) AS no_time, count(*) - count(speed_knots) AS no_speed,
       count(*) - count(latitude + longitude) AS no_position,
       count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180) AS bad_position,
       count(*) FILTER (speed_knots < 0 OR speed_knots > 25) AS bad_speed,
       count(*) FILTER (date <> CAST(event_ts AS DATE)) AS date_mismatch
FROM measurements GROUP BY measurement
"""


def name_variants(spark: SparkSession, path: str) -> DataFrame:
    """Find ship and sensor names that are spelling variants of a more frequent name and so split its aggregates."""
    return quality.name_variants(read_table(spark, path, MEASUREMENTS))


NAME_VARIANTS_SQL = """
SELECT *, first(spelling) OVER alike AS usual_spelling, first(row_count) OVER alike AS usual_row_count
FROM (SELECT column_name, spelling, count(*) AS row_count
      FROM (UNPIVOT measurements ON source_id, measurement INTO NAME column_name VALUE spelling) GROUP BY ALL)
WINDOW alike AS (PARTITION BY column_name, lower(strip_accents(trim(spelling))) ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
"""


def schema_drift(
    spark: SparkSession, path: str, tables: Sequence[str] = _DRIFT_TABLES
) -> DataFrame:
    """Compare stored tables with the warehouse schema, column by column."""
    return storage.schema_drift(open_tables(spark, path), tables)


SCHEMA_DRIFT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name, expected_type,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS actual_type,
           CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
                WHEN actual_type = expected_type THEN 'ok' ELSE 'type_changed' END AS status
    FROM (VALUES {", ".join(map(str, MEASUREMENTS.columns.items()))}) AS expected(column_name, expected_type)
    FULL JOIN (SELECT column_name, column_type FROM (DESCRIBE {name})) USING (column_name)"""
    for name in _DRIFT_TABLES
)


def table_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return data file counts and sizes for the measurements table and the registry."""
    return storage.table_file_stats(
        open_tables(spark, path), [MEASUREMENTS.name, REGISTRY.name]
    )
