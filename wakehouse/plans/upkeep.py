"""Maintenance jobs, run on a working copy so that their effect can be inspected first."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakehouse.maintenance import layout, repair, retention
from wakehouse.maintenance.backfill import FIELD_ALIASES, FieldAliases, backfill_values
from wakehouse.plans.defaults import AS_OF, output_warehouse, create_working_copy
from wakehouse.plans.sql_parts import NOW, parse_iso_timestamp, json_number
from wakehouse.sources.catalog import open_tables, read_table, read_tables
from wakehouse.sources.layouts import scan_copy_layout
from wakehouse.tables import (
    LANDING_FILES,
    LEGACY_MEASUREMENTS,
    MEASUREMENTS,
    QUARANTINE,
    RAW_RECORDS,
    REGISTRY,
)


def migrate_legacy_table(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Copy the legacy table, add `file_key` to its schema in place, and append the current rows."""
    legacy_df, current_df = read_tables(spark, path, LEGACY_MEASUREMENTS, MEASUREMENTS)
    warehouse = output_warehouse(spark, output)
    warehouse.replace(
        replace(MEASUREMENTS, columns=LEGACY_MEASUREMENTS.columns),
        legacy_df,
        scan_copy_layout(legacy_df),
    )
    repair.migrate(warehouse)
    warehouse.append(MEASUREMENTS, current_df, scan_copy_layout(current_df))
    return warehouse.snapshot().stored(MEASUREMENTS.name).select(*MEASUREMENTS.columns)


MIGRATE_LEGACY_TABLE_SQL = (
    "SELECT * FROM measurements UNION ALL BY NAME SELECT * FROM legacy_measurements"
)


def clustered_range_scan(
    spark: SparkSession,
    path: str,
    start: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    end: datetime = datetime(2026, 3, 8, tzinfo=UTC),
    source_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all measurements clustered by time and ship, then scan a time range of that table."""
    warehouse = output_warehouse(spark, output)
    layout.write_clustered(
        warehouse, MEASUREMENTS, read_table(spark, path, MEASUREMENTS)
    )
    return layout.scan_time_range(warehouse.snapshot(), start, end, source_id)


CLUSTERED_RANGE_SCAN_SQL = """
SELECT * FROM measurements
WHERE event_ts BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 00:00:00+00'
"""


def remove_double_loads(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Return a working copy of the measurements with duplicates from repeated file loads removed."""
    warehouse = create_working_copy(open_tables(spark, path), output, MEASUREMENTS)
    warehouse.transact(repair.remove_double_loads)
    return warehouse.read(MEASUREMENTS)


REMOVE_DOUBLE_LOADS_SQL = """
SELECT * FROM measurements
QUALIFY file_key IS NULL OR recorded_at = min(recorded_at) OVER (PARTITION BY file_key, source_id, event_ts)
"""


def backfill_from_bronze(
    spark: SparkSession,
    path: str,
    field_aliases: FieldAliases = FIELD_ALIASES,
    output: str | None = None,
) -> DataFrame:
    """Return a working copy of the measurements with all-null readings backfilled from their raw records."""
    source = open_tables(spark, path)
    warehouse = create_working_copy(source, output, MEASUREMENTS)
    warehouse.transact(
        lambda tx: backfill_values(tx, source.read(RAW_RECORDS), field_aliases)
    )
    return warehouse.read(MEASUREMENTS)


BACKFILL_FROM_BRONZE_SQL = f"""
WITH parsed AS (
    SELECT file_key, source_id, measurement, {parse_iso_timestamp("timestamp_text")} AS event_ts, loaded_at, record_no,
           coalesce({json_number("payload", "lat")}, {json_number("payload", "latitude")}) AS lat,
           coalesce({json_number("payload", "lon")}, {json_number("payload", "longitude")}) AS lon,
           coalesce({json_number("payload", "speed_knots")}, {json_number("payload", "speed")}) AS speed
    FROM (SELECT *, TRY_CAST(values_json AS JSON) AS payload FROM raw_records)),
best AS (
    SELECT * FROM parsed WHERE coalesce(lat, lon, speed) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_key, source_id, measurement, event_ts
        ORDER BY loaded_at DESC, record_no, lat DESC NULLS LAST, lon DESC NULLS LAST, speed DESC NULLS LAST) = 1)
SELECT file_key, measurement, source_id, event_ts, date, if(blank, lat, latitude) AS latitude,
       if(blank, lon, longitude) AS longitude, if(blank, speed, speed_knots) AS speed_knots, recorded_at
FROM (SELECT *, coalesce(latitude, longitude, speed_knots) IS NULL AS blank FROM measurements)
LEFT JOIN best USING (file_key, source_id, measurement, event_ts)
"""


def rebuild_registry(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Rebuild a working copy of the registry with one entry per loaded file, and return the new entries."""
    source = open_tables(spark, path)
    warehouse = create_working_copy(source, output, REGISTRY)
    return warehouse.transact(
        lambda tx: repair.rebuild_registry(tx, source.read(MEASUREMENTS))
    )


REBUILD_REGISTRY_SQL = """
SELECT file_key, min(recorded_at) AS loaded_at,
       file_key IN (SELECT file_key FROM processed_files) AS was_registered
FROM measurements WHERE file_key IS NOT NULL GROUP BY file_key
"""


def apply_retention(
    spark: SparkSession,
    path: str,
    now: datetime = AS_OF,
    days: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Copy the registry and quarantine without entries older than `days`; count kept and dropped rows per file."""
    tables = read_tables(spark, path, REGISTRY, QUARANTINE, LANDING_FILES)
    warehouse = output_warehouse(spark, output)
    return warehouse.transact(
        lambda tx: retention.overwrite_with_retained(
            tx, *tables, now, timedelta(days=days)
        )
    )


APPLY_RETENTION_SQL = rf"""
WITH entries AS (
    SELECT 'processed_files' AS table_name, file_key,
           try_strptime(regexp_extract(file_key, '_(\d{{8}}T\d{{6}})Z_[0-9a-f]+\.json$', 1), '%Y%m%dT%H%M%S')
               < {NOW} - INTERVAL 30 DAYS AND file_key NOT IN (SELECT file_key FROM landing_files) AS dropped
    FROM processed_files
    UNION ALL
    SELECT 'quarantined_inputs', file_key, first_seen < {NOW} - INTERVAL 30 DAYS FROM quarantined_inputs)
SELECT table_name, file_key, count(*) FILTER (dropped IS NOT TRUE) AS kept_rows,
       count(*) FILTER (dropped) AS dropped_rows
FROM entries GROUP BY table_name, file_key
"""
