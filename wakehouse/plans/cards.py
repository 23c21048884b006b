"""Card queries for the health and ships dashboards, with each result sorted for display."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakehouse.analytics import cards
from wakehouse.functions.times import to_utc_date
from wakehouse.plans.defaults import AS_OF, output_warehouse
from wakehouse.plans.sql_parts import NOW, TODAY
from wakehouse.sources.catalog import (
    describe_views,
    read_measurements_since,
    open_tables,
    read_table,
    register_views,
)
from wakehouse.tables import MEASUREMENTS, REGISTRY, weeks_between


def headline_counts(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Count total records, today's records, processed files and ships active today."""
    source = open_tables(spark, path)
    today = to_utc_date(now)
    daily_counts = cards.aggregate_daily_ship_counts(
        read_measurements_since(source, today), today, days=0
    )
    return cards.compute_headline_counts(
        source.read(MEASUREMENTS), source.read(REGISTRY), daily_counts, today
    )


HEADLINE_COUNTS_SQL = f"""
SELECT count(*) AS total_records,
       count(*) FILTER (date = {TODAY}) AS records_today,
       (SELECT count(*) FROM processed_files) AS files_processed,
       count(DISTINCT source_id) FILTER (date = {TODAY}) AS active_ships_today
FROM measurements
"""


def records_per_hour(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Count records per hour over the last 24 hours."""
    measurements = read_table(
        spark, path, MEASUREMENTS, weeks_between(now - timedelta(hours=24))
    )
    return cards.records_per_hour(measurements, now).orderBy("hour_start")


RECORDS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS records
FROM measurements WHERE event_ts >= {NOW} - INTERVAL 24 HOURS GROUP BY ALL
"""


def records_per_day(
    spark: SparkSession, path: str, now: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Count records per day over the last `days` days."""
    return cards.records_per_day(
        _read_recent_measurements(spark, path, now, days), to_utc_date(now), days
    ).orderBy("date")


RECORDS_PER_DAY_SQL = f"""
SELECT date, count(*) AS records FROM measurements WHERE date >= {TODAY} - 30 GROUP BY date
"""


def active_ships_per_day(
    spark: SparkSession, path: str, now: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Count distinct reporting ships per day over the last `days` days."""
    daily_counts = cards.aggregate_daily_ship_counts(
        _read_recent_measurements(spark, path, now, days), to_utc_date(now), days
    )
    return (
        cards.compute_daily_totals(daily_counts)
        .select("date", "active_ships")
        .orderBy("date")
    )


ACTIVE_SHIPS_PER_DAY_SQL = f"""
SELECT date, count(DISTINCT source_id) AS active_ships FROM measurements WHERE date >= {TODAY} - 30 GROUP BY date
"""


def top_ships(
    spark: SparkSession,
    path: str,
    now: datetime = AS_OF,
    days: int = 30,
    limit: int = 20,
) -> DataFrame:
    """Return the top `limit` ships by record count over the last `days` days."""
    return cards.top_ships(
        cards.aggregate_daily_ship_counts(
            _read_recent_measurements(spark, path, now, days), to_utc_date(now), days
        ),
        limit,
    )


TOP_SHIPS_SQL = f"""
SELECT source_id, count(*) AS records FROM measurements WHERE date >= {TODAY} - 30
GROUP BY source_id ORDER BY records DESC, source_id LIMIT 20
"""


def position_card(
    spark: SparkSession, path: str, now: datetime = AS_OF, days: int = 1
) -> DataFrame:
    """Return each ship's latest event time and average position and speed, by default since yesterday."""
    positions = cards.position_card(
        _read_recent_measurements(spark, path, now, days), to_utc_date(now), days
    )
    return cards.sort_by_last_seen(positions.drop("records"))


POSITION_CARD_SQL = f"""
SELECT source_id, max(event_ts) AS last_seen, round(avg(latitude), 4) AS latitude,
       round(avg(longitude), 4) AS longitude, round(avg(speed_knots), 1) AS avg_speed_knots
FROM measurements WHERE date >= {TODAY} - 1 GROUP BY source_id
"""


def latest_position(spark: SparkSession, path: str) -> DataFrame:
    """Return each ship's last known position."""
    positions = cards.latest_positions(read_table(spark, path, MEASUREMENTS))
    return positions.select(
        "source_id", "event_ts", "latitude", "longitude", "speed_knots", "recorded_at"
    )


LATEST_POSITION_SQL = """
SELECT source_id, event_ts, latitude, longitude, speed_knots, recorded_at
FROM measurements WHERE event_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_id
    ORDER BY event_ts DESC, recorded_at DESC, latitude DESC, longitude DESC, speed_knots DESC NULLS LAST) = 1
"""


def newest_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the 10 most recent readings."""
    return cards.get_latest_readings(read_table(spark, path, MEASUREMENTS))


NEWEST_ROWS_SQL = """
SELECT * FROM measurements
ORDER BY event_ts DESC NULLS LAST, file_key NULLS FIRST, measurement, source_id, date NULLS FIRST,
         latitude NULLS FIRST, longitude NULLS FIRST, speed_knots NULLS FIRST, recorded_at
LIMIT 10
"""


def refresh_card_dashboards(
    spark: SparkSession, path: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Publish all cards from a single snapshot of the tables and return the stored count cards."""
    source = open_tables(spark, path)
    warehouse = output_warehouse(spark, output)
    warehouse.transact(lambda tx: cards.publish_cards(tx, source, now))
    return warehouse.read(cards.CARDS)


REFRESH_CARD_DASHBOARDS_SQL = f"""
SELECT card, '' AS label, amount
FROM (UNPIVOT ({HEADLINE_COUNTS_SQL}) ON COLUMNS(*) INTO NAME card VALUE amount)
UNION ALL SELECT 'records_per_hour', strftime(hour_start, '%Y-%m-%d %H:00'), records FROM ({RECORDS_PER_HOUR_SQL})
UNION ALL SELECT 'records_per_day', CAST(date AS VARCHAR), records FROM ({RECORDS_PER_DAY_SQL})
UNION ALL SELECT 'active_ships_per_day', CAST(date AS VARCHAR), active_ships FROM ({ACTIVE_SHIPS_PER_DAY_SQL})
UNION ALL SELECT 'top_ships', source_id, records FROM ({TOP_SHIPS_SQL})
"""


def register_warehouse_tables(spark: SparkSession, path: str) -> DataFrame:
    """Register `measurements` and `processed_files` as SQL views and return their row counts and columns."""
    return describe_views(spark, register_views(open_tables(spark, path)))


REGISTER_WAREHOUSE_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
           string_agg(column_name, ',') AS column_names
    FROM (DESCRIBE {name})""" for name in (MEASUREMENTS.name, REGISTRY.name))


def _read_recent_measurements(
    spark: SparkSession, path: str, now: datetime, days: int
) -> DataFrame:
    return read_measurements_since(
        open_tables(spark, path), to_utc_date(now) - timedelta(days=days)
    )
