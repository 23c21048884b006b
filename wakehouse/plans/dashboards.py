"""Queries for the metrics views and the fleet dashboard panels, which cover the 30 days before `now`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.analytics import panels
from wakehouse.analytics.dashboards import publish_dashboards, read_dashboards
from wakehouse.analytics.metrics import FLEET, OVERVIEW, Between, Filters, Period
from wakehouse.analytics.rollup import advance_rollup, read_rollup
from wakehouse.plans.defaults import AS_OF, output_warehouse
from wakehouse.plans.sql_parts import NOW
from wakehouse.sources.catalog import read_table
from wakehouse.tables import MEASUREMENTS, Table, weeks_between

ROLLUP_CUTOFFS = tuple(datetime(2026, 3, day, 12, tzinfo=UTC) for day in (1, 15, 16))
_ROLLUP_INPUT = Table(
    "rollup_input",
    {
        name: MEASUREMENTS.columns[name]
        for name in ("date", "source_id", "event_ts", "speed_knots")
    },
)

_PERIOD_SUBQUERY = f"(SELECT * FROM measurements WHERE event_ts >= {NOW} - INTERVAL 30 DAYS AND event_ts < {NOW})"
_SPEED_AGGREGATES = "avg(speed_knots) AS avg_speed, min(speed_knots) AS min_speed, max(speed_knots) AS max_speed"
_KPIS = f"""
    count(*) AS total_rows, count(DISTINCT file_key) AS distinct_files,
    count(DISTINCT measurement) AS distinct_measurements, count(DISTINCT source_id) AS distinct_sources, {_SPEED_AGGREGATES}"""
_SPEEDS_LONG = "unnest(['min', 'avg', 'max']) AS stat, unnest([min_speed, avg_speed, max_speed]) AS speed"


def metrics_view_totals(spark: SparkSession, path: str) -> DataFrame:
    """Compute every measure in the fleet metrics view over the full table."""
    return FLEET.query(read_table(spark, path, FLEET.table))


METRICS_VIEW_TOTALS_SQL = f"""
SELECT count(*) AS total_rows, count(DISTINCT file_key) AS distinct_files,
       count(DISTINCT measurement) AS distinct_measurements, count(DISTINCT source_id) AS distinct_sources,
       count(DISTINCT event_ts) AS distinct_event_timestamps, {_SPEED_AGGREGATES}, sum(speed_knots) AS sum_speed,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       sum(latitude) AS sum_latitude, sum(longitude) AS sum_longitude
FROM measurements
"""


def metrics_explore(
    spark: SparkSession,
    path: str,
    dimensions: Sequence[str] = ("source_id", "measurement", "date"),
    measures: Sequence[str] = (
        "total_rows",
        "distinct_files",
        "distinct_event_timestamps",
        "avg_speed",
        "min_speed",
        "max_speed",
        "avg_latitude",
        "avg_longitude",
    ),
    filters: Filters | None = None,
    period: Period | None = None,
    grain: str | None = None,
    order: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Aggregate `measures` by `dimensions` (default: volume, speed and position by ship, sensor type and date)."""
    measurements = (
        _scan_period_partitions(spark, path, period)
        if period
        else read_table(spark, path, FLEET.table)
    )
    return FLEET.query(
        measurements,
        dimensions,
        measures,
        filters=filters,
        period=period,
        grain=grain,
        order=order,
        limit=limit,
    )


METRICS_EXPLORE_SQL = f"""
SELECT source_id, measurement, date, count(*) AS total_rows, count(DISTINCT file_key) AS distinct_files,
       count(DISTINCT event_ts) AS distinct_event_timestamps, {_SPEED_AGGREGATES},
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM measurements GROUP BY ALL
"""


def metrics_filtered_series(
    spark: SparkSession,
    path: str,
    source_id: str = "ship-73",
    measurement: str = "gps",
    date_range: Between = Between(date(2026, 2, 1), date(2026, 3, 15)),
    grain: str = "hour",
) -> DataFrame:
    """Return a time series of volume and speed for one ship, sensor type and date range."""
    return FLEET.query(
        read_table(spark, path, FLEET.table),
        measures=["total_rows", "distinct_files", "avg_speed", "max_speed"],
        filters={
            "source_id": source_id,
            "measurement": measurement,
            "date": date_range,
        },
        grain=grain,
    )


METRICS_FILTERED_SERIES_SQL = """
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS total_rows,
       count(DISTINCT file_key) AS distinct_files, avg(speed_knots) AS avg_speed, max(speed_knots) AS max_speed
FROM measurements
WHERE source_id = 'ship-73' AND measurement = 'gps' AND event_ts IS NOT NULL
  AND date BETWEEN DATE '2026-02-01' AND DATE '2026-03-15'
GROUP BY ALL
"""


def metrics_by_each_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Compute overview event counts, ship counts and speed, overall and separately by ship, sensor type and date."""
    return OVERVIEW.by_each_dimension(read_table(spark, path, OVERVIEW.table))


METRICS_BY_EACH_DIMENSION_SQL = """
SELECT CASE 0 WHEN grouping(source_id) THEN 'source_id' WHEN grouping(measurement) THEN 'measurement'
              WHEN grouping(date) THEN 'date' ELSE 'all' END AS dimension,
       coalesce(source_id, measurement, CAST(date AS VARCHAR), '') AS member,
       count(*) AS total_events, count(DISTINCT source_id) AS unique_ships,
       avg(speed_knots) AS avg_speed, max(speed_knots) AS max_speed
FROM measurements GROUP BY GROUPING SETS ((source_id), (measurement), (date), ())
"""


def kpi_period_comparison(
    spark: SparkSession, path: str, now: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute the period-over-period change for each measure in the KPI grid."""
    period = Period.last_days(now, days)
    measurements = _scan_period_partitions(spark, path, period.with_previous())
    return panels.compare_kpis(panels.build_kpi_summary(measurements, period), period)


KPI_PERIOD_COMPARISON_SQL = f"""
WITH periods AS (
    SELECT true AS is_current, CAST(COLUMNS(*) AS DOUBLE) FROM (SELECT {_KPIS} FROM {_PERIOD_SUBQUERY})
    UNION ALL
    SELECT false, {_KPIS} FROM measurements
    WHERE event_ts >= {NOW} - INTERVAL 60 DAYS AND event_ts < {NOW} - INTERVAL 30 DAYS)
SELECT measure, max(value) FILTER (is_current) AS current_value,
       max(value) FILTER (NOT is_current) AS previous_value, current_value - previous_value AS delta,
       100 * delta / nullif(previous_value, 0) AS percent_change
FROM periods UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(panels.KPIS)}))
GROUP BY measure
"""


def kpi_sparklines(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Compute the daily time series for each KPI's sparkline."""
    return panels.compute_sparklines(_read_period_rows(spark, path, now))


KPI_SPARKLINES_SQL = f"SELECT CAST(event_ts AS DATE) AS event_day, {_KPIS} FROM {_PERIOD_SUBQUERY} GROUP BY ALL"


def daily_volume_and_speed(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the fleet's daily row count and average speed."""
    return panels.daily_series(
        _read_period_rows(spark, path, now), ["total_rows", "avg_speed"]
    )


DAILY_VOLUME_AND_SPEED_SQL = (
    f"SELECT event_day, total_rows, avg_speed FROM ({KPI_SPARKLINES_SQL})"
)


def daily_speed_stats_long(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Return daily minimum, average and maximum speed, in long format for a line chart."""
    return panels.daily_speed_stats(_read_period_rows(spark, path, now))


DAILY_SPEED_STATS_LONG_SQL = (
    f"SELECT event_day, {_SPEEDS_LONG} FROM ({KPI_SPARKLINES_SQL})"
)


def top_sources_with_speed(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the top 20 ships by row count, with their average speed."""
    return panels.busiest(
        _read_period_rows(spark, path, now), "source_id", 20, ["avg_speed"]
    )


TOP_SOURCES_WITH_SPEED_SQL = f"""
SELECT source_id, count(*) AS total_rows, avg(speed_knots) AS avg_speed FROM {_PERIOD_SUBQUERY}
GROUP BY source_id ORDER BY total_rows DESC, source_id LIMIT 20
"""


def top_measurement_types(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the top 20 sensor types by row count, with their average speed."""
    return panels.busiest(
        _read_period_rows(spark, path, now), "measurement", 20, ["avg_speed"]
    )


TOP_MEASUREMENT_TYPES_SQL = f"""
SELECT measurement, count(*) AS total_rows, avg(speed_knots) AS avg_speed FROM {_PERIOD_SUBQUERY}
GROUP BY measurement ORDER BY total_rows DESC, measurement LIMIT 20
"""


def top_files(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Return the top 10 files by row count."""
    return panels.busiest(_read_period_rows(spark, path, now), "file_key", 10)


TOP_FILES_SQL = f"""
SELECT file_key, count(*) AS total_rows FROM {_PERIOD_SUBQUERY}
GROUP BY file_key ORDER BY total_rows DESC, file_key NULLS FIRST LIMIT 10
"""


def speed_by_measurement_long(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Return speed statistics for the top 25 sensor types by average speed, in long format for a bar chart."""
    return panels.speed_by_measurement(_read_period_rows(spark, path, now))


SPEED_BY_MEASUREMENT_LONG_SQL = f"""
SELECT measurement, {_SPEEDS_LONG}
FROM (SELECT measurement, {_SPEED_AGGREGATES} FROM {_PERIOD_SUBQUERY}
      GROUP BY measurement ORDER BY avg_speed DESC NULLS LAST, measurement LIMIT 25)
"""


def speed_histogram(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Build a speed histogram with at most 30 bins and a round-number bin width."""
    return panels.speed_histogram(_read_period_rows(spark, path, now))


SPEED_HISTOGRAM_SQL = f"""
WITH speeds AS (SELECT speed_knots AS speed FROM {_PERIOD_SUBQUERY} WHERE isfinite(speed_knots)),
widths AS (SELECT unnest([0.5, 1, 2]) * pow(10, power) AS width FROM range(308) AS powers(power)),
binned AS (
    SELECT speed, (SELECT min(width) FROM widths
                   WHERE floor((SELECT max(speed) FROM speeds) / width)
                       - floor((SELECT min(speed) FROM speeds) / width) < 30) AS width
    FROM speeds)
SELECT bin_no, bin_no * width AS bin_start, bin_no * width + width AS bin_end, count(*) AS readings
FROM (SELECT CAST(floor(speed / width) AS BIGINT) AS bin_no, width FROM binned) GROUP BY bin_no, width
"""


def grouped_file_table(
    spark: SparkSession, path: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the drill-down table of volume and speed for the 200 most recently written groups of rows."""
    return panels.latest_writes(_read_period_rows(spark, path, now))


GROUPED_FILE_TABLE_SQL = f"""
SELECT date, recorded_at, source_id, measurement, file_key, count(*) AS total_rows,
       count(DISTINCT event_ts) AS distinct_event_timestamps, avg(speed_knots) AS avg_speed
FROM {_PERIOD_SUBQUERY} GROUP BY ALL
ORDER BY recorded_at DESC, date NULLS FIRST, source_id, measurement, file_key NULLS FIRST LIMIT 200
"""


def ranked_sources(spark: SparkSession, path: str, now: datetime = AS_OF) -> DataFrame:
    """Rank the top 10 ships by row count, with their distinct file and sensor type counts."""
    return panels.ranked_sources(_read_period_rows(spark, path, now))


RANKED_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_rows DESC, source_id) AS INTEGER) AS ship_rank,
       source_id, total_rows, distinct_files, distinct_measurements
FROM (SELECT source_id, {_KPIS} FROM {_PERIOD_SUBQUERY} GROUP BY source_id) QUALIFY ship_rank <= 10
"""


def approx_rolling_distincts(
    spark: SparkSession, path: str, days: int = 30
) -> DataFrame:
    """Estimate the dashboard's distinct counts over a rolling window ending on each day."""
    return panels.estimate_rolling_distinct_counts(
        read_table(spark, path, MEASUREMENTS), days
    )


def refresh_fleet_dashboards(
    spark: SparkSession,
    path: str,
    now: datetime = AS_OF,
    days: int = 30,
    filters: Filters | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish all panels of both fleet dashboards in one transaction and return the stored values."""
    period = Period.last_days(now, days)
    warehouse = output_warehouse(spark, output)
    measurements = _scan_period_partitions(spark, path, period.with_previous())
    warehouse.transact(lambda tx: publish_dashboards(tx, measurements, period, filters))
    return read_dashboards(warehouse.snapshot())


def upsert_daily_rollup(
    spark: SparkSession,
    path: str,
    cutoffs: Sequence[datetime] = ROLLUP_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Build the daily per-ship rollup incrementally, in batches split by `recorded_at` at `cutoffs`."""
    measurements = read_table(spark, path, MEASUREMENTS)
    warehouse = output_warehouse(spark, output)
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch = (
            measurements.where(F.col("recorded_at") >= start) if start else measurements
        )
        batch = batch.where(F.col("recorded_at") < end) if end else batch
        (warehouse.append if start else warehouse.replace)(_ROLLUP_INPUT, batch)
        warehouse.transact(partial(advance_rollup, source=_ROLLUP_INPUT))
    return read_rollup(warehouse.snapshot())


UPSERT_DAILY_ROLLUP_SQL = f"""
SELECT date, source_id, count(*) AS records, {_SPEED_AGGREGATES}, max(event_ts) AS last_seen
FROM measurements WHERE date IS NOT NULL GROUP BY ALL
"""


def _read_period_rows(spark: SparkSession, path: str, now: datetime) -> DataFrame:
    period = Period.last_days(now)
    return FLEET.slice(_scan_period_partitions(spark, path, period), period)


def _scan_period_partitions(
    spark: SparkSession, path: str, period: Period
) -> DataFrame:
    """Read measurements, pruning weekly partitions that do not overlap `period`."""
    return read_table(
        spark, path, MEASUREMENTS, weeks_between(period.start, period.end)
    )
