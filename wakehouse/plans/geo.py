"""Geospatial plans: spatial indexing, anchorage areas and ship tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakehouse.analytics import geo, tracks
from wakehouse.plans.defaults import output_warehouse
from wakehouse.plans.sql_parts import micros_between
from wakehouse.sources.catalog import read_table
from wakehouse.tables import MEASUREMENTS


def geo_indexed_table(
    spark: SparkSession,
    path: str,
    south: float = 30,
    north: float = 35,
    output: str | None = None,
) -> DataFrame:
    """Write all positions to a spatially indexed table and query it for per-cell statistics in a latitude band."""
    measurements = read_table(spark, path, MEASUREMENTS)
    warehouse = output_warehouse(spark, output)
    warehouse.transact(lambda tx: geo.index_positions(tx, measurements))
    return geo.query_latitude_band(warehouse.snapshot(), south, north)


GEO_INDEXED_TABLE_SQL = """
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS readings, count(DISTINCT source_id) AS ships,
       avg(speed_knots) AS avg_speed, max(event_ts) AS last_seen
FROM measurements WHERE latitude BETWEEN 30 AND 35 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
"""


def anchorage_areas(spark: SparkSession, path: str) -> DataFrame:
    """Find anchorage areas as connected components of adjacent grid cells with stationary ships."""
    return geo.find_anchorage_areas(read_table(spark, path, MEASUREMENTS))


ANCHORAGE_AREAS_SQL = """
WITH RECURSIVE still AS (
    SELECT CAST(floor(latitude * 10) AS INTEGER) AS lat_cell,
           CAST(floor(longitude * 10) AS INTEGER) AS lon_cell, source_id
    FROM measurements
    WHERE speed_knots >= 0 AND speed_knots < 0.5
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
cells AS (SELECT lat_cell, lon_cell, count(*) AS readings FROM still GROUP BY lat_cell, lon_cell),
reachable AS (
    SELECT lat_cell, lon_cell, [lat_cell, lon_cell] AS origin FROM cells
    UNION
    SELECT c.lat_cell, c.lon_cell, r.origin
    FROM reachable r JOIN cells c ON abs(c.lat_cell - r.lat_cell) <= 1 AND abs(c.lon_cell - r.lon_cell) <= 1),
areas AS (SELECT lat_cell, lon_cell, min(origin) AS area FROM reachable GROUP BY lat_cell, lon_cell),
sizes AS (
    SELECT area, count(DISTINCT (lat_cell, lon_cell)) AS area_cells, count(DISTINCT source_id) AS area_ships
    FROM still JOIN areas USING (lat_cell, lon_cell) GROUP BY area)
SELECT lat_cell, lon_cell, readings, area[1] AS area_lat_cell, area[2] AS area_lon_cell, area_cells, area_ships
FROM cells JOIN areas USING (lat_cell, lon_cell) JOIN sizes USING (area)
"""


def build_ship_tracks(
    spark: SparkSession,
    path: str,
    max_knots: float = 50,
    max_gap_sec: float = 900,
    output: str | None = None,
) -> DataFrame:
    """Write one cleaned track per ship and return daily position fix counts, implausible jump counts and distances."""
    measurements = read_table(spark, path, MEASUREMENTS)
    warehouse = output_warehouse(spark, output)
    warehouse.replace(
        tracks.TRACKS, tracks.ship_tracks(measurements, max_knots, max_gap_sec)
    )
    return tracks.compute_daily_distances(warehouse.read(tracks.TRACKS))


BUILD_SHIP_TRACKS_SQL = f"""
WITH fixes AS (
    SELECT source_id, event_ts, radians(latitude) AS north, radians(longitude) AS east FROM measurements
    WHERE event_ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY source_id, event_ts ORDER BY recorded_at DESC, latitude DESC, longitude DESC) = 1),
legs AS (
    SELECT source_id, event_ts, {micros_between("lag(event_ts) OVER track", "event_ts")} / 1e6 AS duration,
           sin((north - lag(north) OVER track) / 2) ** 2
           + cos(north) * cos(lag(north) OVER track) * sin((east - lag(east) OVER track) / 2) ** 2 AS haversine
    FROM fixes WINDOW track AS (PARTITION BY source_id ORDER BY event_ts)),
judged AS (
    SELECT *, 2 * 3440.065 * asin(sqrt(if(haversine > 1, 1, haversine))) AS nm, nm * 3600 / duration > 50 AS jump
    FROM legs)
SELECT source_id, CAST(event_ts AS DATE) AS event_day, count(*) AS fixes, count(*) FILTER (jump) AS jumps,
       coalesce(sum(nm) FILTER (NOT jump AND duration <= 900), 0) AS tracked_nm,
       coalesce(sum(nm) FILTER (NOT jump AND duration > 900), 0) AS bridged_nm
FROM judged GROUP BY ALL
"""
