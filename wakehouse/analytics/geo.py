"""Spatial indexing of ship positions and anchorage area detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.operators.grid import label_regions
from wakehouse.sources.scratch import ScratchSpace, checkpoint
from wakehouse.sources.warehouse import Snapshot, Transaction
from wakehouse.tables import MEASUREMENTS, Partitioning, Table

_ZONE_DEGREES = 10
_CELL_COLUMNS = ["lat_cell", "lon_cell"]

POSITIONS = Table(
    "positions",
    {**MEASUREMENTS.columns, "lat_cell": "int", "lon_cell": "int"},
    Partitioning("lat_zone", lambda: F.floor(F.col("lat_cell") / _ZONE_DEGREES)),
    sort_by=tuple(_CELL_COLUMNS),
)


def index_positions(tx: Transaction, measurements: DataFrame) -> int:
    """Overwrite POSITIONS with all readings that have valid coordinates.

    Rows are partitioned by latitude zone and sorted by one-degree grid cell.
    """
    return tx.replace(POSITIONS, _with_cells(measurements, cells_per_degree=1))


def query_latitude_band(snapshot: Snapshot, south: float, north: float) -> DataFrame:
    """Aggregate readings, ships and speed per grid cell between two latitudes, inclusive.

    Partitions outside the latitude band are pruned.
    """
    zones = range(
        math.floor(south) // _ZONE_DEGREES, math.floor(north) // _ZONE_DEGREES + 1
    )
    return (
        snapshot.read(POSITIONS, zones)
        .where(F.col("latitude").between(south, north))
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("source_id").alias("ships"),
            F.avg("speed_knots").alias("avg_speed"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def find_anchorage_areas(
    measurements: DataFrame, speed_threshold_knots: float = 0.5
) -> DataFrame:
    """Return each 0.1-degree grid cell with stationary ships, along with the connected area it belongs to.

    An area is identified by its minimum cell. Areas do not wrap around the antimeridian.
    """
    stationary = measurements.where(
        (F.col("speed_knots") >= 0) & (F.col("speed_knots") < speed_threshold_knots)
    )
    ship_cells = _with_cells(stationary, cells_per_degree=10).groupBy(
        *_CELL_COLUMNS, "source_id"
    )
    ship_cells = checkpoint(ship_cells.agg(F.count("*").alias("readings")))
    cells = ship_cells.groupBy(*_CELL_COLUMNS).agg(F.sum("readings").alias("readings"))

    area_keys = ["area_lat_cell", "area_lon_cell"]
    with ScratchSpace(measurements.sparkSession) as scratch:
        regions = label_regions(
            cells.select(*_CELL_COLUMNS).toDF("row", "col"), scratch
        )
        areas = checkpoint(
            regions.select("row", "col", "region.*").toDF(*_CELL_COLUMNS, *area_keys)
        )
    cell_counts = areas.groupBy(*area_keys).agg(F.count("*").alias("area_cells"))
    ship_counts = (
        ship_cells.join(areas, _CELL_COLUMNS)
        .groupBy(*area_keys)
        .agg(F.count_distinct("source_id").alias("area_ships"))
    )
    joined = cells.join(areas, _CELL_COLUMNS).join(
        cell_counts.join(ship_counts, area_keys), area_keys
    )
    return joined.select(
        *_CELL_COLUMNS, "readings", *area_keys, "area_cells", "area_ships"
    )


def _with_cells(measurements: DataFrame, cells_per_degree: int) -> DataFrame:
    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    return measurements.where(has_valid_coordinates).withColumns(
        {
            "lat_cell": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
            "lon_cell": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
        }
    )
