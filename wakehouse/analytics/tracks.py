"""Build a deduplicated GPS track per ship from overlapping uploads and compute the distance sailed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.functions.times import HOUR, seconds_between, time_bucket_index, utc_day
from wakehouse.tables import Table, weekly_partitioning

EARTH_RADIUS_NM = 3440.065

TRACKS = Table(
    "ship_tracks",
    {
        "source_id": "string",
        "event_ts": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "leg_nm": "double",
        "leg_sec": "double",
        "leg_kind": "string",
    },
    weekly_partitioning("event_week", "event_ts"),
    sort_by=("source_id", "event_ts"),
)


def ship_tracks(
    measurements: DataFrame, max_knots: float = 50, max_gap_sec: float = 900
) -> DataFrame:
    """Build TRACKS rows: the last written GPS fix per ship and timestamp, with the leg from the previous fix.

    A leg is a 'jump' if it is faster than `max_knots`, else 'bridged' if it lasts over `max_gap_sec`, else 'tracked'.
    The window is partitioned by ship and hour to avoid skew from high-volume ships. The first fix of each hour gets
    its predecessor from a lookup table with one row per ship and hour.
    """
    is_valid_fix = "event_ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    fixes = (
        measurements.where(is_valid_fix)
        .groupBy("source_id", "event_ts")
        .agg(F.max(F.struct("recorded_at", "latitude", "longitude")).alias("best"))
        .select(
            "source_id",
            F.struct("event_ts", "best.latitude", "best.longitude").alias("fix"),
        )
        .withColumn("hour", time_bucket_index("fix.event_ts", HOUR))
    )
    hourly = fixes.groupBy("source_id", "hour").agg(F.max("fix").alias("carried"))
    hourly = hourly.withColumn(
        "carried",
        F.lag("carried").over(Window.partitionBy("source_id").orderBy("hour")),
    )
    hour_window = Window.partitionBy("source_id", "hour").orderBy("fix.event_ts")
    legs = fixes.join(hourly, ["source_id", "hour"])
    legs = legs.withColumn(
        "previous", F.coalesce(F.lag("fix").over(hour_window), "carried")
    ).select(
        "source_id",
        "fix.*",
        great_circle_nm(F.col("previous"), F.col("fix")).alias("leg_nm"),
        seconds_between("previous.event_ts", "fix.event_ts").alias("leg_sec"),
    )
    leg_nm = F.col("leg_nm")
    leg_sec = F.col("leg_sec")
    leg_kind = F.when(leg_nm * HOUR > max_knots * leg_sec, "jump").when(
        leg_sec > max_gap_sec, "bridged"
    )
    return legs.withColumn("leg_kind", leg_kind.when(leg_sec.isNotNull(), "tracked"))


def great_circle_nm(start: Column, end: Column) -> Column:
    """Compute the haversine distance in nautical miles between two structs with `latitude` and `longitude`."""
    sin_lat, sin_lon = (
        F.sin(F.radians(end[axis] - start[axis]) / 2)
        for axis in ("latitude", "longitude")
    )
    h = (
        sin_lat * sin_lat
        + F.cos(F.radians(start["latitude"]))
        * F.cos(F.radians(end["latitude"]))
        * sin_lon
        * sin_lon
    )
    return 2 * EARTH_RADIUS_NM * F.atan2(F.sqrt(h), F.sqrt(F.abs(1 - h)))


def compute_daily_distances(tracks: DataFrame) -> DataFrame:
    """Aggregate fix counts, jump counts, and tracked and bridged nautical miles per ship and UTC day."""
    return tracks.groupBy("source_id", utc_day("event_ts").alias("event_day")).agg(
        F.count("*").alias("fixes"),
        F.expr("count_if(leg_kind = 'jump') AS jumps"),
        *(
            F.expr(f"sum(IF(leg_kind = '{kind}', leg_nm, 0D)) AS {kind}_nm")
            for kind in ("tracked", "bridged")
        ),
    )
