"""Queries for the fleet dashboard panels.

Panels expect rows with the dashboard's period and filters already applied. Those with a `view` parameter accept
either raw measurements or, with FLEET_SUMMARY, the pre-aggregated summary shared by all panels during a refresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.analytics.metrics import FLEET, MetricsView, Period
from wakehouse.functions.times import DAY, slot_start, utc_day
from wakehouse.operators.evaluation import split_group
from wakehouse.operators.instants import filter_latest
from wakehouse.operators.shapes import unpivot, histogram

KPIS = (
    "total_rows",
    "distinct_files",
    "distinct_measurements",
    "distinct_sources",
    "avg_speed",
    "min_speed",
    "max_speed",
)
WRITE_GROUP = ("date", "recorded_at", "source_id", "measurement", "file_key")
MAX_CHART_DAYS = 500

_SPEED_STATS = {"min_speed": "min", "avg_speed": "avg", "max_speed": "max"}


def build_kpi_summary(measurements: DataFrame, period: Period) -> DataFrame:
    """Pre-aggregate the KPIs for the current and previous periods, grouped by day and distinct-count columns.

    Timestamps are truncated to the UTC day and clamped to the start of their period.
    """
    combined = period.with_previous()
    period_start = F.when(period.holds("event_ts"), period.start).otherwise(
        combined.start
    )
    truncated_ts = F.greatest(slot_start("event_ts", DAY), period_start)
    return FLEET.summarize(
        FLEET.slice(measurements, combined).withColumn("event_ts", truncated_ts),
        ["event_ts"],
        KPIS,
    )


def compare_kpis(
    summary: DataFrame, period: Period, measures: Sequence[str] = KPIS
) -> DataFrame:
    """Compute period-over-period values and changes for each measure from a `build_kpi_summary` result."""
    period_totals = summary.groupBy(period.holds("event_ts").alias("is_current")).agg(
        *FLEET.totals(measures)
    )
    # An empty period produces no group, so fall back to the aggregates of an empty input (counts of 0).
    empty_totals = summary.limit(0).agg(*FLEET.totals(measures))
    totals = period_totals.unionByName(empty_totals, allowMissingColumns=True)
    totals = totals.withColumns({name: F.col(name).cast("double") for name in measures})

    def get_value_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("value")))

    is_current = F.col("is_current")
    current = F.col("current_value")
    previous = F.col("previous_value")
    return (
        unpivot(
            totals,
            ["is_current"],
            {name: name for name in measures},
            "measure",
            "value",
        )
        .groupBy("measure")
        .agg(
            F.coalesce(
                get_value_where(is_current), get_value_where(is_current.isNull())
            ).alias("current_value"),
            F.coalesce(
                get_value_where(~is_current), get_value_where(is_current.isNull())
            ).alias("previous_value"),
        )
        .withColumn("delta", current - previous)
        .withColumn("percent_change", F.try_divide(100 * F.col("delta"), previous))
    )


def compute_sparklines(rows: DataFrame, view: MetricsView = FLEET) -> DataFrame:
    """Compute the KPIs for each UTC day."""
    return view.query(rows, measures=KPIS, grain="day", order=["event_day"])


def daily_series(
    rows: DataFrame, measures: Sequence[str], view: MetricsView = FLEET
) -> DataFrame:
    """Compute measures per UTC day, limited to the first MAX_CHART_DAYS days with data."""
    return view.query(
        rows, measures=measures, grain="day", order=["event_day"], limit=MAX_CHART_DAYS
    )


def daily_speed_stats(rows: DataFrame, view: MetricsView = FLEET) -> DataFrame:
    """Return the daily min, average and max speed in long format."""
    return unpivot(
        daily_series(rows, list(_SPEED_STATS), view),
        ["event_day"],
        _SPEED_STATS,
        "stat",
        "speed",
    )


def busiest(
    rows: DataFrame,
    dimension: str,
    limit: int,
    also: Sequence[str] = (),
    view: MetricsView = FLEET,
) -> DataFrame:
    """Return the top values of a dimension by `total_rows`, with any additional measures listed in `also`."""
    return view.query(
        rows, [dimension], ["total_rows", *also], order=["-total_rows"], limit=limit
    )


def speed_by_measurement(
    rows: DataFrame, limit: int = 25, view: MetricsView = FLEET
) -> DataFrame:
    """Return the min, average and max speed in long format for the top sensor types by average speed."""
    top_sensor_types = view.query(
        rows, ["measurement"], list(_SPEED_STATS), order=["-avg_speed"], limit=limit
    )
    return unpivot(top_sensor_types, ["measurement"], _SPEED_STATS, "stat", "speed")


def speed_histogram(measurements: DataFrame, max_bins: int = 30) -> DataFrame:
    """Compute a histogram of speed readings, using a round number as the bin width."""
    return histogram(measurements, "speed_knots", max_bins)


def ranked_sources(
    rows: DataFrame, limit: int = 10, view: MetricsView = FLEET
) -> DataFrame:
    """Rank the top ships by row count, with distinct file and sensor type counts. The limit applies before ranking."""
    top_ships = busiest(
        rows, "source_id", limit, ["distinct_files", "distinct_measurements"], view
    )
    rank = F.row_number().over(Window.orderBy(F.desc("total_rows"), "source_id"))
    return top_ships.select(rank.alias("ship_rank"), "*")


def latest_writes(measurements: DataFrame, limit: int = 200) -> DataFrame:
    """Return counts and average speed for the latest write groups. Older writes are filtered out before grouping."""
    measures = ["total_rows", "distinct_event_timestamps", "avg_speed"]
    recent_rows = filter_latest(
        measurements, measurements.select("recorded_at").distinct(), limit
    )
    return FLEET.query(
        recent_rows, WRITE_GROUP, measures, order=["-recorded_at"], limit=limit
    )


def estimate_rolling_distinct_counts(
    measurements: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Compute exact row counts and approximate distinct counts over the trailing `days` for each UTC day with data.

    A single scan builds daily HyperLogLog sketches, which are then merged for each rolling window. The default
    precision gives a standard error of 0.8%.
    """
    distinct_columns = {
        "distinct_sources": "source_id",
        "distinct_files": "file_key",
        "distinct_event_timestamps": "event_ts",
    }
    sketches = (
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
        ).alias(name)
        for name, column in distinct_columns.items()
    )
    daily_sketches = (
        measurements.where(F.col("event_ts").isNotNull())
        .groupBy(utc_day("event_ts").alias("day"), split_group())
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", "days_later").alias("event_day"))
        .agg(
            F.min("days_later").alias("days_since_rows"),
            F.sum("row_count").alias("total_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ),
        )
        .where(F.col("days_since_rows") == 0)
        .drop("days_since_rows")
    )
