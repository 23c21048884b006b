"""Metrics layer: define measures once and query them by name, grouped by any dimensions.

Spark expands every input row once per distinct count or grouping set. To limit that cost, rows are first
pre-aggregated into a much smaller summary, and the measures are evaluated over those partial aggregates.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import HOUR, MINUTE, slot_start, utc_day
from wakehouse.operators.instants import count_distinct_timestamps
from wakehouse.operators.shapes import union_by_name
from wakehouse.tables import MEASUREMENTS, Table

# Maps each time grain to its output column name and timestamp truncation function.
GRAINS = {
    "minute": ("minute_start", lambda ts: slot_start(ts, MINUTE)),
    "hour": ("hour_start", lambda ts: slot_start(ts, HOUR)),
    "day": ("event_day", utc_day),
    "week": ("week_start", lambda ts: F.trunc(utc_day(ts), "week")),
    "month": ("month_start", lambda ts: F.trunc(utc_day(ts), "month")),
}


@dataclass(frozen=True)
class Period:
    """A time range from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def last_days(cls, now: datetime, days: int = 30) -> Period:
        """Return the trailing period of `days` days ending at `now`."""
        return cls(now - timedelta(days=days), now)

    def with_previous(self) -> Period:
        """Return this period extended to include the preceding period of equal length."""
        return Period(self.start - (self.end - self.start), self.end)

    def holds(self, time_column: str) -> Column:
        """Return a predicate that is true when the timestamp column falls within the period."""
        return (F.col(time_column) >= self.start) & (F.col(time_column) < self.end)


@dataclass(frozen=True)
class Between:
    """An inclusive range filter on a dimension."""

    low: Any
    high: Any


# Maps each dimension to a single value, a list of values, or a Between. None matches null.
Filters = Mapping[str, Any]


@dataclass(frozen=True)
class Measure:
    """A final SQL aggregate (`total`) with the partial aggregates (`parts`) and grouping `keys` it requires."""

    total: str
    parts: Mapping[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()


ROW_COUNT = Measure("COALESCE(SUM(row_count), 0)", {"row_count": "COUNT(*)"})

# Distinct count of a view's time column. Timestamps are nearly unique per row, so they are pre-aggregated separately.
DISTINCT_TIMES = Measure("COALESCE(SUM(time_count), 0)")


def distinct(column: str) -> Measure:
    """Build a measure for the exact count of distinct non-null values."""
    return Measure(f"COUNT(DISTINCT {column})", keys=(column,))


def reaggregatable_measure(agg_function: str, column: str) -> Measure:
    """Build a measure for a SQL aggregate that can be reapplied to its partial results, such as MIN, MAX or SUM."""
    partial_column = f"{column}_{agg_function.lower()}"
    return Measure(
        f"{agg_function}({partial_column})",
        {partial_column: f"{agg_function}({column})"},
    )


def mean(column: str) -> Measure:
    """Build a measure for the mean of the non-null values."""
    partial_aggs = {
        f"{column}_sum": f"SUM({column})",
        f"{column}_count": f"COUNT({column})",
    }
    return Measure(f"TRY_DIVIDE(SUM({column}_sum), SUM({column}_count))", partial_aggs)


@dataclass(frozen=True)
class MetricsView:
    """Defines the time column, dimensions and named measures of a table.

    If `summarized` is true, the view expects the output of `summarize` instead of raw table rows.
    """

    table: Table
    time_column: str
    dimensions: tuple[str, ...]
    measures: Mapping[str, Measure]
    summarized: bool = False

    def slice(
        self,
        rows: DataFrame,
        period: Period | None = None,
        filters: Filters | None = None,
    ) -> DataFrame:
        """Filter rows by period and dimension values. The predicates are pushed down to the Parquet scan."""
        _validate_names("dimension", filters or {}, self.dimensions)
        for name, filter_value in (filters or {}).items():
            rows = rows.where(_filter_condition(F.col(name), filter_value))
        return rows.where(period.holds(self.time_column)) if period else rows

    def summarize(
        self, rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Compute the partial aggregates needed to evaluate the measures by `keys` or any subset of them."""
        _validate_names("measure", measures, self.measures)
        if self.summarized:
            return rows
        selected_measures = [ROW_COUNT, *(self.measures[name] for name in measures)]
        partial_aggs = {
            name: sql
            for measure in selected_measures
            for name, sql in measure.parts.items()
        }
        group_keys = dict.fromkeys(
            [*keys, *(key for measure in selected_measures for key in measure.keys)]
        )
        summary = rows.groupBy(*group_keys).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in partial_aggs.items())
        )
        if DISTINCT_TIMES in selected_measures:
            return union_by_name(
                summary,
                count_distinct_timestamps(rows, keys, self.time_column, "time_count"),
            )
        return summary

    def totals(self, measures: Sequence[str]) -> list[Column]:
        """Return the final aggregate expressions that evaluate the named measures over a summary."""
        _validate_names("measure", measures, self.measures)
        return [F.expr(f"{self.measures[name].total} AS `{name}`") for name in measures]

    def query(
        self,
        rows: DataFrame,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] = (),
        *,
        filters: Filters | None = None,
        period: Period | None = None,
        grain: str | None = None,
        order: Sequence[str] = (),
        limit: int | None = None,
    ) -> DataFrame:
        """Evaluate measures (all by default) over rows of the view's table, grouped by the given dimensions.

        Setting `grain` adds its time column and excludes rows with a null timestamp. `order` lists result columns,
        prefixed with "-" for descending. The grouping columns break ties, so `limit` is deterministic.
        Unknown names raise ValueError.
        """
        _validate_names("dimension", dimensions, self.dimensions)
        rows = self.slice(rows, period, filters)
        group_keys = list(dimensions)
        measures = measures or list(self.measures)
        if grain:
            _validate_names("grain", [grain], GRAINS)
            grain_column, truncate = GRAINS[grain]
            rows = rows.where(F.isnotnull(self.time_column)).withColumn(
                grain_column, truncate(self.time_column)
            )
            group_keys.insert(0, grain_column)

        result = (
            self.summarize(rows, group_keys, measures)
            .groupBy(*group_keys)
            .agg(*self.totals(measures))
        )
        _validate_names(
            "order column",
            (name.removeprefix("-") for name in order),
            [*group_keys, *measures],
        )
        if group_keys and (order or limit is not None):
            sort_exprs = (
                F.desc(name[1:]) if name.startswith("-") else F.asc(name)
                for name in order
            )
            result = result.orderBy(*sort_exprs, *group_keys)
        return result if limit is None else result.limit(limit)

    def by_each_dimension(self, rows: DataFrame) -> DataFrame:
        """Evaluate all measures per `dimension` and `member`, plus an 'all' grand total. Null members become ''."""
        dimensions = self.dimensions
        aggs = self.totals(list(self.measures))
        summary = self.summarize(rows, dimensions, list(self.measures))
        dimension = F.coalesce(
            *(F.when(F.grouping(name) == 0, name) for name in dimensions)
        )
        member = F.coalesce(
            *(F.col(name).cast("string") for name in dimensions), F.lit("")
        )
        grouped = summary.groupingSets([[name] for name in dimensions], *dimensions)
        subtotals = grouped.agg(
            dimension.alias("dimension"), member.alias("member"), *aggs
        ).drop(*dimensions)
        return subtotals.unionByName(
            summary.agg(
                F.lit("all").alias("dimension"), F.lit("").alias("member"), *aggs
            )
        )


FLEET = MetricsView(
    MEASUREMENTS,
    time_column="event_ts",
    dimensions=(
        "file_key",
        "measurement",
        "source_id",
        "event_ts",
        "date",
        "recorded_at",
    ),
    measures={
        "total_rows": ROW_COUNT,
        "distinct_files": distinct("file_key"),
        "distinct_measurements": distinct("measurement"),
        "distinct_sources": distinct("source_id"),
        "distinct_event_timestamps": DISTINCT_TIMES,
        "avg_speed": mean("speed_knots"),
        "min_speed": reaggregatable_measure("MIN", "speed_knots"),
        "max_speed": reaggregatable_measure("MAX", "speed_knots"),
        "sum_speed": reaggregatable_measure("SUM", "speed_knots"),
        "avg_latitude": mean("latitude"),
        "avg_longitude": mean("longitude"),
        "sum_latitude": reaggregatable_measure("SUM", "latitude"),
        "sum_longitude": reaggregatable_measure("SUM", "longitude"),
    },
)

FLEET_SUMMARY = replace(FLEET, summarized=True)

# Metrics view for the telemetry overview.
OVERVIEW = MetricsView(
    MEASUREMENTS,
    time_column="event_ts",
    dimensions=("source_id", "measurement", "date"),
    measures={
        "total_events": ROW_COUNT,
        "unique_ships": distinct("source_id"),
        "avg_speed": mean("speed_knots"),
        "max_speed": reaggregatable_measure("MAX", "speed_knots"),
    },
)


def _filter_condition(column: Column, filter_value: Any) -> Column:
    if isinstance(filter_value, Between):
        return column.between(filter_value.low, filter_value.high)
    values = (
        list(filter_value)
        if isinstance(filter_value, list | tuple | set | frozenset)
        else [filter_value]
    )
    is_match = column.isin([value for value in values if value is not None])
    return is_match | column.isNull() if None in values else is_match


def _validate_names(
    kind: str, names: Iterable[str], valid_names: Collection[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"Unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )
