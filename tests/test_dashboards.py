"""Tests for the metrics layer, the published dashboards and the daily rollup."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import ago, make_dataframe, reading
from tests.comparison import assert_same, rows_of, run_sql
from wakehouse.analytics.cards import CARDS
from wakehouse.analytics.metrics import FLEET, Between, Period
from wakehouse.analytics.panels import compute_sparklines
from wakehouse.maintenance.layout import compact
from wakehouse.maintenance.repair import remove_double_loads
from wakehouse.plans import dashboards
from wakehouse.plans.sql_parts import NOW
from wakehouse.tables import MEASUREMENTS

IN_PERIOD = f"event_ts >= {NOW} - INTERVAL 30 DAYS AND event_ts < {NOW}"


@pytest.mark.parametrize(
    "request_",
    [
        {"measures": ["median_speed"]},
        {"dimensions": ["latitude"]},
        {"filters": {"1 = 1": 1}},
        {"grain": "year"},
        {"measures": ["total_rows"], "order": ["-avg_speed"]},
    ],
)
def test_query_rejects_unknown_names(spark, request_):
    with pytest.raises(ValueError, match="Unknown"):
        FLEET.query(make_dataframe(spark, MEASUREMENTS, []), **request_)


@pytest.mark.parametrize("grain", ["minute", "week", "month"])
def test_filters_period_grain_order_and_limit_work_together(
    spark, awkward_export, grain
):
    result = dashboards.metrics_explore(
        spark,
        awkward_export,
        ["source_id"],
        ["total_rows", "distinct_event_timestamps", "sum_speed"],
        filters={
            "measurement": ["gps", "engine"],
            "date": Between(date(2026, 2, 15), date(2026, 3, 16)),
        },
        period=Period.last_days(ago()),
        grain=grain,
        order=["-total_rows"],
        limit=7,
    )
    start_expr = (
        f"date_trunc('{grain}', event_ts)"
        if grain == "minute"
        else f"date_trunc('{grain}', event_ts)::DATE"
    )
    sql = f"""
        SELECT {start_expr} AS {grain}_start, source_id, count(*) AS total_rows,
               count(DISTINCT event_ts) AS distinct_event_timestamps, sum(speed_knots) AS sum_speed
        FROM measurements
        WHERE {IN_PERIOD} AND measurement IN ('gps', 'engine') AND date BETWEEN '2026-02-15' AND '2026-03-16'
        GROUP BY ALL ORDER BY total_rows DESC, 1, 2 LIMIT 7"""
    assert_same(result, run_sql(awkward_export, sql))


def test_supports_null_filters_and_time_column_as_dimension(spark, awkward_export):
    measures = ["distinct_event_timestamps", "distinct_files", "distinct_sources"]
    result = dashboards.metrics_explore(
        spark, awkward_export, ["event_ts"], measures, filters={"file_key": None}
    )
    sql = """
        SELECT event_ts, count(DISTINCT event_ts) AS distinct_event_timestamps,
               count(DISTINCT file_key) AS distinct_files, count(DISTINCT source_id) AS distinct_sources
        FROM measurements WHERE file_key IS NULL GROUP BY event_ts"""
    assert_same(result, run_sql(awkward_export, sql))


def test_dashboard_filter_applies_to_every_panel(spark, awkward_export):
    panels_df = dashboards.refresh_fleet_dashboards(
        spark, awkward_export, filters={"source_id": "ship-2"}
    )
    counts = panels_df.where(
        "field IN ('total_rows', 'readings') OR label = 'total_rows' AND field = 'current_value'"
    )
    totals = counts.groupBy("dashboard", "panel").sum("value").collect()
    sql = f"SELECT count(*), count(speed_knots) FROM measurements WHERE {IN_PERIOD} AND source_id = 'ship-2'"
    ((n_rows, n_speeds),) = rows_of(run_sql(awkward_export, sql))
    assert len(totals) == 14
    assert all(
        total == (n_speeds if panel == "speed_histogram" else n_rows)
        for _dashboard, panel, total in totals
    )


def test_sparkline_covers_every_day_of_a_long_period(spark):
    df = make_dataframe(
        spark, MEASUREMENTS, [reading(event_ts=ago(days=day)) for day in range(600)]
    )
    assert compute_sparklines(df).count() == 600
