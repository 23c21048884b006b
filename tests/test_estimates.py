"""Tests that sketches stay within their error bounds and models beat a constant baseline on held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, make_message
from tests.comparison import (
    as_dict,
    assert_same,
    rows_of,
    run_sql,
    sorted_column_values,
)
from wakehouse.monitoring.capacity import backtest_hourly_load, backtest_load_time
from wakehouse.plans import capacity, dashboards, timeliness
from wakehouse.plans.sql_parts import ATTEMPTS, LAG, MESSAGES, micros_between
from wakehouse.sources.catalog import read_table, read_tables
from wakehouse.tables import FILE_ATTEMPTS, FILE_MESSAGES

JANUARY_5, MARCH_1, MARCH_2 = (
    datetime(2026, *day, tzinfo=UTC) for day in ((1, 5), (3, 1), (3, 2))
)


def test_lag_percentiles_are_within_rank_error_bound(spark, export):
    sql = f"SELECT source_id, list({LAG} ORDER BY {LAG}) FROM measurements WHERE event_ts IS NOT NULL GROUP BY ALL"
    lags = dict(rows_of(run_sql(export, sql)))
    estimates = rows_of(timeliness.approx_lag_percentiles(spark, export))
    assert [row[:2] for row in estimates] == [
        (ship, len(values)) for ship, values in lags.items()
    ]
    for ship, count, *values in estimates:
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            ranks = range(
                bisect_left(lags[ship], value) + 1, bisect_right(lags[ship], value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_rolling_distinct_counts_are_within_five_percent(spark, export):
    sql = """
        SELECT event_day, count(*), count(DISTINCT source_id), count(DISTINCT file_key), count(DISTINCT event_ts)
        FROM (SELECT DISTINCT event_ts::DATE AS event_day FROM measurements)
        JOIN measurements ON event_ts::DATE BETWEEN event_day - 29 AND event_day GROUP BY event_day"""
    exact = rows_of(run_sql(export, sql))
    estimated = rows_of(dashboards.approx_rolling_distincts(spark, export))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_predicts_load_time_for_each_first_success_in_test_period(spark, export):
    sql = f"""
        SELECT first.file_key, size, {micros_between("started_at", "finished_at")} / 1e6 AS actual_sec
        FROM (SELECT * FROM {ATTEMPTS} WHERE file_key IS NOT NULL AND finished_at IS NOT NULL AND error_text IS NULL
              QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY started_at, attempt_id) = 1) AS first
        JOIN {MESSAGES} USING (message_id)
        WHERE size > 0 AND actual_sec > 0 AND started_at >= TIMESTAMPTZ '{MARCH_1}'"""
    predictions = capacity.processing_time_model(spark, export)
    assert_same(predictions.drop("predicted_sec"), run_sql(export, sql))
    assert predictions.where("predicted_sec <= 0 OR isnan(predicted_sec)").isEmpty()


def test_load_time_model_beats_median_baseline_without_data_leakage(spark, data_root):
    attempts, messages = read_tables(
        spark, str(data_root / "sf0.1"), FILE_ATTEMPTS, FILE_MESSAGES
    )
    backtest = backtest_load_time(attempts, messages, MARCH_1)
    assert backtest.model_error <= 0.7 * backtest.baseline_error

    delay = F.when(F.col("started_at") >= MARCH_1, timedelta(hours=1)).otherwise(
        timedelta(0)
    )
    delayed = backtest_load_time(
        attempts.withColumn("finished_at", F.col("finished_at") + delay),
        messages,
        MARCH_1,
    )
    assert_same(
        delayed.predictions.drop("actual_sec"), backtest.predictions.drop("actual_sec")
    )


def test_forecast_covers_each_hour_of_the_week(spark, export):
    sql = """SELECT date_trunc('hour', enqueued_at), count(DISTINCT message_id) FROM file_messages
             WHERE coalesce(retry_count, 0) = 0 GROUP BY ALL"""
    loads = dict(rows_of(run_sql(export, sql)))
    week_hours = [MARCH_2 + timedelta(hours=hour) for hour in range(168)]
    forecast = capacity.hourly_load_forecast(spark, export)
    assert as_dict(forecast, "hour_start", "actual") == {
        hour: loads.get(hour, 0) for hour in week_hours
    }
    assert all(
        math.isfinite(value) and value >= 0
        for value in sorted_column_values(forecast, "forecast")
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, data_root):
    messages = read_table(spark, str(data_root / "sf0.1"), FILE_MESSAGES)
    backtest = backtest_hourly_load(messages, JANUARY_5, MARCH_2)
    assert backtest.model_error <= backtest.baseline_error
    train_only = backtest_hourly_load(
        messages.where(F.col("enqueued_at") < MARCH_2), JANUARY_5, MARCH_2
    )
    assert_same(
        train_only.predictions.drop("actual"), backtest.predictions.drop("actual")
    )


def test_forecast_learns_daily_seasonality_despite_spikes(spark):
    rng, timestamps = random.Random(3), []
    for hour in range(9 * 168):
        load = (
            (30 if 8 <= hour % 24 < 18 else 6)
            + rng.randint(-2, 2)
            + (300 if rng.random() < 0.01 else 0)
        )
        timestamps += [JANUARY_5 + timedelta(hours=hour)] * load
    rows = [
        make_message(index, "", enqueued_at=timestamp)
        for index, timestamp in enumerate(timestamps)
    ]
    backtest = backtest_hourly_load(
        make_dataframe(spark, FILE_MESSAGES, rows), JANUARY_5, MARCH_2
    )
    assert backtest.model_error <= 0.25 * backtest.baseline_error
