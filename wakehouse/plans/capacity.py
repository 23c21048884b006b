"""Models for sizing the worker pool."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakehouse.monitoring import capacity
from wakehouse.plans.sql_parts import MESSAGES
from wakehouse.sources.catalog import read_table, read_tables
from wakehouse.tables import FILE_ATTEMPTS, FILE_MESSAGES, MEASUREMENTS

log = logging.getLogger(__name__)


def rows_from_size_model(spark: SparkSession, path: str) -> DataFrame:
    """Fit a model that predicts row count from file size, and compare it with the fixed heuristic."""
    return capacity.fit_row_count_model(
        *read_tables(spark, path, FILE_MESSAGES, MEASUREMENTS)
    )


ROWS_FROM_SIZE_MODEL_SQL = f"""
WITH examples AS (
    SELECT size, label, count(DISTINCT size) OVER () > 1 AS can_fit,
           CASE WHEN can_fit THEN regr_intercept(label, size) OVER () END AS a,
           CASE WHEN can_fit THEN regr_slope(label, size) OVER () END AS b
    FROM (SELECT file_key, max(size) AS size FROM {MESSAGES} WHERE size IS NOT NULL GROUP BY file_key)
    JOIN (SELECT file_key, count(*) AS label FROM measurements GROUP BY file_key) USING (file_key))
SELECT count(*) AS examples, max(a) AS intercept, max(b) AS rows_per_byte,
       sqrt(avg(pow(label - a - b * size, 2))) AS model_rmse,
       sqrt(avg(pow(label - floor(size / 150), 2))) AS rule_rmse
FROM examples
"""


def processing_time_model(
    spark: SparkSession,
    path: str,
    train_until: datetime = datetime(2026, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the processing time of each file from `train_until` onwards, and log the prediction error."""
    backtest = capacity.backtest_load_time(
        *read_tables(spark, path, FILE_ATTEMPTS, FILE_MESSAGES), train_until
    )
    log.info("Processing time: %s", backtest)
    return backtest.predictions


def hourly_load_forecast(
    spark: SparkSession,
    path: str,
    train_from: datetime = datetime(2026, 1, 5, tzinfo=UTC),
    train_until: datetime = datetime(2026, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Forecast hourly file message counts for the week starting at `train_until`, and log the forecast error."""
    backtest = capacity.backtest_hourly_load(
        read_table(spark, path, FILE_MESSAGES), train_from, train_until
    )
    log.info("Hourly load: %s", backtest)
    return backtest.predictions
