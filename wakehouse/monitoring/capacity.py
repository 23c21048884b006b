"""Lightweight models for sizing the worker pool: rows per byte, seconds per file and files per hour.

All three are fitted by aggregation, so training parallelizes like any other query.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.functions.times import (
    HOUR,
    floor_div,
    seconds_between,
    time_bucket_index,
)
from wakehouse.ingest.messages import (
    BYTES_PER_ROW,
    decode,
    is_announcement,
    filter_with_file_key,
)
from wakehouse.monitoring.deliveries import has_succeeded
from wakehouse.operators.shapes import union_by_name
from wakehouse.sources.scratch import ScratchSpace, checkpoint

# Sample count at which a group's correction gets half weight. The weight approaches 1 for larger groups.
_SHRINKAGE_PRIOR_COUNT = 5
_TREND_WEEKS = 4


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions, with the errors of the model and of a constant baseline."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None

    def __str__(self) -> str:
        return f"model error {self.model_error}, baseline error {self.baseline_error}"


def fit_row_count_model(messages: DataFrame, measurements: DataFrame) -> DataFrame:
    """Regress row count on announced file size by least squares and compare it with the fixed-ratio heuristic."""
    size = F.col("size").cast("double")
    rows = F.col("rows").cast("double")
    count = F.count("*")
    examples = (
        union_by_name(
            filter_with_file_key(messages, "size").select("file_key", "size"),
            measurements.select("file_key", F.lit(1).alias("rows")),
        )
        .groupBy("file_key")
        .agg(F.max("size").alias("size"), F.sum("rows").alias("rows"))
        .dropna()
    )
    slope = F.regr_slope(rows, size)
    squared_error = F.greatest(
        F.regr_syy(rows, size) - slope * F.regr_sxy(rows, size), F.lit(0.0)
    )
    can_fit = F.min("size") < F.max("size")
    return examples.agg(
        count.alias("examples"),
        F.when(can_fit, F.regr_intercept(rows, size)).alias("intercept"),
        F.when(can_fit, slope).alias("rows_per_byte"),
        F.when(can_fit, F.sqrt(squared_error / count)).alias("model_rmse"),
        F.sqrt(F.avg((rows - floor_div(F.col("size"), BYTES_PER_ROW)) ** 2)).alias(
            "rule_rmse"
        ),
    )


def get_load_durations(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each file's first successful attempt, with its `worker_id`, announced `size` and `actual_sec`."""
    first_attempt = F.min(
        F.struct("started_at", "attempt_id", "finished_at", "message_id", "worker_id")
    )
    loads_by_file = attempts.where(
        has_succeeded() & F.col("file_key").isNotNull()
    ).groupBy("file_key")
    sizes = (
        decode(messages, ["size"])
        .where(F.col("size") > 0)
        .select("message_id", "size")
        .distinct()
    )
    return (
        loads_by_file.agg(first_attempt.alias("first"))
        .select("file_key", "first.*")
        .withColumn("actual_sec", seconds_between("started_at", "finished_at"))
        .where(F.col("actual_sec") > 0)
        .join(sizes, "message_id")
        .select("file_key", "worker_id", "started_at", "size", "actual_sec")
    )


def predict_load_time(
    training: DataFrame, files: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add `predicted_sec` to files with a `size` and a `worker_id`, training on `get_load_durations` output.

    Load time is modeled as a power law of size, then corrected by the median residual per size band and per
    worker. Medians are used because the few files that are skipped immediately would bias a mean downward.
    """
    log_size = F.log("size")
    log_time = F.log("actual_sec")
    slope, mean_log_size, mean_log_time = training.agg(
        F.coalesce(F.regr_slope(log_time, log_size), F.lit(0.0)),
        F.avg(log_size),
        F.avg(log_time),
    ).first()
    if mean_log_time is None:
        return files.withColumn("predicted_sec", F.lit(None).cast("double"))

    base_columns = {
        "estimate": mean_log_time + slope * (log_size - mean_log_size),
        "size_band": F.floor(log_size),
    }
    fitted, predicted = training.withColumns(base_columns), files.withColumns(
        base_columns
    )
    shrinkage = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_COUNT)
    corrected_estimate = F.col("estimate") + F.coalesce("correction", F.lit(0.0))
    for factor in ("size_band", "worker_id"):
        median_residual = _approx_median(log_time - F.col("estimate"))
        corrections = scratch.keep(
            fitted.groupBy(factor).agg(
                (median_residual * shrinkage).alias("correction")
            )
        )
        fitted, predicted = (
            df.join(corrections, factor, "left")
            .withColumn("estimate", corrected_estimate)
            .drop("correction")
            for df in (fitted, predicted)
        )
    return predicted.select(*files.columns, F.exp("estimate").alias("predicted_sec"))


def backtest_load_time(
    attempts: DataFrame, messages: DataFrame, train_until: datetime
) -> BacktestResult:
    """Backtest on loads started at or after `train_until`. The error metric is mean |ln(predicted / actual)|.

    The baseline always predicts the median duration in the training set.
    """
    loads = checkpoint(get_load_durations(attempts, messages))
    training = loads.where(F.col("started_at") < train_until)
    with ScratchSpace(loads.sparkSession) as scratch:
        predictions = predict_load_time(
            training, loads.where(F.col("started_at") >= train_until), scratch
        )
        predictions = checkpoint(
            predictions.select("file_key", "size", "actual_sec", "predicted_sec")
        )
    with_baseline = predictions.withColumn(
        "baseline_sec", training.agg(_approx_median(F.col("actual_sec"))).scalar()
    )
    errors = (
        F.avg(F.abs(F.log(name) - F.log("actual_sec")))
        for name in ("predicted_sec", "baseline_sec")
    )
    return BacktestResult(predictions, *with_baseline.agg(*errors).first())


def backtest_hourly_load(
    messages: DataFrame,
    train_from: datetime,
    train_until: datetime,
    hours_ahead: int = 168,
) -> BacktestResult:
    """Forecast hourly announcement counts from `train_until` onward. The error metric is median absolute error.

    Load is modeled on a log scale to dampen bursts, as the trend of recent weeks plus day-of-week and
    hour-of-day seasonality. The baseline always predicts the training mean.
    The first aggregation reduces the data to one row per hour of the period, regardless of message volume.
    """
    first_hour, cutoff_hour = (
        int(dt.timestamp()) // HOUR for dt in (train_from, train_until)
    )
    end_hour = cutoff_hour + hours_ahead
    in_period = (
        F.col("enqueued_at") >= F.timestamp_seconds(F.lit(first_hour * HOUR))
    ) & (F.col("enqueued_at") < F.timestamp_seconds(F.lit(end_hour * HOUR)))
    announced = messages.where(is_announcement() & in_period)
    calendar = messages.sparkSession.range(first_hour, end_hour, numPartitions=1).toDF(
        "hour"
    )
    series = (
        union_by_name(
            announced.select(
                "message_id", time_bucket_index("enqueued_at", HOUR).alias("hour")
            ),
            calendar,
        )
        .groupBy("hour")
        .agg(F.count_distinct("message_id").alias("actual"))
    )
    forecast = checkpoint(
        _forecast(series, cutoff_hour).where(F.col("hour") >= cutoff_hour)
    )
    errors = (
        F.median(F.abs(F.col(name) - F.col("actual")))
        for name in ("forecast", "baseline")
    )
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    return BacktestResult(
        forecast.select(hour_start, "actual", "forecast"),
        *forecast.agg(*errors).first(),
    )


def _forecast(series: DataFrame, cutoff_hour: int) -> DataFrame:
    """Add `forecast` and `baseline` to an hourly series, training only on hours before `cutoff_hour`."""
    offset = F.col("hour") - cutoff_hour
    training_actual = F.when(offset < 0, F.col("actual"))
    features = {
        "level": F.log1p(training_actual),
        "day": F.floor(offset / 24),
        "week": F.floor(offset / 168),
        "hour_of_day": F.pmod(offset, F.lit(24)),
        "weekday": F.pmod(F.floor(offset / 24), F.lit(7)),
    }
    level = F.col("level")
    day_level = F.col("day_level")
    week = F.col("week")
    global_window = Window.partitionBy()
    recent = F.when(week >= -_TREND_WEEKS, day_level - F.col("weekday_effect"))
    trend = F.coalesce(
        F.regr_intercept(recent, week).over(global_window)
        + F.regr_slope(recent, week).over(global_window) * week,
        F.avg(recent).over(global_window),
    )
    log_forecast = trend + F.zeroifnull("weekday_effect") + F.zeroifnull("hour_effect")
    return (
        series.repartition(1)
        .withColumns(features)
        .withColumn("day_level", F.avg(level).over(Window.partitionBy("day")))
        .withColumn("week_level", F.avg(level).over(Window.partitionBy("week")))
        .withColumn(
            "hour_effect",
            F.avg(level - day_level).over(Window.partitionBy("hour_of_day")),
        )
        .withColumn(
            "weekday_effect",
            F.median(day_level - F.col("week_level")).over(
                Window.partitionBy("weekday")
            ),
        )
        .select(
            "hour",
            "actual",
            F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast"),
            F.avg(training_actual).over(global_window).alias("baseline"),
        )
    )


def _approx_median(value: Column) -> Column:
    """Approximate the median with a bounded-size sketch, since groups can be arbitrarily large."""
    return F.percentile_approx(value, 0.5)
