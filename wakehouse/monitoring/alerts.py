"""Operational alert rules. Each rule returns rows of `alert`, `subject`, `amount` and `since`."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import whole_seconds_between
from wakehouse.ingest.messages import WORK_QUEUE
from wakehouse.monitoring.deliveries import crash_loops, error_type, is_dead_letter
from wakehouse.monitoring.latency import LATENCY_LIMIT_SEC
from wakehouse.monitoring.silence import last_load_times, silent_ships
from wakehouse.monitoring.work_queue import message_queue_intervals
from wakehouse.operators.shapes import union_by_name
from wakehouse.sources.scratch import checkpoint
from wakehouse.tables import MEASUREMENTS


def active_alerts(
    measurements: DataFrame,
    listing: DataFrame,
    messages: DataFrame,
    attempts: DataFrame,
    now: datetime,
    max_delay: timedelta = timedelta(seconds=LATENCY_LIMIT_SEC),
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Evaluate all rules. `max_delay` limits queue wait and table staleness; failures count within `lookback`."""
    last_loads = checkpoint(last_load_times(measurements))
    return union_by_name(
        queue_backlog(messages, attempts, now - max_delay),
        nothing_loaded(last_loads, now, max_delay),
        dead_letter_alerts(attempts, now - lookback),
        crash_loop_alerts(attempts, now, lookback),
        stalled_ship_alerts(last_loads, listing, now, lookback),
    )


def queue_backlog(
    messages: DataFrame, attempts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Report the number of messages that arrived before `cutoff` and are still queued, if any."""
    overdue = message_queue_intervals(messages, attempts).where(
        F.isnull("departure") & (F.col("arrival") < cutoff)
    )
    return _build_alerts(
        "queue_backlog", overdue, F.lit(WORK_QUEUE), F.count("*"), "arrival"
    )


def nothing_loaded(
    last_loads: DataFrame, now: datetime, max_delay: timedelta
) -> DataFrame:
    """Report the seconds since the latest load in a `last_load_times` result, if that exceeds `max_delay`."""
    stale = last_loads.agg(F.max("last_recorded_at").alias("last_write")).where(
        F.col("last_write") < now - max_delay
    )
    idle_sec = F.max(whole_seconds_between("last_write", F.lit(now)))
    return _build_alerts(
        "nothing_loaded", stale, F.lit(MEASUREMENTS.name), idle_sec, "last_write"
    )


def dead_letter_alerts(attempts: DataFrame, since: datetime) -> DataFrame:
    """Report the number of dead letters per error type at or after `since`."""
    dead_letters = attempts.where(is_dead_letter() & (F.col("finished_at") >= since))
    return _build_alerts(
        "dead_letters",
        dead_letters,
        error_type(),
        F.count_distinct("attempt_id"),
        "finished_at",
    )


def crash_loop_alerts(
    attempts: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Report the number of crashes per worker in crash loops that overlap the `lookback` window."""
    loops = crash_loops(attempts, now).where(F.col("last_at") >= now - lookback)
    return _build_alerts(
        "crash_loop", loops, F.col("worker_id"), F.sum("crashes"), "first_at"
    )


def stalled_ship_alerts(
    last_loads: DataFrame, listing: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Report the pending file count of each ship that is still uploading but had no loads within `lookback`."""
    stalled = silent_ships(last_loads, listing, now, lookback).where(
        F.col("waiting_files") > 0
    )
    return _build_alerts(
        "ship_not_loaded",
        stalled,
        F.col("source_id"),
        F.sum("waiting_files"),
        "last_recorded_at",
    )


def _build_alerts(
    name: str, rows: DataFrame, subject: Column, amount: Column, time_col: str
) -> DataFrame:
    by_subject = rows.groupBy(F.lit(name).alias("alert"), subject.alias("subject"))
    return by_subject.agg(amount.alias("amount"), F.min(time_col).alias("since"))
