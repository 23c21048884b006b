"""Validate the service requirements against the warehouse data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.functions.times import MINUTE, load_lag, slot_start
from wakehouse.monitoring.latency import LATENCY_LIMIT_SEC
from wakehouse.monitoring.storage import column_differences, file_sizes
from wakehouse.operators.running import integer_distribution
from wakehouse.operators.shapes import count_by_key_per_table
from wakehouse.session import run_concurrently, create_small_dataframe
from wakehouse.sources.catalog import Tables
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.tables import MEASUREMENTS, REGISTRY, weeks_between

log = logging.getLogger(__name__)

LATENCY_WINDOW = timedelta(minutes=20)
MIN_AVG_FILE_BYTES = 1024


class CheckResult(NamedTuple):
    """A check's observed value, pass/fail status and supporting details."""

    observed: float | None
    passed: bool
    detail: str


def recent_latency(
    measurements: DataFrame, now: datetime, window: timedelta = LATENCY_WINDOW
) -> DataFrame:
    """Return the row count, p99 lag and mean lag for events since `now - window`, or zeros if there are none."""
    recent = measurements.where(F.col("event_ts") >= now - window)
    return integer_distribution(recent, [], load_lag(), percent=99).select(
        F.coalesce("row_count", F.lit(0)).alias("recent_rows"),
        F.coalesce(F.round("percentile", 1), F.lit(0.0)).alias("p99_sec"),
        F.coalesce(F.round("mean", 1), F.lit(0.0)).alias("avg_sec"),
    )


def busiest_load_minutes(measurements: DataFrame, limit: int = 10) -> DataFrame:
    """Return the clock minutes with the most distinct ships loaded, breaking ties by earliest minute."""
    by_minute = measurements.groupBy(
        slot_start("recorded_at", MINUTE).alias("minute_start")
    )
    ship_counts = by_minute.agg(F.count_distinct("source_id").alias("ships"))
    return ship_counts.orderBy(F.desc("ships"), "minute_start").limit(limit)


class UploadStats:
    """Row `count` per write, ship and file, cached so that several checks share one scan of the measurements."""

    def __init__(self, source: Tables, scratch: ScratchSpace):
        self._source = source
        self._scratch = scratch
        self._lock = Lock()
        self._counts: DataFrame | None = None

    def read(self) -> DataFrame:
        """Return the counts, grouped by whichever of the three key columns exist. Computed on first access."""
        with self._lock:
            if self._counts is None:
                measurements = self._source.stored(MEASUREMENTS.name)
                keys = [
                    name
                    for name in ("recorded_at", "source_id", "file_key")
                    if name in measurements.columns
                ]
                self._counts = self._scratch.keep(measurements.groupBy(*keys).count())
            return self._counts


def check_latency(source: Tables, now: datetime) -> CheckResult:
    """Check that the p99 lag of recent readings is below the limit. Passes with a note if there are none."""
    recent = source.stored(MEASUREMENTS.name, weeks_between(now - LATENCY_WINDOW))
    rows, p99, mean = recent_latency(recent, now).first()
    detail = f"p99 lag {p99} s and mean lag {mean} s over {rows} recent rows; the limit is {LATENCY_LIMIT_SEC} s"
    return CheckResult(
        p99,
        p99 < LATENCY_LIMIT_SEC,
        detail if rows else f"{detail}; nothing recent to judge by",
    )


def check_parallel_loading(uploads: UploadStats) -> CheckResult:
    """Check that at least two ships were loaded within the same clock minute."""
    busiest = busiest_load_minutes(uploads.read(), limit=1).first()
    ships = busiest.ships if busiest else 0
    return CheckResult(
        ships, ships >= 2, f"up to {ships} ships were loaded in one minute"
    )


def check_volume(uploads: UploadStats) -> CheckResult:
    """Check that rows come from at least two ships and two files. Null file keys count as one file."""
    distinct_counts = (
        F.count_distinct(F.struct(name)) for name in ("source_id", "file_key")
    )
    rows, ships, files = (
        uploads.read().agg(F.zeroifnull(F.sum("count")), *distinct_counts).first()
    )
    return CheckResult(
        rows,
        ships >= 2 and files >= 2,
        f"{rows} rows from {ships} ships and {files} files",
    )


def check_completeness(source: Tables, uploads: UploadStats) -> CheckResult:
    """Check that the table and the registry have the same number of distinct file keys."""
    tables = {"loaded": uploads.read(), "registered": source.stored(REGISTRY.name)}
    counts = count_by_key_per_table("file_key", tables)
    loaded, registered = counts.agg(
        *(F.count_if(F.col(name) > 0) for name in tables)
    ).first()
    detail = f"{loaded} file keys in the table and {registered} in the registry"
    return CheckResult(loaded - registered, loaded == registered, detail)


def check_file_size(source: Tables) -> CheckResult:
    """Check the average data file size to detect a small files problem."""
    files, size = file_sizes(source.data_files(MEASUREMENTS.name)).first()
    avg_bytes = size / files if files else 0
    detail = f"{files} data files of {size} bytes in all and {avg_bytes / 1024:.1f} KB on average"
    return CheckResult(None, avg_bytes >= MIN_AVG_FILE_BYTES, detail)


def check_schema(source: Tables) -> CheckResult:
    """Check that the table has exactly the declared column names."""
    columns = column_differences(source.stored(MEASUREMENTS.name), MEASUREMENTS.columns)
    errors = [
        f"{name} is {status}"
        for name, *_types, status in columns
        if status in ("missing", "extra")
    ]
    return CheckResult(
        len(errors),
        not errors,
        ", ".join(errors) or f"all {len(columns)} columns are as declared",
    )


def run_checks(source: Tables, now: datetime) -> dict[str, CheckResult]:
    """Run all checks concurrently and return results by requirement ID. An exception fails only its own check."""
    with ScratchSpace(source.spark) as scratch:
        uploads = UploadStats(source, scratch)
        checks = {
            "R1": partial(check_latency, source, now),
            "R2": partial(check_parallel_loading, uploads),
            "R3": partial(check_volume, uploads),
            "R4": partial(check_completeness, source, uploads),
            "R5": partial(check_file_size, source),
            "R7": partial(check_schema, source),
        }
        results = run_concurrently(
            source.spark,
            [partial(_run_check_safely, check) for check in checks.values()],
        )
    log.info(summarize_checks(results))
    return dict(zip(checks, results))


def summarize_checks(results: Collection[CheckResult]) -> str:
    """Return a one-line summary of how many checks passed."""
    return f"{sum(result.passed for result in results)} of {len(results)} checks passed"


def build_scorecard(spark: SparkSession, results: dict[str, CheckResult]) -> DataFrame:
    """Build a DataFrame with one row per check result."""
    rows = [(check_id, *result) for check_id, result in results.items()]
    return create_small_dataframe(
        spark, rows, "check_id string, observed double, passed boolean, detail string"
    )


def _run_check_safely(check: Callable[[], CheckResult]) -> CheckResult:
    try:
        return check()
    except Exception as error:
        log.warning("A check could not be run", exc_info=True)
        return CheckResult(
            None, False, f"{type(error).__name__}: {error}".splitlines()[0]
        )
