"""Read-only commands. The input path is a warehouse or a folder of NAME.parquet files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wakehouse.analytics.metrics import Between, Period
from wakehouse.analytics.serving import LiveCards
from wakehouse.monitoring.scorecard import build_scorecard, run_checks, summarize_checks
from wakehouse.plans.audits import warehouse_inspection_report
from wakehouse.plans.dashboards import metrics_explore
from wakehouse.sources.catalog import open_tables, register_all_views


def inspect(spark: SparkSession, path: str) -> DataFrame:
    """Show the schema, size and latest rows of the measurements table, plus row count and lag per ship."""
    return warehouse_inspection_report(spark, path).orderBy("source_id")


def check(spark: SparkSession, path: str, *, now: datetime) -> str:
    """Run the service-level checks, and exit with status 1 unless all pass."""
    results = run_checks(open_tables(spark, path), now)
    build_scorecard(spark, results).show(truncate=False)
    if not all(result.passed for result in results.values()):
        raise SystemExit(summarize_checks(results.values()))
    return summarize_checks(results.values())


def cards(
    spark: SparkSession, warehouse: str, rows: int = 50, *, now: datetime
) -> None:
    """Show the first rows of each dashboard card, reflecting all loads committed to the warehouse."""
    for name, card_df in LiveCards(spark, warehouse).read(now).items():
        print(name)
        card_df.show(rows, truncate=False)


def sql(spark: SparkSession, path: str, statements: str) -> DataFrame:
    """Run Spark SQL against a consistent snapshot of all tables.

    Pass the statements inline or as the path to a .sql file. A semicolon at the end of a line terminates a statement.
    """
    register_all_views(open_tables(spark, path))
    script = Path(statements).read_text() if statements.endswith(".sql") else statements
    *preceding, last = [
        part
        for part in re.split(r"(?m);\s*$", script)
        if re.sub(r"--.*", "", part).strip()
    ]
    for statement in preceding:
        spark.sql(statement).show(truncate=False)
    return spark.sql(last)


def metrics(
    spark: SparkSession,
    path: str,
    by: Sequence[str] = (),
    measures: Sequence[str] = (),
    where: Sequence[str] = (),
    days: int | None = None,
    grain: str | None = None,
    top_by: Sequence[str] = (),
    limit: int | None = None,
    *,
    now: datetime,
) -> DataFrame:
    """Evaluate measures of the fleet view (all by default), grouped by any of its dimensions.

    --where takes DIMENSION=VALUE, DIMENSION=VALUE1,VALUE2 or DIMENSION=LOW..HIGH. --days sets a lookback window
    ending at --now, and --top-by sorts by the given measures in descending order.
    """
    filters = {}
    for dimension, value in (condition.split("=", 1) for condition in where):
        filters[dimension] = (
            Between(*value.split("..", 1)) if ".." in value else value.split(",")
        )
    period = Period.last_days(now, days) if days else None
    order = [f"-{name}" for name in top_by]
    return metrics_explore(
        spark, path, by, measures, filters, period, grain, order, limit
    )
