"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest

from tests.builders import ago, records
from tests.comparison import assert_same, rows_of, run_sql
from wakehouse.cli import build_parser, main
from wakehouse.plans.cards import TOP_SHIPS_SQL
from wakehouse.streaming.live_tables import LATEST_POSITIONS
from wakehouse.tables import MEASUREMENTS, REGISTRY

NOW_ARGS = ("--now", ago().isoformat())


@pytest.fixture
def wakehouse(spark, capsys):
    """Yield a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run(*arguments: object) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    yield run
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_options_are_derived_from_function_signature():
    parse = build_parser().parse_args
    options = parse(
        [
            "run",
            "clustered_range_scan",
            "tables",
            "--start",
            "2026-01-02",
            "--source-id",
            "ship-1",
        ]
    )
    assert (options.path, options.start, options.source_id) == (
        "tables",
        datetime(2026, 1, 2, tzinfo=UTC),
        "ship-1",
    )
    assert abs(parse(["check", "tables"]).now - datetime.now(UTC)).total_seconds() < 60
    assert (
        parse(
            ["consume", "queue", "landing", "tables", "--retry-limit", "5"]
        ).retry_limit
        == 5
    )


def test_save_option_writes_full_result(spark, wakehouse, fleet_export, tmp_path):
    wakehouse("--save", tmp_path / "plan", "run", "top_ships", fleet_export, *NOW_ARGS)
    assert_same(
        spark.read.parquet(str(tmp_path / "plan")), run_sql(fleet_export, TOP_SHIPS_SQL)
    )

    query_args = (
        "--by",
        "source_id",
        "--measures",
        "total_rows",
        "--top-by",
        "total_rows",
        "--limit",
        20,
    )
    filter_args = ("--where", "date=2026-02-14..9999-01-01")
    wakehouse(
        "--save", tmp_path / "asked", "metrics", fleet_export, *query_args, *filter_args
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "asked"))) == rows_of(
        run_sql(fleet_export, TOP_SHIPS_SQL)
    )
