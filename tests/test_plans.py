"""Compare every plan that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

from __future__ import annotations

import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow.compute as pc
import pytest

from tests.comparison import assert_same, rows_of, run_sql, sorted_column_values
from tests.plain_json import parse_json_records
from wakehouse.cli.arguments import get_public_functions
from wakehouse.plans import landing, loading, plan_modules

SQL_BY_PLAN = {
    plan: sql
    for module in plan_modules()
    for plan in get_public_functions(module)
    if (sql := getattr(module, f"{plan.__name__.upper()}_SQL", None))
}

# A mean at a rounding midpoint can round up or down, depending on summation order.
ROUNDING_TOLERANCES = {
    "position_card": {"latitude": 1e-4, "longitude": 1e-4, "avg_speed_knots": 0.1}
}


@pytest.fixture(scope="module")
def result_of(spark, export):
    """Yield a function that returns a plan's result on the export.

    Plans run in a thread pool ahead of their tests to use all cores.
    """

    def run_plan(plan):
        return plan(spark, export).toArrow()

    pool = ThreadPoolExecutor(5)
    futures = {plan: pool.submit(run_plan, plan) for plan in SQL_BY_PLAN}
    yield lambda plan: (
        run_plan(plan) if futures[plan].cancel() else futures[plan].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(result_of, export, plan):
    assert_same(
        result_of(plan),
        run_sql(export, SQL_BY_PLAN[plan]),
        ROUNDING_TOLERANCES.get(plan.__name__),
    )


# Exclude reannounce_landing_files, which re-sends messages on every run by design,
# and split_files_to_json_lines, which requires a new output directory.
WRITING_PLANS = [
    plan
    for plan in get_public_functions(*plan_modules())
    if "output" in inspect.signature(plan).parameters
    and plan
    not in (landing.reannounce_landing_files, loading.split_files_to_json_lines)
]


def test_quarantine_replay_recovers_loadable_records(spark, export):
    started_at = datetime.now(UTC)
    recovered = loading.replay_quarantine(spark, export)
    assert_same(
        recovered.drop("recorded_at"), run_sql(export, loading.RECOVERED_ROWS_SQL)
    )
    assert all(
        recorded_at >= started_at
        for recorded_at in sorted_column_values(recovered, "recorded_at")
    )


def test_reannounced_message_json_matches_row_fields(spark, export):
    messages = landing.reannounce_landing_files(spark, export)
    assert_same(
        messages.drop("message_json"), run_sql(export, landing.ANNOUNCED_FIELDS_SQL)
    )
    for row in messages.collect():
        body = json.loads(row.message_json)
        assert datetime.fromisoformat(body.pop("timestamp")) <= datetime.now(UTC)
        assert body == {
            name: row[name] for name in ("file_key", "source_id", "measurement", "size")
        }


def test_bronze_records_match_python_json_parser(spark, export):
    def to_text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    expected = {}
    for key, text in rows_of(
        run_sql(export, "SELECT file_key, file_text FROM landing_files")
    ):
        for record_no, element in enumerate(parse_json_records(text) or []):
            fields = element if isinstance(element, dict) else {}
            values = fields.get("values")
            text_fields = (
                to_text(fields.get(name))
                for name in ("source_id", "measurement", "timestamp")
            )
            expected[key, record_no] = (
                *text_fields,
                values,
                len(values) if isinstance(values, dict) else None,
            )

    rows = rows_of(loading.load_bronze_records(spark, export))
    assert len(rows) == len(expected)
    for key, record_no, *text_fields, values_json, value_fields in rows:
        assert (
            *text_fields,
            values_json and json.loads(values_json),
            value_fields,
        ) == expected[key, record_no]
