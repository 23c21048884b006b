"""Tests for the requirements scorecard and audit reports, including their log output."""

from __future__ import annotations

import logging
from dataclasses import replace
from pathlib import Path

from tests.builders import ago, file_key, reading, write_export
from tests.comparison import as_dict, rows_of, run_sql
from wakehouse.plans import audits
from wakehouse.tables import LEGACY_MEASUREMENTS, MEASUREMENTS, REGISTRY


def collect_scorecard(spark, path) -> dict:
    return as_dict(
        audits.requirements_scorecard(spark, path), "check_id", "observed", "passed"
    )


def test_scorecard_matches_reference_sql(spark, export):
    sql = f"""
        SELECT (SELECT p99_sec FROM ({audits.RECENT_LATENCY_SQL})),
               (SELECT coalesce(max(ships), 0) FROM ({audits.BUSIEST_LOAD_MINUTES_SQL})), count(*),
               count(DISTINCT [file_key]) - (SELECT count(DISTINCT file_key) FROM processed_files)
        FROM measurements"""
    ((p99, ship_count, row_count, file_count_diff),) = rows_of(run_sql(export, sql))
    assert collect_scorecard(spark, export) == {
        "R1": (p99, p99 < 900),
        "R2": (ship_count, ship_count >= 2),
        "R3": (row_count, row_count > 0),
        "R4": (file_count_diff, file_count_diff == 0),
        "R5": (None, Path(export, "measurements.parquet").stat().st_size >= 1024),
        "R7": (0, True),
    }


def test_healthy_warehouse_passes_all_checks(spark, tmp_path, caplog):
    rows = [
        reading(
            file_key=file_key(index),
            source_id=f"ship-{index}",
            event_ts=ago(seconds=lag),
            recorded_at=ago(),
        )
        for index, lag in enumerate([5, 10])
    ]
    with caplog.at_level(logging.INFO, "wakehouse"):
        result = collect_scorecard(
            spark, write_export(tmp_path, {MEASUREMENTS: rows, REGISTRY: rows})
        )
    assert result["R1"] == (10.0, True)
    assert "6 of 6 checks passed" in caplog.text


def test_check_error_does_not_affect_other_checks(spark, tmp_path):
    legacy_table = replace(MEASUREMENTS, columns=LEGACY_MEASUREMENTS.columns)
    result = collect_scorecard(
        spark,
        write_export(
            tmp_path, {legacy_table: [reading(), reading(source_id="ship-2")]}
        ),
    )
    assert result["R3"] == result["R4"] == (None, False)
    assert (result["R2"], result["R7"]) == ((2, True), (1, False))


def test_file_stats_match_files_on_disk(spark, export):
    for name, file_count, size_bytes, avg_kb, passed, row_count in rows_of(
        audits.table_file_stats(spark, export)
    ):
        assert (file_count, size_bytes) == (
            1,
            Path(export, f"{name}.parquet").stat().st_size,
        )
        assert abs(avg_kb - size_bytes / 1024) <= 0.05 and passed == (avg_kb >= 1)
        assert [(row_count,)] == rows_of(
            run_sql(export, f"SELECT count(*) FROM {name}")
        )


def test_inspection_logs_schema_row_count_and_latest_rows(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "wakehouse"):
        audits.warehouse_inspection_report(
            spark, write_export(tmp_path, {MEASUREMENTS: map(reading, range(12))})
        )
    (report,) = caplog.messages
    assert "event_ts:timestamp" in report and "Rows: 12" in report
    assert report.count('"source_id":"ship-1"') == 10


def test_lost_file_fails_audit(spark, fleet_export, caplog):
    lost_count = (
        audits.no_loss_audit(spark, fleet_export).where("state = 'lost'").count()
    )
    assert f"'lost': {lost_count}" in caplog.text and "passed=False" in caplog.text
