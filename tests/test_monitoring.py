"""Tests for monitoring reports on inputs small enough to verify by hand. Errors and unusual payloads are synthetic."""

from __future__ import annotations

from tests.builders import (
    ago,
    make_attempt,
    file_key,
    make_dataframe,
    landed,
    make_message,
    make_raw_record,
    reading,
)
from tests.comparison import rows_of
from wakehouse.ingest.bronze import profile_payload_fields
from wakehouse.maintenance.redrive import build_redrive_messages
from wakehouse.monitoring.alerts import active_alerts
from wakehouse.monitoring.audits import partial_loads
from wakehouse.monitoring.landing import upload_metrics
from wakehouse.monitoring.quality import name_variants
from wakehouse.monitoring.work_queue import wait_by_size, estimate_required_workers
from wakehouse.tables import (
    FILE_ATTEMPTS,
    FILE_MESSAGES,
    LANDING_FILES,
    MEASUREMENTS,
    RAW_RECORDS,
    REGISTRY,
)

A, B, C, D = (file_key(index) for index in range(1, 5))


def collect_alerts(spark, readings, files, messages, attempts):
    tables = {
        MEASUREMENTS: readings,
        LANDING_FILES: files,
        FILE_MESSAGES: messages,
        FILE_ATTEMPTS: attempts,
    }
    return rows_of(
        active_alerts(
            *(make_dataframe(spark, *table) for table in tables.items()), ago()
        )
    )


def test_healthy_ingestion_raises_no_alerts(spark):
    messages = [make_message(1, {}), make_message(2, {}, enqueued_at=ago(minutes=15))]
    assert (
        collect_alerts(
            spark,
            [reading(recorded_at=ago(minutes=15))],
            [landed(B)],
            messages,
            [make_attempt(1)],
        )
        == []
    )


def test_each_failure_mode_raises_its_alert(spark):
    crashes = [
        make_attempt(index, started_at=ago(minutes=50 - index), finished_at=None)
        for index in range(3)
    ]
    dead_letter = make_attempt(
        9, message_id=9, retry_count=3, error_text="Timeout: made up"
    )
    stale = [reading(recorded_at=ago(days=2))]
    assert collect_alerts(
        spark,
        stale,
        [landed(B)],
        [make_message(1, {})],
        [*crashes, dead_letter, dead_letter],
    ) == [
        ("crash_loop", "w1", 3, ago(minutes=50)),
        ("dead_letters", "Timeout", 1, ago(minutes=58)),
        ("nothing_loaded", "measurements", 2 * 86400, ago(days=2)),
        ("queue_backlog", "files", 1, ago(hours=1)),
        ("ship_not_loaded", "ship-1", 1, ago(days=2)),
    ]


def test_worker_estimate_carries_backlog_into_next_hour(spark):
    messages = [
        make_message(index, {}, enqueued_at=ago(minutes=90)) for index in range(6)
    ]
    messages.append(make_message(6, {}, enqueued_at=ago(minutes=20)))
    half_hour_attempt = make_attempt(
        1, started_at=ago(minutes=80), finished_at=ago(minutes=50)
    )
    estimates = estimate_required_workers(
        make_dataframe(spark, FILE_MESSAGES, messages),
        make_dataframe(spark, FILE_ATTEMPTS, [half_hour_attempt]),
        0.75,
    )
    assert rows_of(estimates) == [
        (ago(minutes=90), 0, 6, 1, 4),
        (ago(minutes=30), 5, 1, 0, 4),
    ]


def test_queue_wait_uses_only_first_delivery(spark):
    messages = [
        make_message(index, {"size": size})
        for index, size in enumerate([999, 1000, 9999, 5000])
    ]
    attempts = [
        make_attempt(n, message_id=n % 3, started_at=ago(minutes=59 - n))
        for n in range(5)
    ]
    wait_times = wait_by_size(
        make_dataframe(spark, FILE_MESSAGES, messages),
        make_dataframe(spark, FILE_ATTEMPTS, attempts),
    )
    assert rows_of(wait_times) == [
        (100, 1, 60.0, 60, 60.0),
        (1000, 2, 150.0, 180, 179.4),
    ]


def test_upload_metrics_report_missing_and_duplicate_messages(spark):
    body = {"file_key": A, "size": 100}
    messages = [
        make_message(1, body),
        make_message(1, body),
        make_message(2, body),
        make_message(3, body, retry_count=1),
    ]
    listing = make_dataframe(
        spark, LANDING_FILES, [landed(B, "[]"), landed("no-ship.json")]
    )
    assert rows_of(
        upload_metrics(listing, make_dataframe(spark, FILE_MESSAGES, messages))
    ) == [("ship-1", 2, 102, 1, 1)]


def test_only_retryable_dead_letters_are_redriven(spark):
    errors = {
        A: "Timeout: made up",
        B: "SchemaError: made up",
        C: "Timeout: made up",
        D: "Timeout: made up",
    }
    attempts = [
        make_attempt(n, file_key=key, retry_count=3, error_text=errors[key])
        for n, key in enumerate(errors)
    ]
    listing = make_dataframe(spark, LANDING_FILES, map(landed, (A, B, C)))
    registry = make_dataframe(spark, REGISTRY, [{"file_key": C}])
    redriven = build_redrive_messages(
        make_dataframe(spark, FILE_ATTEMPTS, attempts), listing, registry, ago()
    )
    assert rows_of(redriven.select("file_key", "error_type")) == [(A, "Timeout")]


def test_duplicate_rows_do_not_mask_partial_load(spark):
    raw_records = [
        make_raw_record(index, {}, file_key=key)
        for key in (A, B, C)
        for index in range(4)
    ]
    rows = [reading(0), reading(1)] * 2 + [
        reading(second, file_key=B) for second in range(4)
    ]
    tables = {RAW_RECORDS: raw_records, MEASUREMENTS: rows, REGISTRY: [{"file_key": A}]}
    assert rows_of(
        partial_loads(*(make_dataframe(spark, *table) for table in tables.items()))
    ) == [(A, 4, 2, True)]


def test_name_variants_map_to_most_frequent_spelling(spark):
    rows = [
        reading(source_id=name)
        for name in ("ship-1", "ship-1", "SHÍP-1 ", "ship1", "ship-11")
    ]
    assert rows_of(name_variants(make_dataframe(spark, MEASUREMENTS, rows))) == [
        ("source_id", "SHÍP-1 ", 1, "ship-1", 2)
    ]


def test_payload_profile_uses_last_value_of_duplicate_json_key(spark):
    rows = [make_raw_record(0, None, values_json='{"lat": "x", "Lat": null, "lat": 1}')]
    profile = profile_payload_fields(make_dataframe(spark, RAW_RECORDS, rows)).select(
        "field_name", "json_type", "records", "in_warehouse"
    )
    assert rows_of(profile) == [("Lat", "null", 1, False), ("lat", "number", 1, True)]
