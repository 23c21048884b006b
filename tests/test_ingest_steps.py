"""Tests for the output and idempotency of individual ingest steps. The malformed inputs are synthetic."""

from __future__ import annotations

import json

from tests.builders import make_attempt, file_key, landed, record, records, write_export
from tests.comparison import as_dict, rows_of
from wakehouse import tables
from wakehouse.ingest import messages
from wakehouse.plans import deliveries, loading
from wakehouse.plans.landing import reannounce_landing_files
from wakehouse.tables import MEASUREMENTS, QUARANTINE, RAW_RECORDS, REGISTRY

A, B, C, D = (file_key(number) for number in range(4))


def test_json_lines_split_preserves_records_and_positions(spark, tmp_path):
    contents = {
        A: [*records(5), None, 7, {"note": 'line\nbreak "é"', "values": {"lat": None}}],
        B: records(1),
    }
    files = [
        landed(key, json.dumps(content, indent=1)) for key, content in contents.items()
    ]
    export = write_export(tmp_path / "export", {tables.LANDING_FILES: files})
    chunks = loading.split_files_to_json_lines(
        spark, export, chunk_size=3, output=str(tmp_path / "lines")
    )

    assert rows_of(chunks.select("file_key", "chunk_no", "records")) == [
        (A, 0, 3),
        (A, 1, 3),
        (A, 2, 2),
        (B, 0, 1),
    ]
    lines = [
        json.loads(line)
        for path in tmp_path.glob("lines/*.json")
        for line in path.read_text().splitlines()
    ]
    lines.sort(key=lambda line: line["record_no"])
    assert {
        key: [line["record"] for line in lines if line["file_key"] == key]
        for key in contents
    } == contents


def test_queued_messages_include_source_file_bucket(spark, tmp_path):
    key = "ship-1/ship-1_engine_x.json"
    dead_letter = make_attempt(
        1, file_key=key, retry_count=3, error_text="NoSuchKey: made up"
    )
    table_rows = {
        tables.LANDING_FILES: [landed(key, "[]", "relay")],
        tables.FILE_ATTEMPTS: [dead_letter],
        REGISTRY: [],
    }
    export = write_export(tmp_path / "export", table_rows)
    queue = str(tmp_path / "queue")
    reannounce_landing_files(spark, export, "relay", ["gps", "engine"], queue)
    deliveries.redrive_dead_letters(spark, export, output=queue)

    decoded = messages.decode(spark.read.parquet(f"{queue}/*")).where(
        "published_at IS NOT NULL"
    )
    fields = as_dict(
        decoded,
        "message_id",
        "file_key",
        "source_id",
        "measurement",
        "bucket_name",
        "size",
    )
    assert list(fields.values()) == [(key, "ship-1", "engine", "relay", 2)] * 2
