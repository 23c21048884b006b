"""Builders for test rows and files. All ships, positions and errors are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakehouse.plans.defaults import AS_OF
from wakehouse.sources.landing import LandingArea
from wakehouse.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
}


def ago(**duration: float) -> datetime:
    """Return the plans' default as-of timestamp minus the given duration."""
    return AS_OF - timedelta(**duration)


def file_key(
    file_number: int, source_id: str = "ship-1", uploaded_at: datetime = AS_OF
) -> str:
    return f"{source_id}/{source_id}_gps_{uploaded_at:%Y%m%dT%H%M%SZ}_{file_number:08x}.json"


def record(second: int = 0, **fields: object) -> dict:
    """Build a landing file record with valid defaults, which `fields` can override."""
    timestamp = f"{ago(hours=1) + timedelta(seconds=second):%Y-%m-%dT%H:%M:%SZ}"
    values = {"lat": 51.5, "lon": -0.125, "speed_knots": second % 25}
    return {
        "source_id": "ship-1",
        "measurement": "gps",
        "timestamp": timestamp,
        "values": values,
        **fields,
    }


def records(count: int, **fields: object) -> list[dict]:
    return [record(second, **fields) for second in range(count)]


def reading(second: int = 0, **columns: object) -> dict:
    """Build the measurements table row that corresponds to `record(second)`."""
    event_ts = columns.get("event_ts", ago(hours=1) + timedelta(seconds=second))
    return {
        "file_key": file_key(1),
        "measurement": "gps",
        "source_id": "ship-1",
        "event_ts": event_ts,
        "date": event_ts and event_ts.date(),
        "latitude": 51.5,
        "longitude": -0.125,
        "speed_knots": float(second % 25),
        "recorded_at": ago(minutes=55),
        **columns,
    }


def landed(key: str, text: str = "[]", bucket: str = "telemetry") -> dict:
    return {
        "file_key": key,
        "bucket_name": bucket,
        "size_bytes": len(text),
        "modified_at": ago(),
        "file_text": text,
    }


def make_message(message_id: int, body: object, **columns: object) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "message_id": message_id,
        "enqueued_at": ago(hours=1),
        "message_json": text,
        "retry_count": None,
        **columns,
    }


def make_attempt(attempt_id: int, **columns: object) -> dict:
    defaults = {
        "message_id": 1,
        "worker_id": "w1",
        "file_key": file_key(1),
        "retry_count": 0,
        "error_text": None,
    }
    return {
        "attempt_id": attempt_id,
        "started_at": ago(minutes=59),
        "finished_at": ago(minutes=58),
        **defaults,
        **columns,
    }


def make_raw_record(record_no: int, values: object, **columns: object) -> dict:
    fields = {
        "source_id": "ship-1",
        "measurement": "gps",
        "timestamp_text": record(record_no)["timestamp"],
    }
    load_metadata = {
        "file_key": file_key(1),
        "record_no": record_no,
        "loaded_at": ago(minutes=55),
    }
    return {**load_metadata, **fields, "values_json": json.dumps(values), **columns}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_export(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def write_landing_file(
    landing: LandingArea, key: str, content: object, bucket: str = "telemetry"
) -> Path:
    """Write a file to a landing area. Content other than str or bytes is serialized as JSON."""
    path = Path(landing.store.location[1]) / landing.store.name_of(
        {"bucket_name": bucket, "file_key": key}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    text = content if isinstance(content, str | bytes) else json.dumps(content)
    path.write_bytes(text if isinstance(text, bytes) else text.encode())
    return path


class FileStreamSource:
    """A directory-backed streaming source that reads one Parquet file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, table: Table):
        self.spark = spark
        self.folder = folder
        self.table = table
        folder.mkdir()

    def deliver(self, rows: Iterable[Mapping]) -> None:
        file_number = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{file_number:04d}.parquet",
        )

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.table.ddl)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )


class SimulatedCrash(Exception):
    """A failure deliberately injected by a test."""


def simulate_crash(*_args: object, **_kwargs: object) -> None:
    raise SimulatedCrash
