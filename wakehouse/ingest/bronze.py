"""The bronze layer: stores every record without validation, so no payload is lost to a fixed schema."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.functions.json_values import object_as_map, json_type, member_text
from wakehouse.functions.times import floor_div
from wakehouse.ingest.sensors import GPS, with_payload
from wakehouse.operators.evaluation import repartition_small_scan
from wakehouse.operators.joins import anti_join_small
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Transaction
from wakehouse.tables import RAW_RECORD_KEY, RAW_RECORDS, Table

BRONZE = Table(RAW_RECORDS.name, {**RAW_RECORDS.columns, "value_fields": "int"})

_JSON_LINE_SCHEMA = "file_key string, chunk_no int, record_no bigint, record variant"


def to_bronze_rows(records: DataFrame) -> DataFrame:
    """Convert file records to the bronze schema, setting `loaded_at` to the current time."""
    rows = records.where(F.isnotnull("record_no")).withColumn(
        "loaded_at", F.current_timestamp()
    )
    return rows.select("*", *payload_columns()).select(*BRONZE.columns)


def add_new_files(tx: Transaction, records: DataFrame) -> int:
    """Append records from files that are not yet in the bronze table, and return the number of rows added."""
    with ScratchSpace(tx.base.spark) as scratch:
        new_rows = anti_join_small(
            to_bronze_rows(records), tx.base.read(BRONZE), ["file_key"], scratch
        )
        return tx.append(replace(BRONZE, write_key="file_key"), new_rows)


def payload_columns() -> list[Column]:
    """Return columns for the payload as JSON text and, if it is an object, its field count."""
    field_count = F.array_size(F.map_keys(object_as_map("payload")))
    return [
        F.to_json("payload").alias("values_json"),
        field_count.alias("value_fields"),
    ]


def write_json_lines(records: DataFrame, path: str, chunk_size: int = 1000) -> None:
    """Write records to a new folder as JSON Lines, each with its file key, chunk number and record number.

    Lines within a chunk are contiguous and ordered, while a file's chunks are distributed across tasks.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    chunk_no = floor_div(F.col("record_no"), chunk_size).cast("int")
    lines = records.where(F.col("record_no").isNotNull()).select(
        "file_key", chunk_no.alias("chunk_no"), "record_no", "record"
    )
    lines.repartition("file_key", "chunk_no").sortWithinPartitions(
        "file_key", "record_no"
    ).write.json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_json_lines`."""
    return spark.read.schema(_JSON_LINE_SCHEMA).option("mode", "FAILFAST").json(path)


def summarize_chunks(lines: DataFrame) -> DataFrame:
    """Return each chunk's record count and the unparsed timestamps of its first and last records."""
    timestamp = member_text("record", "timestamp")
    return (
        lines.select("file_key", "chunk_no", "record_no", timestamp.alias("timestamp"))
        .groupBy("file_key", "chunk_no")
        .agg(
            F.count("*").alias("records"),
            F.min_by("timestamp", "record_no").alias("first_timestamp"),
            F.max_by("timestamp", "record_no").alias("last_timestamp"),
        )
    )


def profile_payload_fields(
    raw_records: DataFrame, known_fields: Collection[str] = tuple(GPS.field_names)
) -> DataFrame:
    """Return record counts, ship counts and load time ranges by sensor type, payload field and JSON type.

    A new row in the result is the first sign of upstream schema drift. `in_warehouse` flags the `known_fields`.
    """
    fields = with_payload(repartition_small_scan(raw_records, *RAW_RECORD_KEY)).select(
        "measurement",
        "source_id",
        "loaded_at",
        F.explode_outer(object_as_map("payload")),
    )
    return (
        fields.where(F.isnotnull("key"))
        .groupBy(
            "measurement",
            F.col("key").alias("field_name"),
            json_type("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source_id").alias("ships"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .withColumn("in_warehouse", F.col("field_name").isin(*known_fields))
    )
