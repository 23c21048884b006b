"""Shared helpers for preparing documents and storing an operator's intermediate results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakehouse.session import configure_session
from wakehouse.sources.scratch import ScratchSpace

SPANS_TYPE = "array<struct<start: int, end: int>>"

_STEP_SETTINGS = {
    # Delete each step's shuffle files as soon as its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process 1 MB at a time, so larger batches only waste JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class Workspace(ScratchSpace):
    """Context manager that provides scratch tables and temporary Spark config overrides for a multi-step job."""

    def __enter__(self) -> Workspace:
        self._settings_before = {
            name: self._spark.conf.get(name) for name in _STEP_SETTINGS
        }
        configure_session(self._spark)
        self._apply(_STEP_SETTINGS)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._apply(self._settings_before)
        super().__exit__(*exc_info)

    def _apply(self, settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            self._spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_key(rows: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest `order_col` value for each key.

    Only the keys are shuffled unless duplicates are found.
    """
    keyed_rows = rows.where(F.col(key_col).isNotNull())
    if not keyed_rows.groupBy(key_col).count().where("count > 1").count():
        return keyed_rows
    window = Window.partitionBy(f"row.{key_col}").orderBy(
        F.desc_nulls_last(f"row.{order_col}"), F.to_json("row")
    )
    ranked = keyed_rows.select(F.struct("*").alias("row")).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.where("place = 1").select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, preserving all columns."""
    return deduplicate_by_key(docs, "doc_id", "text")


def as_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def document_bytes(docs: DataFrame) -> DataFrame:
    """Deduplicate documents and select only `doc_id` and `text`, with the text cast to bytes."""
    return deduplicate_documents(docs).select(
        F.col("doc_id").cast("long"), as_bytes(F.col("text")).alias("text")
    )


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
