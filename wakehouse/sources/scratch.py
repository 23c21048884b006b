"""Intermediate results materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakehouse.sources.folders import NO_SUCCESS_MARKER, Folder


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder (`spark.checkpoint.dir`), which may be unset only in local mode."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="wakehouse-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return Folder(spark, path)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Reserve a new subfolder of the shared folder and return its path."""
    shared_folder = get_shared_folder(spark)
    return shared_folder.path(shared_folder.reserve(f"{prefix}-"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows and truncate their lineage, for results needed after the job returns."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchSpace:
    """A context manager for temporary tables that are deleted on exit.

    Materialized tables also have size statistics, so Spark broadcasts them in joins if and only if they are small.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = get_shared_folder(spark)
        self._names: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for name in self._names:
            self._shared.discard(name)

    def new_folder(self) -> str:
        """Return the path of a temporary folder that does not exist yet and is deleted on exit."""
        name = self._shared.reserve("scratch-")
        self._names.append(name)
        return self._shared.path(name)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as Parquet and return a DataFrame that reads them back."""
        path = self.new_folder()
        rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_in_pages(self, rows: DataFrame, page_size: int) -> Iterator[DataFrame]:
        """Materialize the rows and return one or more pages of at most `page_size` rows each."""
        path = self.new_folder()
        reader = self._spark.read.schema(rows.schema)
        rows.hint("rebalance").write.options(
            maxRecordsPerFile=page_size, **NO_SUCCESS_MARKER
        ).parquet(path)
        names = sorted(
            file.rpartition("/")[2] for file in reader.parquet(path).inputFiles()
        )
        return (reader.parquet(f"{path}/{name}") for name in names)

    def keep_and_measure(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `keep`, but also compute the given aggregates and a row count (as "rows") in the same pass."""
        observation, aggregates = Observation(), {"rows": F.count("*"), **aggregates}
        materialized = self.keep(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return materialized, observation.get
