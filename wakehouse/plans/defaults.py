"""Shared defaults and output helpers for plans."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wakehouse.sources.catalog import Tables, copy_tables
from wakehouse.sources.message_queue import MessageQueue
from wakehouse.sources.scratch import new_work_folder
from wakehouse.sources.warehouse import Warehouse
from wakehouse.tables import Table

# Default value of `now` for plans. It is fixed so that reports over an export are reproducible;
# the CLI passes the current time instead.
AS_OF = datetime(2026, 3, 16, 14, 30, tzinfo=UTC)


def output_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Return the warehouse at `output`, or a new one in the shared scratch directory."""
    return Warehouse(spark, output or new_work_folder(spark, "warehouse"))


def output_queue(spark: SparkSession, output: str | None) -> MessageQueue:
    """Return the queue at `output`, or a new one in the shared scratch directory."""
    return MessageQueue(spark, output or new_work_folder(spark, "queue"))


def create_working_copy(
    source: Tables, output: str | None, *tables: Table
) -> Warehouse:
    """Return the output warehouse after copying any missing `tables` into it from `source`."""
    warehouse = output_warehouse(source.spark, output)
    warehouse.transact(lambda tx: copy_tables(tx, source, tables))
    return warehouse
