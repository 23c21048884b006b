"""Backfill readings from the raw layer that were stored with null values because ships renamed payload fields."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.json_values import members
from wakehouse.functions.times import parse_iso_timestamp
from wakehouse.ingest.merge import event_weeks
from wakehouse.ingest.sensors import GPS, Sensor, with_payload
from wakehouse.operators.evaluation import (
    with_columns_no_pushdown,
    repartition_small_scan,
)
from wakehouse.operators.joins import prefilter_by_batch_keys
from wakehouse.sources.layouts import scan_copy_layout
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Transaction
from wakehouse.tables import MEASUREMENTS, RAW_RECORD_KEY

log = logging.getLogger(__name__)

FieldAliases = Mapping[str, Sequence[str]]

# Alternative payload field names that ships use for each column.
FIELD_ALIASES = {
    "latitude": ["latitude"],
    "longitude": ["longitude"],
    "speed_knots": ["speed"],
}

_READING_KEY = ["file_key", "source_id", "measurement", "event_ts"]
_ALL_VALUES_NULL = " AND ".join(f"{name} IS NULL" for name in GPS.columns)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of backfilled rows and of rows whose values are still all null."""

    filled_rows: int
    blank_rows: int


def backfill_values(
    tx: Transaction, raw_records: DataFrame, aliases: FieldAliases = FIELD_ALIASES
) -> BackfillReport:
    """Backfill readings whose three values are all null from their raw records. No rows are added or removed.

    If several records match, prefer the latest loaded, then the first in its file, then the greatest values. Only
    records from affected files are parsed, and only weeks with a reading to backfill are rewritten, atomically.
    """
    null_readings = (
        tx.base.read(MEASUREMENTS)
        .where(_ALL_VALUES_NULL)
        .groupBy(*_READING_KEY)
        .count()
    )
    with ScratchSpace(tx.base.spark) as scratch:
        null_readings, null_metrics = scratch.keep_and_measure(
            null_readings, total=F.zeroifnull(F.sum("count"))
        )
        files, file_metrics = scratch.keep_and_measure(
            null_readings.select("file_key").distinct()
        )
        candidates = prefilter_by_batch_keys(
            repartition_small_scan(raw_records, *RAW_RECORD_KEY),
            files,
            "file_key",
            file_metrics["rows"],
        )
        updates = _select_backfill_values(candidates, aliases).join(
            null_readings, _READING_KEY
        )
        updates, update_metrics = scratch.keep_and_measure(
            updates, total=F.zeroifnull(F.sum("count")), weeks=event_weeks()
        )
        if update_metrics["rows"]:
            table = tx.base.as_stored(MEASUREMENTS)
            folders = tx.base.folders_of(MEASUREMENTS, update_metrics["weeks"])
            affected = tx.base.read_folders(table, folders)
            filled = (
                affected.where(_ALL_VALUES_NULL)
                .drop(*GPS.columns)
                .join(updates.drop("count"), _READING_KEY, "left")
            )
            tx.rewrite(
                table,
                folders,
                affected.where(f"NOT ({_ALL_VALUES_NULL})").unionByName(filled),
                scan_copy_layout(affected),
            )
    report = BackfillReport(
        update_metrics["total"], null_metrics["total"] - update_metrics["total"]
    )
    log.info("%s", report)
    return report


def _select_backfill_values(raw_records: DataFrame, aliases: FieldAliases) -> DataFrame:
    sensor = Sensor(
        GPS.name,
        {
            name: [*defaults, *aliases.get(name, ())]
            for name, defaults in GPS.columns.items()
        },
    )
    fields = with_payload(raw_records).withColumn(
        "fields", members("payload", sensor.field_names)
    )
    parsed = with_columns_no_pushdown(
        fields, {**sensor.values(), "event_ts": parse_iso_timestamp("timestamp_text")}
    )
    best = F.max(
        F.struct("loaded_at", -F.col("record_no").cast("bigint"), *GPS.columns)
    ).alias("best")
    deduplicated = (
        parsed.where(f"event_ts IS NOT NULL AND NOT ({_ALL_VALUES_NULL})")
        .groupBy(*_READING_KEY)
        .agg(best)
    )
    return deduplicated.select(*_READING_KEY, *(f"best.{name}" for name in GPS.columns))
