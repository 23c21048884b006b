"""The silver layer: one typed table per sensor type, built from the raw layer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.json_values import members
from wakehouse.ingest.quarantine import QUARANTINED_RECORDS
from wakehouse.ingest.sensors import (
    KNOWN_SENSORS,
    NO_FAULT,
    Sensor,
    validate_records,
    with_payload,
)
from wakehouse.operators.evaluation import (
    with_columns_no_pushdown,
    repartition_small_scan,
)
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import run_concurrently
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Transaction
from wakehouse.tables import RAW_RECORD_KEY, Table


def typed_table(sensor: Sensor) -> Table:
    """Return the table definition for a sensor type's validated readings."""
    id_columns = {
        "file_key": "string",
        "record_no": "int",
        "source_id": "string",
        "measurement": "string",
    }
    value_columns = dict.fromkeys(sensor.columns, "double")
    return Table(
        f"{sensor.name}_readings",
        {**id_columns, "event_ts": "timestamp", **value_columns},
    )


def rebuild_typed_tables(
    tx: Transaction, raw_records: DataFrame, sensors: Sequence[Sensor] = KNOWN_SENSORS
) -> dict[str, int]:
    """Rebuild the typed tables and their quarantine from the raw layer, and return each table's row count.

    Only the latest load of each file is used, and identical rows are deduplicated.
    Records of other types stay in the raw layer until their type is defined.
    """
    with ScratchSpace(tx.base.spark) as scratch:
        known = raw_records.where(
            F.col("measurement").isin([sensor.name for sensor in sensors])
        )
        latest = known.join(
            scratch.keep(_find_superseded_loads(raw_records)),
            ["file_key", "loaded_at"],
            "left_anti",
        )
        validated = validate_records(with_payload(latest.distinct()), sensors)
        validated = scratch.keep(
            validated.drop("payload").withColumnRenamed("fault", "reason")
        )

        valid = validated.where(F.col("reason") == NO_FAULT)
        outputs = {
            typed_table(sensor): valid.where(F.col("measurement") == sensor.name)
            for sensor in sensors
        }
        outputs[QUARANTINED_RECORDS] = validated.where(F.col("reason") != NO_FAULT)
        counts = run_concurrently(
            tx.base.spark, [partial(tx.replace, *output) for output in outputs.items()]
        )
    return {table.name: count for table, count in zip(outputs, counts)}


def read_typed_tables(
    snapshot: Snapshot, sensors: Sequence[Sensor] = KNOWN_SENSORS
) -> DataFrame:
    """Union the typed tables by name, filling missing columns with null."""
    return union_by_name(*(snapshot.read(typed_table(sensor)) for sensor in sensors))


def payload_table(sensor: Sensor) -> Table:
    """Return the table definition for a sensor type's payload fields. All schema versions share one table."""
    id_columns = {"file_key": "string", "record_no": "int", "loaded_at": "timestamp"}
    return Table(
        f"{sensor.name}_payloads",
        {**id_columns, **dict.fromkeys(sensor.columns, "double")},
    )


def append_payloads(
    tx: Transaction, raw_records: DataFrame, sensor: Sensor, start_over: bool = False
) -> int:
    """Append a sensor type's payload objects using its current schema, without rejecting any.

    New columns are added to the table schema. Existing data files are not rewritten and return null for them.
    With `start_over`, overwrite the table instead of appending.
    """
    sensor_records = repartition_small_scan(
        raw_records.where(F.col("measurement") == sensor.name), *RAW_RECORD_KEY
    )
    parsed = with_columns_no_pushdown(
        with_payload(sensor_records), {"fields": members("payload", sensor.field_names)}
    )
    objects = parsed.where(F.col("fields").isNotNull())
    return (tx.replace if start_over else tx.append)(
        payload_table(sensor), objects.withColumns(sensor.values())
    )


def _find_superseded_loads(raw_records: DataFrame) -> DataFrame:
    """Return `file_key` and `loaded_at` for all but the latest load of each file. The result is usually small."""
    loads = raw_records.select("file_key", "loaded_at").distinct()
    latest = loads.groupBy("file_key").agg(F.max("loaded_at").alias("loaded_at"))
    return loads.join(latest, ["file_key", "loaded_at"], "left_anti")
