"""Sensor type definitions, record validation and conversion to typed columns."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.json_values import (
    as_number,
    is_present,
    members,
    with_json_value,
)
from wakehouse.functions.times import parse_iso_timestamp
from wakehouse.ingest.records import is_complete
from wakehouse.operators.evaluation import with_columns_no_pushdown

NO_FAULT = "none"


@dataclass(frozen=True)
class Sensor:
    """A sensor type that maps each column to its candidate payload fields. The first numeric value is used.

    Its expressions read the `fields` column, the struct that `members` extracts from a payload.
    """

    name: str
    columns: Mapping[str, Sequence[str]]

    @property
    def field_names(self) -> list[str]:
        """All payload fields that this sensor type reads."""
        return [name for names in self.columns.values() for name in names]

    def values(self) -> dict[str, Column]:
        """Return the typed column expressions. Missing or non-numeric fields yield null."""
        return {
            column: F.coalesce(*(as_number(f"fields.`{name}`") for name in names))
            for column, names in self.columns.items()
        }

    def has_bad_value(self) -> Column:
        """Return whether any typed column is null even though the payload has a value for it."""
        cast_failures = (
            F.isnull(column) & is_present(f"fields.`{name}`")
            for column, names in self.columns.items()
            for name in names
        )
        return reduce(operator.or_, cast_failures)


GPS = Sensor(
    "gps", {"latitude": ["lat"], "longitude": ["lon"], "speed_knots": ["speed_knots"]}
)
ENGINE = Sensor("engine", {"rpm": ["rpm"], "temp_c": ["temp_c"]})
WEATHER = Sensor("weather", {"wind_knots": ["wind_knots"], "air_c": ["air_c"]})
KNOWN_SENSORS = (GPS, ENGINE, WEATHER)

# Newer GPS units send a heading, and some use different names for the existing fields.
GPS_WITH_HEADING = Sensor(
    "gps",
    {
        "latitude": ["lat", "latitude"],
        "longitude": ["lon", "longitude"],
        "speed_knots": ["speed_knots", "speed"],
        "heading_deg": ["heading_deg"],
    },
)


def with_payload(raw_records: DataFrame) -> DataFrame:
    """Parse `values_json` into a `payload` variant column, matching records read from files.

    JSON null becomes SQL null. Invalid JSON becomes a JSON string, so it counts as present but is not an object.
    """
    parsed = with_json_value(raw_records, "values_json", "payload")
    payload = "IF(is_variant_null(payload), NULL, coalesce(payload, CAST(values_json AS VARIANT)))"
    return parsed.withColumn("payload", F.expr(payload))


def validate_as_gps(records: DataFrame) -> DataFrame:
    """Validate records of any type for the warehouse, which has only the GPS columns. See `validate_records`."""
    return _apply_validation(
        records, GPS.field_names, GPS.values(), GPS.has_bad_value()
    )


def validate_records(records: DataFrame, sensors: Sequence[Sensor]) -> DataFrame:
    """Filter to the given sensor types and validate each record against the fields of its type.

    Adds the typed columns, `event_ts`, `date` (as reported by the ship, without time zone conversion) and `fault`,
    which is 'missing_field', 'bad_values', 'bad_timestamp' or NO_FAULT.
    """
    bad_value_checks, exprs_by_column = [], {}
    for sensor in sensors:
        matches_sensor = F.col("measurement") == sensor.name
        bad_value_checks.append(matches_sensor & sensor.has_bad_value())
        for column, value in sensor.values().items():
            exprs_by_column.setdefault(column, []).append(F.when(matches_sensor, value))
    return _apply_validation(
        records.where(F.col("measurement").isin([sensor.name for sensor in sensors])),
        sorted({name for sensor in sensors for name in sensor.field_names}),
        {column: F.coalesce(*exprs) for column, exprs in exprs_by_column.items()},
        reduce(operator.or_, bad_value_checks),
    )


def is_loadable() -> Column:
    """Return whether a validated record can be loaded. Unparseable timestamps are allowed and load as null."""
    return F.expr(f"fault IN ('{NO_FAULT}', 'bad_timestamp')")


def _apply_validation(
    records: DataFrame,
    field_names: Sequence[str],
    typed_columns: Mapping[str, Column],
    has_bad_value: Column,
) -> DataFrame:
    parsed = records.withColumns(
        {
            "fields": members("payload", field_names),
            "event_ts": parse_iso_timestamp("timestamp_text"),
        }
    )
    date = F.expr(
        "CASE WHEN event_ts IS NOT NULL THEN TRY_CAST(left(timestamp_text, 10) AS DATE) END"
    )
    fault = (
        F.when(~is_complete(), "missing_field")
        .when(F.isnull("fields") | has_bad_value, "bad_values")
        .when(F.isnull("event_ts"), "bad_timestamp")
        .otherwise(NO_FAULT)
    )
    return with_columns_no_pushdown(
        parsed.withColumns({"date": date, **typed_columns}), {"fault": fault}
    ).drop("fields")
