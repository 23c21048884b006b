"""Standalone ingestion steps from file text to typed rows: bronze load, validation, merge, silver load and replay."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.ingest import bronze, merge, quarantine, silver
from wakehouse.ingest.records import parse_text_records
from wakehouse.ingest.sensors import GPS, GPS_WITH_HEADING
from wakehouse.plans.defaults import output_warehouse, create_working_copy
from wakehouse.plans.sql_parts import (
    WAREHOUSE_COLUMNS,
    file_records,
    parse_iso_timestamp,
    json_number,
    loadable_rows,
    is_numeric_object,
)
from wakehouse.sources.catalog import open_tables, read_table
from wakehouse.sources.scratch import new_work_folder
from wakehouse.tables import (
    LANDING_FILES,
    MEASUREMENTS,
    QUARANTINE,
    RAW_RECORDS,
    REGISTRY,
)

HEADING_ROLLOUT = datetime(2026, 2, 15, tzinfo=UTC)

_PAYLOADS = "(SELECT *, TRY_CAST(values_json AS JSON) AS payload FROM raw_records)"


def load_bronze_records(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load new landing files into the bronze table without validating their records."""
    files = read_table(spark, path, LANDING_FILES)
    warehouse = output_warehouse(spark, output)
    warehouse.transact(partial(bronze.add_new_files, records=parse_text_records(files)))
    return warehouse.read(bronze.BRONZE).drop("loaded_at")


def split_files_to_json_lines(
    spark: SparkSession, path: str, chunk_size: int = 1000, output: str | None = None
) -> DataFrame:
    """Split all landing files into JSON Lines chunks in the new directory `output` and summarize each chunk."""
    output_dir = output or new_work_folder(spark, "json-lines")
    bronze.write_json_lines(
        parse_text_records(read_table(spark, path, LANDING_FILES)),
        output_dir,
        chunk_size,
    )
    return bronze.summarize_chunks(bronze.read_json_lines(spark, output_dir))


SPLIT_FILES_TO_JSON_LINES_SQL = f"""
SELECT file_key, record_no // 1000 AS chunk_no, count(*) AS records,
       first(timestamp_text ORDER BY record_no) AS first_timestamp,
       last(timestamp_text ORDER BY record_no) AS last_timestamp
FROM {file_records("landing_files")} GROUP BY ALL
"""


def classify_landing_files(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Return a validation result for each landing file and quarantine invalid files with their raw text."""
    return quarantine.validate_and_quarantine_files(
        output_warehouse(spark, output), read_table(spark, path, LANDING_FILES)
    )


CLASSIFY_LANDING_FILES_SQL = rf"""
WITH counted AS (
    SELECT file_key, count(*) AS records,
           count(source_id || measurement || timestamp_text || values_json) AS complete_records,
           bool_or(json_exists(record, '$.source_id')) AND bool_or(json_exists(record, '$.measurement'))
           AND bool_or(json_exists(record, '$.timestamp')) AND bool_or(json_exists(record, '$.values')) AS named
    FROM {file_records("landing_files")} GROUP BY file_key)
SELECT file_key,
       CASE WHEN regexp_full_match(file_text, '\s*(\[\s*\]\s*)?') THEN 'empty_file'
            WHEN records IS NULL THEN 'malformed_file'
            WHEN named IS NOT TRUE THEN 'schema_mismatch'
            WHEN complete_records = 0 THEN 'no_valid_records' ELSE 'ok' END AS verdict,
       coalesce(records, 0) AS records, coalesce(complete_records, 0) AS complete_records
FROM landing_files LEFT JOIN counted USING (file_key)
"""


def quarantine_bad_records(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid raw records separately and list the invalid ones with their rejection reasons."""
    warehouse = output_warehouse(spark, output)
    warehouse.transact(
        partial(
            quarantine.screen_records, raw_records=read_table(spark, path, RAW_RECORDS)
        )
    )
    return quarantine.summarize_bad_records(
        warehouse.read(quarantine.QUARANTINED_RECORDS)
    )


QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT file_key, record_no,
       CASE WHEN source_id IS NULL OR measurement IS NULL OR timestamp_text IS NULL OR values_json IS NULL
                 OR json_type(payload) = 'NULL' THEN 'missing_field'
            WHEN NOT {is_numeric_object("payload", "lat", "lon", "speed_knots")} THEN 'bad_values'
            WHEN {parse_iso_timestamp("timestamp_text")} IS NULL THEN 'bad_timestamp' END AS reason,
       count(*) AS times_seen, min(loaded_at) AS first_seen
FROM {_PAYLOADS} WHERE reason IS NOT NULL GROUP BY ALL
"""


def merge_insert_only(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Merge raw records into a copy of the measurements table, inserting only unmatched rows."""
    source = open_tables(spark, path)
    warehouse = create_working_copy(source, output, MEASUREMENTS)
    source_rows = merge.flatten_raw_records(source.read(RAW_RECORDS))
    warehouse.transact(partial(merge.merge_insert_only, rows=source_rows))
    return warehouse.read(MEASUREMENTS)


MERGE_INSERT_ONLY_SQL = f"""
SELECT * FROM measurements
UNION ALL
SELECT {WAREHOUSE_COLUMNS}, loaded_at
FROM {loadable_rows("raw_records")} ANTI JOIN measurements USING (file_key, source_id, event_ts)
"""


def bronze_to_silver(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Build one typed silver table per known sensor type from the raw records and return their union."""
    warehouse = output_warehouse(spark, output)
    warehouse.transact(
        partial(
            silver.rebuild_typed_tables,
            raw_records=read_table(spark, path, RAW_RECORDS),
        )
    )
    return silver.read_typed_tables(warehouse.snapshot())


BRONZE_TO_SILVER_SQL = f"""
SELECT file_key, record_no, source_id, measurement, {parse_iso_timestamp("timestamp_text")} AS event_ts,
       CASE measurement WHEN 'gps' THEN {json_number("payload", "lat")} END AS latitude,
       CASE measurement WHEN 'gps' THEN {json_number("payload", "lon")} END AS longitude,
       CASE measurement WHEN 'gps' THEN {json_number("payload", "speed_knots")} END AS speed_knots,
       CASE measurement WHEN 'engine' THEN {json_number("payload", "rpm")} END AS rpm,
       CASE measurement WHEN 'engine' THEN {json_number("payload", "temp_c")} END AS temp_c,
       CASE measurement WHEN 'weather' THEN {json_number("payload", "wind_knots")} END AS wind_knots,
       CASE measurement WHEN 'weather' THEN {json_number("payload", "air_c")} END AS air_c
FROM (SELECT DISTINCT * FROM {_PAYLOADS} QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY file_key))
WHERE source_id IS NOT NULL AND event_ts IS NOT NULL
  AND CASE measurement WHEN 'gps' THEN {is_numeric_object("payload", "lat", "lon", "speed_knots")}
                       WHEN 'engine' THEN {is_numeric_object("payload", "rpm", "temp_c")}
                       WHEN 'weather' THEN {is_numeric_object("payload", "wind_knots", "air_c")} END
"""


def evolve_table_schema(
    spark: SparkSession,
    path: str,
    rollout: datetime = HEADING_ROLLOUT,
    output: str | None = None,
) -> DataFrame:
    """Load GPS payloads into one table, using the old schema before `rollout` and the new schema from then on."""
    raw_records = read_table(spark, path, RAW_RECORDS)
    warehouse = output_warehouse(spark, output)
    is_pre_rollout = F.col("loaded_at") < rollout
    warehouse.transact(
        lambda tx: silver.append_payloads(
            tx, raw_records.where(is_pre_rollout), GPS, start_over=True
        )
    )
    warehouse.transact(
        lambda tx: silver.append_payloads(
            tx, raw_records.where(~is_pre_rollout), GPS_WITH_HEADING
        )
    )
    return warehouse.snapshot().stored(silver.payload_table(GPS).name)


EVOLVE_TABLE_SCHEMA_SQL = f"""
SELECT file_key, record_no, loaded_at,
       coalesce({json_number("payload", "lat")}, {json_number("newer", "latitude")}) AS latitude,
       coalesce({json_number("payload", "lon")}, {json_number("newer", "longitude")}) AS longitude,
       coalesce({json_number("payload", "speed_knots")}, {json_number("newer", "speed")}) AS speed_knots,
       {json_number("newer", "heading_deg")} AS heading_deg
FROM (SELECT *, CASE WHEN loaded_at >= TIMESTAMPTZ '{HEADING_ROLLOUT}' THEN payload END AS newer FROM {_PAYLOADS})
WHERE measurement = 'gps' AND json_type(payload) = 'OBJECT'
"""


def payload_field_census(spark: SparkSession, path: str) -> DataFrame:
    """Profile payload fields per sensor type, including their JSON types and first and last load times."""
    return bronze.profile_payload_fields(read_table(spark, path, RAW_RECORDS))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH fields AS (
    SELECT measurement, source_id, loaded_at, field.key AS field_name, field.type
    FROM (SELECT *, row_number() OVER () AS row_no FROM {_PAYLOADS} WHERE json_type(payload) = 'OBJECT'),
         LATERAL json_each(payload) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY row_no, field.key))
SELECT measurement, field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS records, count(DISTINCT source_id) AS ships,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       field_name IN ('lat', 'lon', 'speed_knots') AS in_warehouse
FROM fields GROUP BY ALL
"""


def replay_quarantine(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Replay a copy of the quarantine table against a copy of the registry and return the recovered rows."""
    warehouse = create_working_copy(
        open_tables(spark, path), output, QUARANTINE, REGISTRY
    )
    warehouse.transact(quarantine.replay_quarantine)
    return warehouse.read(MEASUREMENTS)


_REPLAYED_TEXTS = """(
    SELECT DISTINCT file_key, raw_text AS file_text
    FROM quarantined_inputs ANTI JOIN processed_files USING (file_key))"""

# The result of `replay_quarantine`, excluding recorded_at, which is the replay timestamp.
RECOVERED_ROWS_SQL = (
    f"SELECT {WAREHOUSE_COLUMNS} FROM {loadable_rows(file_records(_REPLAYED_TEXTS))}"
)
