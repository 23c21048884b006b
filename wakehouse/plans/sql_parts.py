"""DuckDB SQL fragments shared by the plans. They assume the session time zone is UTC."""

from __future__ import annotations

from wakehouse.plans.defaults import AS_OF

NOW = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
TODAY = f"DATE '{AS_OF.date()}'"
WAREHOUSE_COLUMNS = (
    "file_key, measurement, source_id, event_ts, date, latitude, longitude, speed_knots"
)


def epoch_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to whole seconds since the Unix epoch."""
    return f"CAST(epoch(date_trunc('second', {timestamp})) AS BIGINT)"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps in microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp, yielding null if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    )
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def json_number(value: str, field: str) -> str:
    """Return SQL that extracts a numeric JSON field, yielding null for any other type."""
    is_number = f"json_type({value}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN {is_number} THEN TRY_CAST(({value} ->> '$.{field}') AS DOUBLE) END"
    )


def json_string(value: str, field: str) -> str:
    """Return SQL that extracts a string JSON field, yielding null for any other type."""
    return f"CASE WHEN json_type({value}, '$.{field}') = 'VARCHAR' THEN ({value} ->> '$.{field}') END"


def is_numeric_object(value: str, *fields: str) -> str:
    """Return SQL that checks for a JSON object whose given fields are each numeric, null or missing."""
    allowed_types = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
    type_checks = (
        f"coalesce(json_type({value}, '$.{field}'), 'NULL') IN {allowed_types}"
        for field in fields
    )
    return f"coalesce(json_type({value}) = 'OBJECT' AND {' AND '.join(type_checks)}, false)"


def file_records(files: str) -> str:
    """Return a subquery that explodes a relation with `file_key` and `file_text` into raw records."""
    return f"""(
        SELECT file_key, CAST(place - 1 AS INTEGER) AS record_no, record,
               record ->> '$.source_id' AS source_id, record ->> '$.measurement' AS measurement,
               record ->> '$.timestamp' AS timestamp_text,
               nullif(CAST(record -> '$.values' AS VARCHAR), 'null') AS values_json
        FROM (SELECT file_key, generate_subscripts(elements, 1) AS place, unnest(elements) AS record
              FROM (SELECT file_key,
                           CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
                                                WHEN 'OBJECT' THEN [body] END AS elements
                    FROM (SELECT file_key, TRY_CAST(file_text AS JSON) AS body FROM {files}))))"""


def loadable_rows(records: str) -> str:
    """Return a subquery that selects the valid raw records and adds the typed warehouse columns."""
    return f"""(
        SELECT *, {parse_iso_timestamp("timestamp_text")} AS event_ts,
               CASE WHEN event_ts IS NOT NULL THEN TRY_CAST(left(timestamp_text, 10) AS DATE) END AS date,
               {json_number("payload", "lat")} AS latitude,
               {json_number("payload", "lon")} AS longitude,
               {json_number("payload", "speed_knots")} AS speed_knots
        FROM (SELECT *, TRY_CAST(values_json AS JSON) AS payload FROM {records})
        WHERE source_id IS NOT NULL AND measurement IS NOT NULL AND timestamp_text IS NOT NULL
          AND {is_numeric_object("payload", "lat", "lon", "speed_knots")})"""


LAG = f"({epoch_seconds('recorded_at')} - {epoch_seconds('event_ts')})"

ATTEMPTS = "(SELECT DISTINCT * FROM file_attempts)"

MESSAGES = f"""(
    SELECT message_id, enqueued_at, retry_count,
           {json_string("body", "file_key")} AS file_key,
           {json_string("body", "source_id")} AS source_id,
           {json_string("body", "measurement")} AS measurement,
           CASE WHEN json_type(body) = 'OBJECT'
                THEN coalesce({json_string("body", "source_bucket")}, 'telemetry') END AS bucket_name,
           CASE WHEN json_type(body, '$.size') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST((body ->> '$.size') AS BIGINT) END AS size,
           {parse_iso_timestamp(json_string("body", "timestamp"))} AS published_at
    FROM (SELECT *, TRY_CAST(message_json AS JSON) AS body FROM (SELECT DISTINCT * FROM file_messages)))"""
