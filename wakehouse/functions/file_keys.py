"""Parse metadata from file keys. The expected format is SHIP/SHIP_TYPE_yyyyMMddTHHmmssZ_HEX.json."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPLOAD_TIMESTAMP_PATTERN = r"_((?!0000)\d{8}T\d{6}Z)_[0-9a-f]+\.json\z"


def key_ship(file_key: Column) -> Column:
    """Extract the ship ID (the text before the first slash), or null if the key has no slash."""
    return F.when(file_key.contains("/"), F.substring_index(file_key, "/", 1))


def key_type(file_key: Column) -> Column:
    """Extract the sensor type: the first underscore-delimited token after SHIP/ and an optional SHIP_ prefix."""
    ship_id = key_ship(file_key)
    folder_prefix = F.concat(ship_id, F.lit("/"))
    full_prefix = F.concat(folder_prefix, ship_id, F.lit("_"))
    prefix = F.when(file_key.startswith(full_prefix), full_prefix).otherwise(
        folder_prefix
    )
    return F.substring_index(F.substr(file_key, F.length(prefix) + 1), "_", 1)


def key_upload_time(file_key: Column) -> Column:
    """Parse the upload timestamp from the key suffix, returning null if it is missing or invalid."""
    return F.try_to_timestamp(
        F.regexp_extract(file_key, _UPLOAD_TIMESTAMP_PATTERN, 1),
        F.lit("yyyyMMdd'T'HHmmssX"),
    )
