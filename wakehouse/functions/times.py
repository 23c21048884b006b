"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

_MAX_PUSHDOWN_RANGES = 50

# yyyy-MM-ddTHH:mm:ss with optional fractional seconds and an optional UTC offset.
_ISO_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the whole 64-bit range."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("bigint")


def time_bucket_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def slot_start(instant: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed-width time bucket."""
    return F.timestamp_seconds(time_bucket_index(instant, seconds) * seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return timestamp.astimezone(UTC).date()


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def collect_epoch_days(instant: Column | str) -> Column:
    """Aggregate timestamps into their distinct UTC epoch days."""
    return F.collect_set(time_bucket_index(instant, DAY))


def day_pushdown_filter(instant: str, days: Collection[int]) -> Column:
    """Build a pushdown predicate for the given epoch days. It matches all rows if there are too many day ranges."""
    days = set(days)
    starts, ends = (
        sorted(day for day in days if day + step not in days) for step in (-1, 1)
    )
    if len(starts) > _MAX_PUSHDOWN_RANGES:
        return F.lit(True)
    range_template = (
        "(`{0}` >= timestamp_seconds({1}) AND `{0}` < timestamp_seconds({2}))"
    )
    predicates = [
        range_template.format(instant, first * DAY, (last + 1) * DAY)
        for first, last in zip(starts, ends)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def days_to_week_buckets(days: Collection[int]) -> set[int]:
    """Return the week buckets that contain the given epoch days."""
    return {day * DAY // WEEK for day in days}


def load_lag() -> Column:
    """Return load time minus event time, both truncated to seconds. Can be negative if the ship's clock is ahead."""
    return F.unix_seconds("recorded_at") - F.unix_seconds("event_ts")


def parse_iso_timestamp(column: str) -> Column:
    """Parse a column of ISO timestamps, assuming UTC if there is no offset. Return null for any other text.

    A plain cast would also accept bare dates, padded text and zone names, which ships never send on purpose.
    """
    with_offset = f"IF(endswith({column}, 'Z') OR substr({column}, -6, 1) IN ('+', '-'), {column}, {column} || 'Z')"
    return F.when(
        F.rlike(column, F.lit(_ISO_TIMESTAMP)),
        F.expr(f"TRY_CAST({with_offset} AS TIMESTAMP)"),
    )
