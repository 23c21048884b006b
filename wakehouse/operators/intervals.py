"""Gap detection, sessionization and interval overlap counts.

Gap detection and sessionization first aggregate rows to one span per key and time slot. The slot length equals
the maximum allowed gap, so a slot cannot contain a session boundary. Aggregation happens before the shuffle
and bounds the row count of even a hot key by the time range: 96 rows a day for 15-minute slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_index,
    whole_seconds_between,
)
from wakehouse.operators.running import running_totals


def aggregate_slot_spans(
    rows: DataFrame, keys: Sequence[str], time_col: str, max_gap_sec: int
) -> DataFrame:
    """Compute `first_ts`, `last_ts` and the number of `readings` per key and `slot`, ignoring null timestamps."""
    return (
        rows.where(F.col(time_col).isNotNull())
        .groupBy(*keys, time_bucket_index(time_col, max_gap_sec).alias("slot"))
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            F.count("*").alias("readings"),
        )
    )


def gaps(
    rows: DataFrame, keys: Sequence[str], time_col: str, max_gap_sec: int
) -> DataFrame:
    """Return `gap_start`, `gap_end` and `gap_sec` for consecutive timestamps more than `max_gap_sec` apart."""
    previous_end = F.lag("last_ts").over(Window.partitionBy(*keys).orderBy("slot"))
    return (
        aggregate_slot_spans(rows, keys, time_col, max_gap_sec)
        .select(
            *keys, previous_end.alias("gap_start"), F.col("first_ts").alias("gap_end")
        )
        .where(micros_between("gap_start", "gap_end") > max_gap_sec * MICROS_PER_SECOND)
        .withColumn("gap_sec", whole_seconds_between("gap_start", "gap_end"))
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], max_gap_sec: int
) -> DataFrame:
    """Add `session_start`. Spans that overlap or are at most `max_gap_sec` apart belong to the same session."""
    key_window = Window.partitionBy(*keys).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(max_previous_end, "first_ts") <= max_gap_sec * MICROS_PER_SECOND
    )
    starts = spans.withColumn(
        "session_start", F.when(is_same_session, None).otherwise(F.col("first_ts"))
    )
    return starts.withColumn("session_start", F.max("session_start").over(key_window))


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap_sec: int) -> DataFrame:
    """Merge spans into sessions. Sessions are spans themselves, so they can be merged incrementally."""
    return (
        with_session_start(spans, keys, max_gap_sec)
        .groupBy(*keys, F.col("session_start").alias("first_ts"))
        .agg(F.max("last_ts").alias("last_ts"), F.sum("readings").alias("readings"))
    )


def with_overlap_count(
    spans: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the number of other spans with the same key that overlap each span.

    Rows must be distinct; `first_ts` and `last_ts` are inclusive. A sweep line avoids a self-join: the spans
    overlapping a given span are those that start at or before its end, minus those that end before its start.
    Both are running counts over the endpoints.
    """
    endpoints = F.array(
        F.struct(F.col("first_ts").alias("instant"), F.lit(True).alias("is_start")),
        F.struct(F.col("last_ts").alias("instant"), F.lit(False).alias("is_start")),
    )
    events = spans.select("*", F.inline(endpoints))
    event_counts = events.groupBy(*keys, "instant").agg(
        F.count_if("is_start").alias("starts"),
        F.count_if(~F.col("is_start")).alias("ends"),
    )
    totals = {"started": "starts", "ended": "ends"}
    sweep = running_totals(
        event_counts, keys, "instant", time_bucket_index("instant", HOUR), totals
    )
    term = F.when(F.col("is_start"), F.col("ends") - F.col("ended")).otherwise(
        F.col("started")
    )
    return (
        events.join(sweep, [*keys, "instant"])
        .groupBy(*spans.columns)
        .agg((F.sum(term) - 1).alias(output_col))
    )
