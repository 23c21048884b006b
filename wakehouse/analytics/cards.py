"""Cards for the health and ships dashboards.

Daily cards use the `date` column, which holds the date reported by the ship. Their date ranges have no upper
bound, so ships whose clocks run ahead are still included.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import (
    HOUR,
    to_utc_date,
    time_bucket_index,
    slot_start,
    utc_day,
)
from wakehouse.operators.instants import filter_latest
from wakehouse.operators.shapes import unpivot, union_by_name
from wakehouse.session import run_concurrently
from wakehouse.sources.catalog import Tables, read_measurements_since
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Transaction
from wakehouse.tables import MEASUREMENTS, REGISTRY, Table, weeks_between

CARDS = Table(
    "dashboard_cards", {"card": "string", "label": "string", "amount": "bigint"}
)
POSITION_CARD = Table(
    "dashboard_position_card",
    {
        "source_id": "string",
        "last_seen": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "avg_speed_knots": "double",
    },
)


def aggregate_daily_ship_counts(
    measurements: DataFrame, today: date, days: int = 30
) -> DataFrame:
    """Count `records` per ship and date, starting `days` days before `today`. Most cards use this aggregate."""
    return (
        _filter_recent_days(measurements, today, days)
        .groupBy("date", "source_id")
        .agg(F.count("*").alias("records"))
    )


def compute_headline_counts(
    measurements: DataFrame,
    registry: DataFrame,
    daily_ship_counts: DataFrame,
    today: date,
) -> DataFrame:
    """Return the four single-value cards as one row.

    `daily_ship_counts` is the output of `aggregate_daily_ship_counts` and must cover `today`.
    """
    counts = union_by_name(
        measurements.agg(F.count("*").alias("total_records")),
        registry.agg(F.count("*").alias("files_processed")),
        daily_ship_counts.where(F.col("date") == today).agg(
            F.coalesce(F.sum("records"), F.lit(0)).alias("records_today"),
            F.count("*").alias("active_ships_today"),
        ),
    )
    card_names = (
        "total_records",
        "records_today",
        "files_processed",
        "active_ships_today",
    )
    return counts.agg(*(F.max(name).alias(name) for name in card_names))


def records_per_hour(
    measurements: DataFrame, now: datetime, hours: int = 24
) -> DataFrame:
    """Count records per UTC hour of event time, starting `hours` hours before `now`."""
    return (
        measurements.where(F.col("event_ts") >= now - timedelta(hours=hours))
        .groupBy(slot_start("event_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("records"))
    )


def hour_label() -> Column:
    """Format `hour_start` as a `yyyy-MM-dd HH:00` card label in UTC."""
    hour_of_day = F.pmod(time_bucket_index("hour_start", HOUR), F.lit(24))
    return F.format_string(
        "%s %02d:00", utc_day("hour_start").cast("string"), hour_of_day
    )


def records_per_day(measurements: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Count records per date, starting `days` days before `today`."""
    return (
        _filter_recent_days(measurements, today, days)
        .groupBy("date")
        .agg(F.count("*").alias("records"))
    )


def compute_daily_totals(daily_ship_counts: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_daily_ship_counts` to `records` and `active_ships` per date."""
    return daily_ship_counts.groupBy("date").agg(
        F.sum("records").alias("records"), F.count("*").alias("active_ships")
    )


def top_ships(daily_ship_counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ships with the most records in the output of `aggregate_daily_ship_counts`.

    Ties are broken by ascending `source_id`.
    """
    totals = daily_ship_counts.groupBy("source_id").agg(
        F.sum("records").alias("records")
    )
    return totals.orderBy(F.desc("records"), "source_id").limit(limit)


def position_card(measurements: DataFrame, today: date, days: int = 1) -> DataFrame:
    """Return each ship's latest event time, mean position, mean speed and record count.

    The date range starts `days` days before `today`.
    """
    return (
        _filter_recent_days(measurements, today, days)
        .groupBy("source_id")
        .agg(
            F.max("event_ts").alias("last_seen"),
            F.round(F.avg("latitude"), 4).alias("latitude"),
            F.round(F.avg("longitude"), 4).alias("longitude"),
            F.round(F.avg("speed_knots"), 1).alias("avg_speed_knots"),
            F.count("*").alias("records"),
        )
    )


def sort_by_last_seen(ships: DataFrame) -> DataFrame:
    """Sort the output of `position_card` for display, most recently seen first."""
    return ships.orderBy(F.desc_nulls_last("last_seen"), "source_id")


def latest_positions(measurements: DataFrame, seen: Column | None = None) -> DataFrame:
    """Return the latest reading with a position for each ship.

    `seen` is the aggregate expression for `positions_seen` and defaults to a row count. Ties are broken by the
    latest `recorded_at`, then by the highest latitude, longitude and speed. Using an aggregate instead of a
    window function means each task shuffles only one row per ship.
    """
    latest_reading = F.max(
        F.struct("event_ts", "recorded_at", "latitude", "longitude", "speed_knots")
    )
    has_position = (
        F.col("event_ts").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    return (
        measurements.where(has_position)
        .groupBy("source_id")
        .agg(
            latest_reading.alias("newest"),
            (F.count("*") if seen is None else seen).alias("positions_seen"),
        )
        .select("source_id", "newest.*", "positions_seen")
    )


def get_latest_readings(measurements: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent readings, breaking ties on the remaining columns for a deterministic result."""
    tiebreak_columns = (name for name in measurements.columns if name != "event_ts")
    candidates = filter_latest(measurements, measurements.select("event_ts"), limit)
    return candidates.orderBy(F.desc("event_ts"), *tiebreak_columns).limit(limit)


def publish_cards(
    tx: Transaction, source: Tables, now: datetime, days: int = 30
) -> None:
    """Overwrite CARDS (all count cards in long format) and POSITION_CARD in one transaction."""
    today = to_utc_date(now)
    recent_measurements = read_measurements_since(source, today - timedelta(days=days))
    last_day_partitions = source.read(
        MEASUREMENTS, weeks_between(now - timedelta(days=1))
    )

    def build_card(
        name: str, df: DataFrame, label: Column, amount_column: str
    ) -> DataFrame:
        return df.select(F.lit(name), label.cast("string"), amount_column).toDF(
            *CARDS.columns
        )

    with ScratchSpace(tx.base.spark) as scratch:
        daily_ship_counts = scratch.keep(
            aggregate_daily_ship_counts(recent_measurements, today, days)
        )
        headline = compute_headline_counts(
            source.read(MEASUREMENTS), source.read(REGISTRY), daily_ship_counts, today
        )
        daily_totals = compute_daily_totals(daily_ship_counts)
        headline_cards = unpivot(
            headline, [], {name: name for name in headline.columns}, "card", "amount"
        )
        cards = union_by_name(
            headline_cards.withColumn("label", F.lit("")),
            build_card(
                "records_per_hour",
                records_per_hour(last_day_partitions, now),
                hour_label(),
                "records",
            ),
            build_card("records_per_day", daily_totals, F.col("date"), "records"),
            build_card(
                "active_ships_per_day", daily_totals, F.col("date"), "active_ships"
            ),
            build_card(
                "top_ships", top_ships(daily_ship_counts), F.col("source_id"), "records"
            ),
        )
        outputs = {
            CARDS: cards,
            POSITION_CARD: position_card(recent_measurements, today),
        }
        run_concurrently(
            tx.base.spark, [partial(tx.replace, *output) for output in outputs.items()]
        )


def _filter_recent_days(measurements: DataFrame, today: date, days: int) -> DataFrame:
    return measurements.where(F.col("date") >= today - timedelta(days=days))
