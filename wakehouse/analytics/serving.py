"""Serve dashboard cards concurrently with ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.analytics import cards
from wakehouse.functions.times import MICROS_PER_SECOND, to_utc_date, floor_div
from wakehouse.operators.running import running_totals
from wakehouse.operators.shapes import union_by_name
from wakehouse.sources.catalog import register_views
from wakehouse.sources.scratch import ScratchSpace, checkpoint
from wakehouse.sources.warehouse import Warehouse
from wakehouse.tables import MEASUREMENTS, REGISTRY


class LiveCards:
    """Registers warehouse tables as views once, even if they do not exist yet. Each read sees all committed loads."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        register_views(Warehouse(spark, path).snapshot())

    def read(self, now: datetime) -> dict[str, DataFrame]:
        """Return a DataFrame for each card, sorted in display order."""
        measurements = self._spark.table(MEASUREMENTS.name)
        today = to_utc_date(now)
        daily_ship_counts = cards.aggregate_daily_ship_counts(measurements, today)
        daily_totals = cards.compute_daily_totals(daily_ship_counts).orderBy("date")
        return {
            "total_records": measurements.agg(F.count("*").alias("records")),
            "files_processed": self._spark.table(REGISTRY.name).agg(
                F.count("*").alias("files")
            ),
            "records_per_hour": cards.records_per_hour(measurements, now).orderBy(
                "hour_start"
            ),
            "records_per_day": daily_totals.select("date", "records"),
            "active_ships_per_day": daily_totals.select("date", "active_ships"),
            "top_ships": cards.top_ships(daily_ship_counts),
            "ship_table": cards.sort_by_last_seen(
                cards.position_card(measurements, today)
            ),
        }

    def read_long(self, now: datetime) -> DataFrame:
        """Materialize all cards in long format, with columns `card`, `label`, `place` (display order) and `amount`."""
        card_dfs = self.read(now)

        def format_card(
            name: str, label: Column, amount_column: str, rank: Column = F.lit(0)
        ) -> DataFrame:
            rows = card_dfs[name].select(
                F.lit(name), label.cast("string"), amount_column, rank.cast("bigint")
            )
            return rows.toDF("card", "label", "amount", "rank")

        ship_id = F.col("source_id")
        recency_rank = F.coalesce(-F.unix_micros("last_seen"), F.lit(1 << 62))
        rows = union_by_name(
            format_card("total_records", F.lit(""), "records"),
            format_card("files_processed", F.lit(""), "files"),
            format_card("records_per_hour", cards.hour_label(), "records"),
            format_card("records_per_day", F.col("date"), "records"),
            format_card("active_ships_per_day", F.col("date"), "active_ships"),
            format_card("top_ships", ship_id, "records", -F.col("records")),
            format_card("ship_table", ship_id, "records", recency_rank),
        )
        with ScratchSpace(self._spark) as scratch:
            rows = scratch.keep(rows).withColumns(
                {"order": F.struct("rank", "label"), "one": F.lit(1)}
            )
            bucket = floor_div(F.col("rank"), MICROS_PER_SECOND)
            ranked = running_totals(rows, ["card"], "order", bucket, {"place": "one"})
            return checkpoint(
                ranked.select("card", "label", F.col("place").cast("int"), "amount")
            )
