"""Refresh both fleet dashboards atomically: `operations` (volume and speed) and `contributors` (data sources)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.analytics import panels
from wakehouse.analytics.metrics import FLEET, FLEET_SUMMARY, Filters, Period
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import run_concurrently
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Transaction
from wakehouse.tables import Table

DASHBOARDS = {
    "operations": (
        "kpi_grid",
        "kpi_sparklines",
        "daily_volume_and_speed",
        "daily_speed_stats",
        "top_sources_with_speed",
        "top_types_with_speed",
        "speed_by_type",
        "fleet_speed",
        "speed_histogram",
        "latest_writes",
    ),
    "contributors": (
        "kpi_grid",
        "kpi_sparklines",
        "daily_volume",
        "top_sources",
        "top_files",
        "top_types",
        "ranked_sources",
    ),
}

_NUMERIC_TYPES = ("int", "bigint", "double")


def panel_table_name(panel: str) -> str:
    """Return the name of the table that stores a panel."""
    return f"panel_{panel}"


def publish_dashboards(
    tx: Transaction,
    measurements: DataFrame,
    period: Period,
    filters: Filters | None = None,
) -> dict[str, int]:
    """Overwrite every panel table from the same input and return the row count per panel.

    A single scan builds a summary shared by the panels. Only `speed_histogram` and `latest_writes` rescan
    the measurements.
    """
    filtered_measurements = FLEET.slice(measurements, period, filters)
    with ScratchSpace(tx.base.spark) as scratch:
        kpi_history = scratch.keep(
            panels.build_kpi_summary(FLEET.slice(measurements, filters=filters), period)
        )
        summary = FLEET_SUMMARY.slice(kpi_history, period)
        get_daily_series = partial(panels.daily_series, summary, view=FLEET_SUMMARY)
        get_top_n = partial(panels.busiest, summary, view=FLEET_SUMMARY)
        results = {
            "kpi_grid": panels.compare_kpis(kpi_history, period),
            "kpi_sparklines": panels.compute_sparklines(summary, FLEET_SUMMARY),
            "daily_volume_and_speed": get_daily_series(["total_rows", "avg_speed"]),
            "daily_volume": get_daily_series(["total_rows"]),
            "daily_speed_stats": panels.daily_speed_stats(summary, FLEET_SUMMARY),
            "top_sources_with_speed": get_top_n("source_id", 20, ["avg_speed"]),
            "top_types_with_speed": get_top_n("measurement", 20, ["avg_speed"]),
            "top_sources": get_top_n("source_id", 10),
            "top_files": get_top_n("file_key", 10),
            "top_types": get_top_n("measurement", 20),
            "speed_by_type": panels.speed_by_measurement(summary, view=FLEET_SUMMARY),
            "fleet_speed": FLEET_SUMMARY.query(summary, measures=["avg_speed"]),
            "ranked_sources": panels.ranked_sources(summary, view=FLEET_SUMMARY),
            "speed_histogram": panels.speed_histogram(filtered_measurements),
            "latest_writes": panels.latest_writes(filtered_measurements),
        }
        writes = [
            partial(
                tx.replace, Table.shaped_like(panel_table_name(panel), result), result
            )
            for panel, result in results.items()
        ]
        return dict(zip(results, run_concurrently(tx.base.spark, writes)))


def read_dashboards(snapshot: Snapshot) -> DataFrame:
    """Return all published dashboard metrics in long format: `dashboard`, `panel`, `label`, `field` and `value`.

    The label concatenates the columns that identify a panel row, such as its day, ship, statistic or bin.
    """

    def unpivot_panel(panel: str) -> DataFrame:
        columns = snapshot.columns[panel_table_name(panel)]
        value_columns = [
            name
            for name, sql_type in columns.items()
            if sql_type in _NUMERIC_TYPES and name != "bin_no"
        ]
        label_args = ", ".join(
            f"ifnull(string({name}), '')"
            for name in columns
            if name not in value_columns
        )
        stack_args = ", ".join(f"'{name}', double({name})" for name in value_columns)
        return snapshot.stored(panel_table_name(panel)).selectExpr(
            f"'{panel}' AS panel",
            f"array_join(array({label_args}), ' | ') AS label",
            f"stack({len(value_columns)}, {stack_args}) AS (field, value)",
        )

    metrics = union_by_name(
        *map(
            unpivot_panel,
            sorted({panel for names in DASHBOARDS.values() for panel in names}),
        )
    )
    dashboards = F.array(
        *(
            F.when(F.col("panel").isin(*names), dashboard)
            for dashboard, names in DASHBOARDS.items()
        )
    )
    return metrics.select(
        F.explode(F.array_compact(dashboards)).alias("dashboard"), "*"
    )
