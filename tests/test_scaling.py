"""Tests for the cost drivers on large tables: scans, shuffles and task failures."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import ago, file_key, records
from tests.comparison import sorted_column_values
from wakehouse.ingest.records import ReadLimits, InputSize, parse_text_records
from wakehouse.ingest.registry import upload_hours
from wakehouse.monitoring.latency import lag_percentiles
from wakehouse.monitoring.silence import last_load_times, silent_ships
from wakehouse.operators.joins import anti_join
from wakehouse.plans import audits, cards, dashboards, landing, timeliness
from wakehouse.session import create_small_dataframe
from wakehouse.streaming.live_tables import start_hourly_counts
from wakehouse.tables import MEASUREMENTS, REGISTRY, Table


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to use large-table join strategies on small tables and print plans without truncation."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(
    ("plan", "pushed", "columns"),
    [
        (cards.records_per_hour, "GreaterThanOrEqual(event_ts", {"event_ts"}),
        (cards.top_ships, "GreaterThanOrEqual(date", {"source_id", "date"}),
        (
            dashboards.daily_volume_and_speed,
            "LessThan(event_ts",
            {"event_ts", "speed_knots"},
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, fleet_export, as_if_large, plan, pushed, columns
):
    (scan,) = re.findall("FileScan.*", get_executed_plan(plan(spark, fleet_export)))
    assert pushed in scan
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


@pytest.mark.parametrize(
    "plan",
    [landing.landing_inventory, landing.orphan_files, landing.reannounce_landing_files],
)
def test_landing_reports_do_not_read_file_contents(spark, fleet_export, plan):
    assert "file_text" not in get_executed_plan(plan(spark, fleet_export))


@pytest.mark.parametrize(
    "plan",
    [
        dashboards.kpi_period_comparison,
        dashboards.metrics_by_each_dimension,
        timeliness.daily_latency_sla,
        timeliness.silent_ships,
        timeliness.ingest_stalls,
        audits.overlapping_uploads,
    ],
)
def test_measurements_are_scanned_once_without_cross_join_or_broadcast(
    spark, fleet_export, as_if_large, plan
):
    executed_plan = get_executed_plan(plan(spark, fleet_export))
    assert len(re.findall(r"FileScan.*/measurements\.parquet", executed_plan)) == 1
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange", executed_plan)


def test_joins_split_skewed_partitions(spark, as_if_large):
    source_id = F.expr("'ship-' || IF(id % 3 = 0, 0, id % 500)").alias("source_id")
    files = spark.range(0, 60_000, numPartitions=8).select(
        source_id, F.timestamp_seconds("id").alias("modified_at")
    )
    assert "skew=true" in get_executed_plan(
        anti_join(files, spark.range(400).select(source_id), ["source_id"])
    )

    last_loads = last_load_times(files.withColumnRenamed("modified_at", "recorded_at"))
    listing = files.selectExpr("source_id || '/file' AS file_key", "modified_at")
    assert "skew=true" in get_executed_plan(silent_ships(last_loads, listing, ago()))


def test_approximate_percentiles_have_bounded_rank_error_for_hot_key(spark):
    count = 500_000
    lags = spark.range(count).selectExpr(
        "'ship-1' AS source_id",
        "timestamp_seconds(0) AS event_ts",
        f"timestamp_seconds(id * 7 % {count}) recorded_at",
    )
    ((_source_id, row_count, *estimates),) = lag_percentiles(lags).collect()
    assert row_count == count
    assert estimates == pytest.approx(
        [0.5 * count, 0.95 * count, 0.99 * count], abs=0.001 * count
    )


def test_large_file_is_read_in_blocks_only_when_it_dominates_batch(spark):
    file_size = 45 << 20
    single_file = InputSize(1, file_size, file_size)
    many_files = InputSize(1000, 1000 * file_size, file_size)
    limits = [
        ReadLimits().whole_file_bytes(size, size.tasks(spark))
        for size in (single_file, many_files)
    ]
    assert limits[0] < file_size < limits[1]


@pytest.mark.parametrize(
    "other_text", ["[]", "[" * 5000], ids=["all sound", "one broken"]
)
def test_large_file_records_stay_distributed_across_partitions(
    spark, as_if_large, other_text
):
    file_texts = {"huge": json.dumps(records(6000)), "other": other_text}
    rows = [(key, text, len(text)) for key, text in file_texts.items()]
    files = create_small_dataframe(
        spark, rows, "file_key string, file_text string, size_bytes bigint"
    )
    parsed = parse_text_records(
        files, limits=ReadLimits(never_whole_bytes=1000, block_bytes=8192)
    )
    row_counts = sorted_column_values(
        parsed.where("record_no >= 0").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(row_counts) == 6000 and max(row_counts) < 2000
