"""Compare the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import ago
from tests.comparison import as_dict, rows_of, sorted_column_values
from wakehouse.operators import joins
from wakehouse.operators.grid import label_regions
from wakehouse.operators.instants import count_distinct_timestamps
from wakehouse.operators.intervals import (
    gaps,
    merge_spans,
    aggregate_slot_spans,
    with_overlap_count,
)
from wakehouse.operators.running import integer_distribution, running_totals
from wakehouse.operators.shapes import histogram
from wakehouse.session import create_small_dataframe
from wakehouse.sources.scratch import ScratchSpace

KEYS = ["hot"] * 4 + ["a", "b"]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def test_running_totals_carry_across_buckets(spark, rng):
    amounts = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in (("hot", 200), ("cold", 3))
    }
    rows = [
        (key, index, amount)
        for key in amounts
        for index, amount in enumerate(amounts[key])
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, place int, amount int"
    )
    result = running_totals(
        df, ["key"], "place", F.floor(F.col("place") / 7), {"total": "amount"}
    )
    expected = [
        (key, *entry)
        for key in amounts
        for entry in enumerate(accumulate(amounts[key]))
    ]
    assert rows_of(result.drop("amount")) == sorted(expected)


@pytest.mark.parametrize("percent", [0, 50, 99, 100])
def test_percentiles_are_exact(spark, rng, percent):
    values = {
        "wide": [rng.randint(-(10**7), 10**7) for _ in range(300)],
        "alike": [rng.choice([5, 5, 5, 6]) for _ in range(300)],
        "two": [-10_000, 10_000],
        "one": [7],
    }
    df = create_small_dataframe(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, lag bigint",
    )
    result = integer_distribution(df, ["key"], F.col("lag"), percent)
    actual = as_dict(result, "key", "row_count", "mean", "greatest", "percentile")
    assert actual == {
        key: pytest.approx(
            (len(lags), np.mean(lags), max(lags), np.percentile(lags, percent)),
            rel=1e-12,
        )
        for key, lags in values.items()
    }


def test_distinct_timestamp_counts_have_microsecond_precision(spark, rng):
    def random_timestamp():
        return ago(
            days=rng.choice([0, 25_000]),
            seconds=rng.randrange(200),
            microseconds=rng.choice([0, 0, 1]),
        )

    rows = [(rng.choice(KEYS), random_timestamp()) for _ in range(2000)] + [("a", None)]
    counts = count_distinct_timestamps(
        create_small_dataframe(spark, rows, "key string, at timestamp"),
        ["key"],
        "at",
        "times",
    )
    actual = as_dict(
        counts.groupBy("key").agg(F.sum("times").alias("times")), "key", "times"
    )
    assert actual == {
        key: len({ts for row_key, ts in rows if row_key == key and ts}) for key in KEYS
    }


def test_gaps_match_session_boundaries(spark, rng):
    timestamps = sorted(
        ago(seconds=30 * rng.randrange(400), microseconds=rng.choice([0, 0, 1]))
        for _ in range(250)
    )
    sessions = [[timestamps[0]]]
    for prev_ts, curr_ts in zip(timestamps, timestamps[1:]):
        if (curr_ts - prev_ts).total_seconds() > 60:
            sessions.append([])
        sessions[-1].append(curr_ts)

    df = create_small_dataframe(
        spark, [("hot", ts) for ts in [*timestamps, None]], "key string, at timestamp"
    )
    merged = merge_spans(aggregate_slot_spans(df, ["key"], "at", 60), ["key"], 60)
    assert rows_of(merged) == [
        ("hot", session[0], session[-1], len(session)) for session in sessions
    ]
    gaps_df = gaps(df, ["key"], "at", 60).select("gap_start", "gap_end")
    assert rows_of(gaps_df) == [
        (prev[-1], curr[0]) for prev, curr in zip(sessions, sessions[1:])
    ]


def test_overlap_counts_match_pairwise_comparison(spark, rng):
    spans = []
    for span_id in range(200):
        start = 30 * rng.randrange(100)
        spans.append(
            (
                rng.choice(KEYS),
                span_id,
                ago(minutes=start),
                ago(minutes=start - rng.choice([0, 30, 600])),
            )
        )
    df = create_small_dataframe(
        spark, spans, "key string, number int, first_ts timestamp, last_ts timestamp"
    )
    assert as_dict(with_overlap_count(df, ["key"], "others"), "number", "others") == {
        span_id: sum(
            other[0] == key and other[2] <= last_ts and first_ts <= other[3]
            for other in spans
        )
        - 1
        for key, span_id, first_ts, last_ts in spans
    }


def test_label_regions_finds_connected_components_across_tiles(spark, rng):
    random_cells = {(rng.randint(-25, -3), rng.randint(-20, 20)) for _ in range(330)}
    horizontal_cells = {(row, col) for row in range(0, 16, 2) for col in range(40)}
    zigzag_path = horizontal_cells | {
        (row, 39 if row % 4 == 1 else 0) for row in range(1, 15, 2)
    }
    cells, expected = random_cells | zigzag_path, {}
    for seed_cell in sorted(cells):
        stack = [seed_cell]
        while stack:
            row, col = cell = stack.pop()
            if cell in cells and cell not in expected:
                expected[cell] = seed_cell
                stack += [
                    (row + d_row, col + d_col)
                    for d_row in (-1, 0, 1)
                    for d_col in (-1, 0, 1)
                ]

    with ScratchSpace(spark) as scratch:
        labelled = label_regions(
            create_small_dataframe(spark, cells, "row int, col int"),
            scratch,
            tile_size=4,
        ).collect()
    assert sorted(
        ((row, col), tuple(region)) for row, col, region in labelled
    ) == sorted(expected.items())
    assert {expected[cell] for cell in zigzag_path} == {(0, 0)}


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 0.49, 14.99], [(0, 0.0, 0.5, 2), (29, 14.5, 15.0, 1)]),
        ([0.0, 15.0], [(0, 0.0, 1.0, 1), (15, 15.0, 16.0, 1)]),
        (
            [-0.1, 999.0, None, float("nan"), float("inf")],
            [(-1, -50.0, 0.0, 1), (19, 950.0, 1000.0, 1)],
        ),
        ([1.0, 2.5e20], [(0, 0.0, 1e19, 1), (25, 2.5e20, 2.6e20, 1)]),
    ],
)
def test_histogram_uses_smallest_round_bin_width(spark, values, expected):
    df = create_small_dataframe(spark, [(value,) for value in values], "speed double")
    assert rows_of(histogram(df, "speed", max_bins=30)) == expected


def test_prefilter_is_skipped_when_batch_exceeds_broadcast_limit(spark):
    existing, batch = spark.range(10), spark.range(3)
    assert sorted_column_values(
        joins.prefilter_by_batch_keys(existing, batch, "id", batch_rows=3), "id"
    ) == [0, 1, 2]
    assert (
        joins.prefilter_by_batch_keys(
            existing, batch, "id", batch_rows=joins.MAX_BROADCAST_KEYS + 1
        )
        is existing
    )
