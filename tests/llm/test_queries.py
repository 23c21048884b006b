"""Tests for queries with a SQL equivalent, using DuckDB as the reference."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same, run_sql
from wakehouse.llm import queries


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.substring_dedup]
)
def test_query_matches_reference_sql(spark, data_root, query):
    path = str(data_root / "sf0.01")
    assert_same(
        query(spark, path),
        run_sql(path, getattr(queries, f"{query.__name__.upper()}_SQL")),
    )
