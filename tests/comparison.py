"""Compare Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each NAME.parquet in `folder` registered as a view called NAME."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted rows with UTC timestamps. Floats come last in the sort key because they may differ slightly."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def sorted_column_values(result: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return [value for (value,) in rows_of(result.select(column))]


def as_dict(result: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple of values if several columns are given."""
    rows = rows_of(result.select(key, *columns))
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def assert_same(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that column names, types and rows match. `tolerances` maps column names to absolute tolerances."""
    actual_table, expected_table = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert [_normalize_type(field.type) for field in actual_table.schema] == [
        _normalize_type(field.type) for field in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    abs_tolerances = [
        (tolerances or {}).get(name, 0) + 1e-9 for name in actual_table.column_names
    ]
    for actual_row, expected_row in zip(rows_of(actual_table), rows_of(expected_table)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row, abs_tolerances)
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object, slack: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=slack)
    return got == wanted


def _normalize_type(arrow_type: pa.DataType) -> str:
    return (
        "instant"
        if pa.types.is_timestamp(arrow_type) and arrow_type.tz
        else str(arrow_type)
    )
