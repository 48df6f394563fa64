"""Compare Spark results with DuckDB results or literal rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.sources.datasets import DATASETS, dataset_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            path = Path(dataset_path(data_dir, name))
            if name in sql and path.exists():
                file_pattern = str(path / "*.parquet" if path.is_dir() else path)
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet(?)", [file_pattern]
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.select("id").collect())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for left, right in zip(actual, expected):
        matches = [_is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)]
        assert all(
            matches
        ), f"{left} != {right} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
