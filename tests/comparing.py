"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples in which NaN values compare equal."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, tolerance: float = 0.0
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats within a tolerance."""
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    extra = sorted((actual - expected).elements(), key=repr)
    missing = sorted((expected - actual).elements(), key=repr)
    summary = f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    assert len(extra) == len(missing), summary
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), summary


def is_approx_quantile(sorted_values: list, estimate, quantile: float) -> bool:
    """Return whether the estimate is one of the values and has a rank error of at most 0.5%."""
    bounds = (search(sorted_values, estimate) for search in (bisect_left, bisect_right))
    lower_rank, upper_rank = (bound / len(sorted_values) for bound in bounds)
    return (
        lower_rank < upper_rank and lower_rank - 0.005 <= quantile <= upper_rank + 0.005
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return bytes(value) if isinstance(value, bytearray) else value
