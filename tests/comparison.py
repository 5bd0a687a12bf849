"""Helpers for comparing a job's output with its reference SQL, run in DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from funnelworks.sources.extracts import file_name
from funnelworks.sources.schemas import RAW_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(source: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a source in DuckDB and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in RAW_SCHEMAS:
            path = Path(source, file_name(table))
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, source: str, sql: str) -> None:
    """Assert that the DataFrame matches the query's columns, types and rows, in any row order."""
    expected_dtypes, expected_rows = run_sql(source, sql)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else str(value)
        for value in row
    ]
