"""Helpers for comparing a DataFrame with a DuckDB reference query over the same extract."""

import math

import duckdb

from tests.support.rows import sort_rows
from tests.support.shop import SCHEMAS


def connect(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the extract."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        conn.read_parquet(f"{extract_dir}/{name}.parquet").create_view(name)
    return conn


def run_query(extract_dir: str, query: str) -> list[tuple]:
    with connect(extract_dir) as conn:
        return conn.sql(query).fetchall()


def assert_matches_sql(result_df, extract_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the query, with a small relative tolerance for doubles."""
    with connect(extract_dir) as conn:
        expected = conn.sql(query)
        actual = conn.from_arrow(result_df.toArrow())
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        actual_rows = sort_rows(actual.fetchall())
        expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
