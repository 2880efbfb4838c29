"""Expected query results computed with DuckDB, and assertions for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import cache

import duckdb
import pyarrow as pa

from tremorline import schemas
from tremorline.catalog import load_sql

INPUT_TABLES = (
    schemas.WORLD_EVENTS,
    schemas.API_RESPONSES,
    schemas.TRACKED_COUNTRIES,
    schemas.TRACKED_SERIES,
    schemas.MONITORED_REGIONS,
    schemas.SERIES_COMMODITIES,
    *schemas.RAW_TABLES,
)

TEST_RUN_START = datetime.now(timezone.utc)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
            spec.name
        )
    return connection


def compute_expected_table(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query from the library in DuckDB and return the result."""
    return database(data_dir).sql(load_sql(query_name)).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, loaded_after: datetime = TEST_RUN_START
) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order.

    Timestamps at or after ``loaded_after`` are treated as null to mask load times from this test run.
    """
    assert actual.column_names == expected.column_names

    def mask_load_time(value):
        return None if isinstance(value, datetime) and value >= loaded_after else value

    actual_rows, expected_rows = (
        [tuple(map(mask_load_time, row)) for row in zip(*table.to_pydict().values())]
        for table in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error caused by summation order."""
    actual_rows = sorted(map(tuple, actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
