from __future__ import annotations

from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_dir) -> dict[int, dict]:
    """Return the sample documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sql_rows(data_dir):
    """Return a function that runs a packaged SQL query on the sample tables in DuckDB and returns sorted rows."""

    def run_query(query_name: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for table in ("documents", "embeddings"):
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
            return sorted(
                connection.sql(
                    (files("tremorline.llm") / "sql" / f"{query_name}.sql").read_text()
                ).fetchall()
            )

    return run_query
