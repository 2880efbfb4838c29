"""Register warehouse tables and views in the Spark catalog for use by other sessions and tools."""

from __future__ import annotations

import threading

from tremorline.functions.text import sql_literal
from tremorline.schemas import TableSpec
from tremorline.storage.warehouse import TableError, Warehouse

# Held while replacing catalog entries, and by jobs whose entries must not be replaced concurrently.
CATALOG_LOCK = threading.RLock()

_PUBLISHED = "Published by tremorline"
_FROM_SANDBOX = "Published by tremorline from a sandbox"


def register_table(warehouse: Warehouse, spec: TableSpec, schema: str) -> str:
    """Register the table's location as an external table and return its qualified name. No data is copied or deleted.

    The catalog does not track partitions, so each new session discovers all partitions written by any job.
    Existing sessions need ``REFRESH TABLE`` to see writes from other sessions.
    """
    spark = warehouse.spark
    table = warehouse.table(spec)
    table.verify()
    with CATALOG_LOCK:
        name, comment = _prepare_catalog_entry(warehouse, schema, spec.name)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, table.location.qualified(), "parquet", spec.schema, comment
        )
    warehouse.catalog_names[spec.name] = name
    return name


def register_view(warehouse: Warehouse, view_name: str, schema: str, query: str) -> str:
    """Create or replace a persistent view and return its qualified name."""
    with CATALOG_LOCK:
        name, comment = _prepare_catalog_entry(warehouse, schema, view_name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {sql_literal(comment)} AS {query}"
        )
    return name


def _prepare_catalog_entry(
    warehouse: Warehouse, schema: str, entry_name: str
) -> tuple[str, str]:
    """Create the schema if needed and return the entry's qualified name and comment.

    Only entries created by this library may be replaced, and a sandbox may only replace sandbox entries.
    """
    spark = warehouse.spark
    name = f"{schema}.{entry_name}"
    comment = _FROM_SANDBOX if warehouse.is_sandbox else _PUBLISHED
    schema_location = warehouse.root / "_schemas" / schema
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {sql_literal(schema_location.qualified())}"
    )
    if spark.catalog.tableExists(name) and spark.catalog.getTable(
        name
    ).description not in (comment, _FROM_SANDBOX):
        raise TableError(f"{name} is already in use in the catalog")
    return name, comment
