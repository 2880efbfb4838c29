"""Column expressions shared by the jobs. All use built-in Spark functions rather than Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value
