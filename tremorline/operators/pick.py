"""Select the first, last or top N rows per key without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's last row, sorting by those columns with nulls first.

    ``aggs`` are additional aggregates over all rows of the key. Partial aggregation leaves one row per key and
    task before the shuffle. The result is deterministic because every selected column is part of the sort key.
    """
    return _select_per_key(rows, keys, F.max(struct(*order_by)), aggs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's first row. See ``last_per_key``."""
    return _select_per_key(rows, keys, F.min(struct(*order_by)), aggs)


def _select_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, aggs: dict[str, Column]
) -> DataFrame:
    aliased_aggs = [aggregate.alias(name) for name, aggregate in aggs.items()]
    return (
        rows.groupBy(*keys)
        .agg(row_agg.alias("winner"), *aliased_aggs)
        .select(*keys, "winner.*", *aggs)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so few rows per key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a hash of ``columns`` for comparing row versions without shuffling the columns themselves."""
    return xxhash64(*columns, *map(isnull, columns))
