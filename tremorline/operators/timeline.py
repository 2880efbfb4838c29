"""Window functions for daily time series.

Callers first aggregate their input to one row per key and day. The size of a window partition is then bounded
by the number of days, regardless of how many source rows the key had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    unix_date,
    when,
)


def date_ordered_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date_col)


def day_range_window(
    keys: Sequence[str], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a per-key window from ``start`` to ``end`` calendar days relative to each row; negative is earlier."""
    return (
        Window.partitionBy(*keys).orderBy(unix_date(date_col)).rangeBetween(start, end)
    )


def days_since_previous(keys: Sequence[str], date_col: str) -> Column:
    """Return the number of days since the key's previous row, or null for its first row."""
    return datediff(date_col, lag(date_col).over(date_ordered_window(keys, date_col)))


def with_run_start(
    df: DataFrame, keys: Sequence[str], date_col: str, continues_run: Column
) -> DataFrame:
    """Add ``run_start``, the first date of each row's run (gaps and islands). A row extends the run of the
    key's previous row if ``continues_run`` is true, and otherwise starts a new run."""
    marked = df.withColumn(
        "run_start", when(continues_run, None).otherwise(col(date_col))
    )
    return marked.withColumn(
        "run_start", F.max("run_start").over(date_ordered_window(keys, date_col))
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, end_date: Column
) -> DataFrame:
    """Forward-fill each row to every ``calendar_date`` before the key's next row, up to ``end_date`` inclusive.

    An equi-join on the result is equivalent to an as-of join.
    """
    valid_to = date_sub(lead(date_col).over(date_ordered_window(keys, date_col)), 1)
    return (
        df.withColumn("held_until", valid_to)
        .withColumn("held_until", least("held_until", end_date))
        .filter(col(date_col) <= col("held_until"))
        .withColumn("calendar_date", explode(sequence(date_col, "held_until")))
        .drop("held_until")
    )


def build_lag_map(
    df: DataFrame, date_col: str, value_col: str, lags: range
) -> DataFrame:
    """Return one row per date with ``lagged``, a map from each lag to the value that many days earlier."""
    shifted = df.withColumn("lag", explode(lit(list(lags)))).withColumn(
        date_col, date_add(date_col, "lag")
    )
    return shifted.groupBy(date_col).agg(
        map_from_entries(collect_list(struct("lag", value_col))).alias("lagged")
    )
