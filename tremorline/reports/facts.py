"""Cleaned and deduplicated fact DataFrames built from the raw tables.

Raw tables contain duplicate deliveries, reruns and revisions. Reports and models share these definitions so that
events, prices and weekly values are counted consistently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    sqrt,
    struct,
    try_divide,
    when,
)

from tremorline.functions.dates import period_date
from tremorline.functions.grades import is_extreme
from tremorline.functions.numbers import relative_change
from tremorline.functions.text import clean_code, null_if_empty
from tremorline.operators.pick import last_per_key
from tremorline.operators.timeline import days_since_previous, date_ordered_window
from tremorline.sources.disasters import PLACEHOLDER_IDS

# Minimum absolute return of a large move, as a multiple of the series' root mean square (RMS) return.
LARGE_MOVE_THRESHOLD = 2.0


def get_valid_conflicts(raw: DataFrame) -> DataFrame:
    """Return conflict rows with a date and an event type, including duplicates.

    Adds ``country_code`` (null if blank) and ``location_name``.
    """
    valid_rows = raw.filter(isnotnull("event_date") & isnotnull("event_type"))
    return valid_rows.withColumns(
        {
            "country_code": null_if_empty(clean_code("action_country")),
            "location_name": col("action_location_name"),
        }
    )


def conflict_events(
    raw: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return deduplicated conflict events with their ID, date and ``columns`` from ``get_valid_conflicts``.

    Rows with the same ID are duplicates, so only the requested columns need to be read and shuffled.
    """
    valid_rows = (
        get_valid_conflicts(raw)
        if where is None
        else get_valid_conflicts(raw).filter(where)
    )
    return valid_rows.select("global_event_id", "event_date", *columns).distinct()


def get_country_events(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated conflict events that have a ``country_code``."""
    return conflict_events(
        raw, "country_code", *columns, where=clean_code("action_country") != ""
    )


def count_daily_extreme_events(raw: DataFrame) -> DataFrame:
    """Count ``extreme_events`` per country and day, omitting days with none."""
    events = get_country_events(raw.filter(is_extreme("goldstein_scale")))
    return events.groupBy("country_code", "event_date").agg(
        count("*").alias("extreme_events")
    )


def compute_daily_intensity(raw: DataFrame) -> DataFrame:
    """Compute ``intensity``, the global conflict event count per ``event_date``, omitting days with no events."""
    return conflict_events(raw).groupBy("event_date").agg(count("*").alias("intensity"))


def deduplicate_feed_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct feed events with their ID and ``columns``."""
    return events.select("globaleventid", *columns).distinct()


def get_valid_prices(raw: DataFrame) -> DataFrame:
    """Return price rows with a non-null date and value, including revisions."""
    return raw.filter(isnotnull("price_date") & isnotnull("price_value"))


def get_daily_prices(raw: DataFrame) -> DataFrame:
    """Return the latest ingested ``price_value`` per series and day, breaking ties by highest price."""
    latest = last_per_key(
        get_valid_prices(raw),
        ["series_id", "price_date"],
        ["ingested_at", "price_value"],
    )
    return latest.drop("ingested_at")


def compute_price_returns(raw: DataFrame) -> DataFrame:
    """Return daily prices with ``price_return`` and ``gap_days`` relative to the series' previous price."""
    previous_price = lag("price_value").over(
        date_ordered_window(["series_id"], "price_date")
    )
    return get_daily_prices(raw).withColumns(
        {
            "price_return": relative_change("price_value", previous_price),
            "gap_days": days_since_previous(["series_id"], "price_date"),
        }
    )


def get_valid_energy_rows(raw: DataFrame) -> DataFrame:
    """Return energy rows with a non-null value and a parseable ``period_date``, including revisions."""
    parsed = raw.filter(isnotnull("value")).withColumn(
        "period_date", period_date("period")
    )
    return parsed.filter(isnotnull("period_date"))


def get_daily_readings(
    raw: DataFrame, measures: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ingested weather row with no null ``measures`` per region and day.

    Ties are broken by the highest values.
    """
    valid_rows = raw.dropna(subset=["observation_date", *measures])
    latest = last_per_key(
        valid_rows,
        ["region_id", "observation_date"],
        ["ingested_at", *measures, *optional],
    )
    return latest.drop("ingested_at")


def get_identified_disasters(raw: DataFrame) -> DataFrame:
    """Return disaster rows whose ID identifies a single event, excluding placeholder IDs."""
    return raw.filter(~col("event_id").isin(*PLACEHOLDER_IDS))


def disaster_dedup_key() -> Column:
    """Build the key that deduplicates disasters within a day: source and ID, plus event details for placeholder IDs."""
    event_details = struct("event_name", "pub_date", "latitude", "longitude")
    fallback_key = when(col("event_id").isin(*PLACEHOLDER_IDS), event_details).alias(
        "unidentified"
    )
    return struct("source", "event_id", fallback_key).alias("disaster")


def find_large_moves(returns: DataFrame) -> DataFrame:
    """Filter to large price moves, adding ``move_size``: the absolute return divided by the series' RMS return."""
    rms_return = sqrt(
        avg(F.pow("price_return", 2)).over(Window.partitionBy("series_id"))
    )
    normalized = returns.withColumn(
        "move_size", try_divide(F.abs("price_return"), rms_return)
    )
    return normalized.filter(col("move_size") >= LARGE_MOVE_THRESHOLD)
