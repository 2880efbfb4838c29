"""Conflict reports by country: daily metrics, spikes, top events, regional rollups, neighbors and country pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tremorline.functions.dates import date_from_number, month_start, week_start
from tremorline.functions.grades import (
    VIOLENT_TYPES,
    is_conflict,
    is_extreme,
    trade_vulnerability,
)
from tremorline.functions.numbers import total
from tremorline.functions.text import clean_code, list_entries
from tremorline.operators.graphs import find_nearest_origin
from tremorline.operators.pick import row_fingerprint, top_n_per_key
from tremorline.operators.timeline import day_range_window
from tremorline.reports import facts
from tremorline.sources.countries import UNKNOWN_NAME
from tremorline.storage.warehouse import distinct_values
from tremorline.storage.workspace import materialize

BASELINE_DAYS = 28
SPIKE_FACTOR = 3
SPIKE_MIN_EVENTS = 3


def _aggregate_country_days(events: DataFrame) -> DataFrame:
    weight = when(
        isnotnull("avg_tone") & (col("num_mentions") > 0), col("num_mentions")
    )
    return events.groupBy("country_code", "event_date").agg(
        count("*").alias("events"),
        count_if(col("event_type") == "PROTEST").alias("protests"),
        count_if(col("event_type").isin(*VIOLENT_TYPES)).alias("violent_events"),
        count_if(is_extreme("goldstein_scale")).alias("extreme_events"),
        total("num_mentions").alias("mentions"),
        avg("goldstein_scale").alias("avg_goldstein"),
        (F.sum(weight * col("avg_tone")) / F.sum(weight)).alias("weighted_tone"),
    )


def country_days(raw_df: DataFrame) -> DataFrame:
    """Aggregate event counts by type and severity, mentions and mention-weighted tone per country and day.

    Exact duplicates count once. If a reload has left two versions of an event ID, both count.
    """
    metric_columns = ["event_type", "goldstein_scale", "num_mentions", "avg_tone"]
    return _aggregate_country_days(
        facts.get_country_events(
            raw_df, *metric_columns, row_fingerprint(raw_df.columns)
        )
    )


def find_spike_days(raw_df: DataFrame) -> DataFrame:
    """Find days when a country's event count is at least three times its mean over the previous four weeks."""
    daily_counts = materialize(
        facts.get_country_events(raw_df).groupBy("country_code", "event_date").count()
    )
    first_date = daily_counts.agg(F.min("event_date")).scalar()
    trailing_sum = F.sum("events").over(
        day_range_window(["country_code"], "event_date", -BASELINE_DAYS, -1)
    )
    events = col("events")
    baseline = col("before") / BASELINE_DAYS
    return (
        daily_counts.withColumnRenamed("count", "events")
        .withColumn("before", zeroifnull(trailing_sum))
        .filter(
            (events >= SPIKE_MIN_EVENTS)
            & (events * BASELINE_DAYS >= col("before") * SPIKE_FACTOR)
        )
        .filter(datediff("event_date", first_date) >= BASELINE_DAYS)
        .withColumns({"baseline": baseline, "ratio": try_divide(events, baseline)})
        .drop("before")
    )


def get_most_mentioned_events(raw_df: DataFrame, size: int = 10) -> DataFrame:
    """Return the ``size`` most mentioned events per country and week."""
    detail_columns = ["event_type", "num_mentions", "location_name", "source_url"]
    events = facts.get_country_events(raw_df, *detail_columns).withColumn(
        "week_start", week_start("event_date")
    )
    keys = ["country_code", "week_start"]
    top_events = top_n_per_key(
        events, keys, [desc_nulls_last("num_mentions"), "global_event_id"], size
    )
    return top_events.select(
        *keys, "place", "global_event_id", "event_date", *detail_columns
    )


def roll_up_by_region(raw_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up monthly totals at country, subregion, region and world level."""
    geo_columns = ["region", "subregion", "country_code"]
    # Pre-aggregate by location and month. This grain serves every level, so the rollup expands fewer rows.
    location_totals = (
        facts.conflict_events(
            raw_df, "country_code", "location_name", "goldstein_scale", "num_mentions"
        )
        .groupBy(
            month_start("event_date").alias("month_start"),
            "country_code",
            "location_name",
        )
        .agg(
            count("*").alias("events"),
            count_if(is_extreme("goldstein_scale")).alias("extreme_events"),
            total("num_mentions").alias("mentions"),
        )
        .join(countries.select(geo_columns), "country_code", "left")
        .fillna(UNKNOWN_NAME, geo_columns)
    )
    rollup_level = sum(grouping(column) for column in geo_columns)
    metrics = ["events", "extreme_events", "mentions"]
    grouping_sets = [
        ["month_start", *geo_columns[:depth]] for depth in range(len(geo_columns) + 1)
    ]
    return (
        location_totals.groupingSets(grouping_sets, "month_start", *geo_columns)
        .agg(
            lit(["country", "subregion", "region", "world"])[rollup_level].alias(
                "level"
            ),
            *(F.sum(metric).alias(metric) for metric in metrics),
            count_distinct("location_name").alias("locations"),
        )
        .fillna("ALL", geo_columns)
        .select("month_start", "level", *geo_columns, *metrics, "locations")
    )


def _neighbor_codes() -> Column:
    return list_entries(upper("borders"))


def compute_trade_exposure(raw_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Return trade vulnerability with domestic and neighboring conflict counts per country and month."""
    group_keys = [
        col("country_code").alias("area"),
        month_start("event_date").alias("month_start"),
    ]
    monthly_counts = materialize(
        facts.conflict_events(raw_df, "country_code").groupBy(group_keys).count()
    )
    months = lit(distinct_values(monthly_counts, "month_start")).cast("array<date>")
    is_domestic = col("area") == col("country_code")
    own_events = total(when(is_domestic, col("count")))
    return (
        countries.withColumn(
            "trade_vulnerability", trade_vulnerability("trade_pct_of_gdp")
        )
        .withColumn("month_start", explode(months))
        .withColumn(
            "area", explode(array_union(array("country_code"), _neighbor_codes()))
        )
        .join(monthly_counts, ["area", "month_start"], "left")
        .groupBy("country_code", "month_start", "trade_vulnerability", "population")
        .agg(
            own_events.alias("own_events"),
            total(when(~is_domestic, col("count"))).alias("neighbor_events"),
            count(when(~is_domestic, col("count"))).alias("neighbors_in_conflict"),
            when(col("population") > 0, own_events * 1e6 / col("population")).alias(
                "events_per_million"
            ),
        )
        .drop("population")
    )


def compute_pair_tension(events: DataFrame) -> DataFrame:
    """Compute weekly event counts, conflict counts and week-over-week conflict change per country pair."""
    country1 = clean_code("actor1countrycode")
    country2 = clean_code("actor2countrycode")
    pair_keys = ["country_a", "country_b"]
    bilateral_events = facts.deduplicate_feed_events(
        events.filter((country1 != "") & (country2 != "") & (country1 != country2)),
        least(country1, country2).alias("country_a"),
        greatest(country1, country2).alias("country_b"),
        week_start(date_from_number("sqldate")).alias("week_start"),
        is_conflict("eventrootcode").alias("is_conflict"),
        "goldsteinscale",
    )
    previous_week_count = F.max("conflict_events").over(
        day_range_window(pair_keys, "week_start", -7, -7)
    )
    return (
        bilateral_events.filter(isnotnull("week_start"))
        .groupBy(*pair_keys, "week_start")
        .agg(
            count("*").alias("events"),
            count_if("is_conflict").alias("conflict_events"),
            avg("goldsteinscale").alias("avg_goldstein"),
        )
        .withColumn(
            "conflict_change", col("conflict_events") - zeroifnull(previous_week_count)
        )
    )


def compute_border_distances(
    raw_df: DataFrame, countries: DataFrame, origins_per_day: int = 3
) -> DataFrame:
    """Count border crossings from each country to the nearest of each day's top countries by extreme events."""
    neighbor = explode_outer(_neighbor_codes())
    adjacency = countries.select(
        clean_code("country_code").alias("source"), neighbor.alias("target")
    )
    nodes = adjacency.select(explode(array("source", "target")).alias("country_code"))
    extreme_counts = facts.count_daily_extreme_events(raw_df).join(
        nodes, "country_code", "left_semi"
    )
    origins = top_n_per_key(
        extreme_counts,
        ["event_date"],
        [desc("extreme_events"), "country_code"],
        origins_per_day,
    )
    edges = adjacency.filter((col("source") != "") & isnotnull("target"))
    distances = find_nearest_origin(
        edges, origins.withColumnRenamed("country_code", "node"), ["event_date"]
    )
    return distances.withColumnsRenamed(
        {"node": "country_code", "origin": "origin_code"}
    )
