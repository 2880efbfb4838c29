"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tremorline.functions.dates import utc_date
from tremorline.functions.numbers import total
from tremorline.functions.text import clean_code, null_if_empty, fill_null
from tremorline.operators.timeline import day_range_window
from tremorline.reports import facts
from tremorline.sources.countries import UNKNOWN_NAME

# 2^14 buckets give a standard error of 0.8%.
HLL_LOG_BUCKETS = 14

# Bounds the relative rank error of each quantile at 1/2000.
QUANTILE_ACCURACY = 2_000

# Enough counters to keep each actor's count error below 0.1% of the day's total appearances.
TRACKED_ACTORS = 10_000

# Allows for that error in both directions: actors with a 1% share are always included, and those under 0.5% never are.
FREQUENT_SHARE = 0.0075

ROLLING_DAYS = 28


def _hll_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LOG_BUCKETS)


def estimate_country_reach(events: DataFrame) -> DataFrame:
    """Count feed rows and estimate distinct articles, actors and locations, per country and worldwide."""
    distinct_columns = {
        "articles": "sourceurl",
        "actors": "actor1name",
        "places": "actiongeo_fullname",
    }
    country_code = null_if_empty(clean_code("actiongeo_countrycode"))
    country_events = events.withColumn(
        "country_code", fill_null(country_code, UNKNOWN_NAME)
    )
    country_sketches = country_events.groupBy("country_code").agg(
        count("*").alias("row_count"),
        *(_hll_sketch(column).alias(name) for name, column in distinct_columns.items()),
    )
    world_sketches = country_sketches.agg(
        lit("World").alias("country_code"),
        total("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in distinct_columns),
    )
    return country_sketches.unionByName(world_sketches).withColumns(
        {name: hll_sketch_estimate(name) for name in distinct_columns}
    )


def estimate_tone_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p05, p50 and p95 of tone and the p99 of mentions per country and event root code."""
    country_code = clean_code("actiongeo_countrycode")
    unique_events = facts.deduplicate_feed_events(
        events.filter((country_code != "") & isnotnull("eventrootcode")),
        country_code.alias("country_code"),
        col("eventrootcode").alias("event_root_code"),
        "avgtone",
        "nummentions",
    )
    tone_quantiles = percentile_approx("avgtone", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return unique_events.groupBy("country_code", "event_root_code").agg(
        count("*").alias("events"),
        tone_quantiles[0].alias("tone_p05"),
        tone_quantiles[1].alias("tone_p50"),
        tone_quantiles[2].alias("tone_p95"),
        percentile_approx("nummentions", 0.99, QUANTILE_ACCURACY).alias("mentions_p99"),
    )


def estimate_frequent_actors(events: DataFrame) -> DataFrame:
    """Return the actors that account for roughly 1% or more of the appearances on each arrival date."""
    exploded_actors = explode(array(clean_code("actor1name"), clean_code("actor2name")))
    top_actors = call_function(
        "approx_top_k", col("actor"), lit(int(2 / FREQUENT_SHARE)), lit(TRACKED_ACTORS)
    )
    return (
        events.select(
            utc_date("dateadded").alias("arrival_date"), exploded_actors.alias("actor")
        )
        .filter(col("actor") != "")
        .groupBy("arrival_date")
        .agg(top_actors.alias("leaders"), count("*").alias("day_total"))
        .select(
            "arrival_date", inline("leaders").alias("actor", "appearances"), "day_total"
        )
        .filter(col("appearances") >= col("day_total") * FREQUENT_SHARE)
    )


def estimate_rolling_locations(raw: DataFrame) -> DataFrame:
    """Count events and estimate distinct locations over a rolling 28-day window, per country and day."""
    rolling_window = day_range_window(
        ["country_code"], "event_date", 1 - ROLLING_DAYS, 0
    )
    return (
        facts.get_country_events(raw, "location_name")
        .groupBy("country_code", "event_date")
        .agg(count("*").alias("events"), _hll_sketch("location_name").alias("places"))
        .select(
            "country_code",
            "event_date",
            F.sum("events").over(rolling_window).alias("events"),
            hll_sketch_estimate(hll_union_agg("places").over(rolling_window)).alias(
                "locations"
            ),
        )
    )
