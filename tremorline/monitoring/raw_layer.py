"""Raw layer monitoring: load metrics, missed runs, data quality, freshness and source reconciliation."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tremorline.functions.dates import DateRange, period_date
from tremorline.functions.geo import is_valid_coordinate
from tremorline.functions.numbers import relative_change
from tremorline.operators.timeline import days_since_previous, date_ordered_window
from tremorline.reports import facts
from tremorline.schemas import (
    RAW_CONFLICTS,
    RAW_COUNTRIES,
    RAW_DISASTERS,
    RAW_ENERGY,
    RAW_PRICES,
    RAW_WEATHER,
    TableSpec,
)
from tremorline.sources import services
from tremorline.sources.events import extract_conflicts

# The entity identifier column of each raw table.
ENTITY_ID_COLUMNS = {
    RAW_CONFLICTS: "global_event_id",
    RAW_PRICES: "series_id",
    RAW_DISASTERS: "event_id",
    RAW_WEATHER: "region_id",
    RAW_ENERGY: "series_id",
    RAW_COUNTRIES: "country_code",
}


def load_metrics(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Compute the row count, distinct key count and latest ingestion time per raw table, feed and run date."""
    metrics = [
        df.groupBy(
            lit(spec.name).alias("table_name"),
            (col("source") if "source" in spec.columns else lit("ALL")).alias("feed"),
            "pipeline_date",
        ).agg(
            F.count("*").alias("row_count"),
            count_distinct(ENTITY_ID_COLUMNS[spec]).alias("distinct_keys"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        for spec, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, metrics)


def missed_run_dates(
    tables: Mapping[TableSpec, DataFrame], dates: DateRange
) -> DataFrame:
    """Find the contiguous ranges of run dates within ``dates`` for which each table has no rows."""
    table_dates = [
        df.select(lit(spec.name).alias("table_name"), "pipeline_date")
        for spec, df in tables.items()
    ]
    loaded_dates = (
        reduce(DataFrame.unionByName, table_dates)
        .filter(dates.contains("pipeline_date"))
        .distinct()
    )
    # Add sentinel dates just outside the range so leading gaps, trailing gaps and empty tables need no special case.
    bounds = (dates.first - timedelta(1), dates.last + timedelta(1))
    sentinels = loaded_dates.sparkSession.createDataFrame(
        [(spec.name, bound) for spec in tables for bound in bounds], loaded_dates.schema
    )
    next_date = lead("pipeline_date").over(
        date_ordered_window(["table_name"], "pipeline_date")
    )
    gaps = loaded_dates.unionByName(sentinels).select(
        "table_name",
        date_add("pipeline_date", 1).alias("first_date"),
        date_sub(next_date, 1).alias("last_date"),
        (datediff(next_date, "pipeline_date") - 1).alias("days"),
    )
    return gaps.filter(col("days") > 0)


def price_revisions(raw_prices: DataFrame) -> DataFrame:
    """Find prices loaded with more than one distinct value, with the relative change from first to final."""
    version = struct("ingested_at", "price_value")
    first_price = F.min(version)["price_value"]
    final_price = F.max(version)["price_value"]
    return (
        facts.get_valid_prices(raw_prices)
        .groupBy("series_id", "price_date")
        .agg(
            count_distinct("price_value").alias("versions"),
            first_price.alias("first_price"),
            final_price.alias("final_price"),
            relative_change(final_price, first_price).alias("revision"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(col("versions") > 1)
    )


def _count_rows_with_nulls(*columns: str) -> Column:
    return count_if(reduce(operator.or_, map(isnull, columns)))


def _count_duplicates(*key_columns: str) -> Column:
    return (
        F.count("*")
        - _count_rows_with_nulls(*key_columns)
        - count_distinct(*key_columns)
    )


def _build_checks() -> dict[TableSpec, dict[str, Column]]:
    """Build the aggregate expressions that count failing rows, keyed by table and check name."""
    is_invalid_weather = (col("temp_min_c") > col("temp_max_c")) | (
        col("precipitation_mm") < 0
    )
    return {
        RAW_CONFLICTS: {
            "dropped": _count_rows_with_nulls("event_date", "event_type"),
            "repeated": _count_duplicates("global_event_id"),
            "default_grade": _count_rows_with_nulls("goldstein_scale"),
            "implausible": count_if(~is_valid_coordinate("action_lat", "action_lon")),
        },
        RAW_PRICES: {
            "dropped": _count_rows_with_nulls("price_date", "price_value"),
            "repeated": _count_duplicates("series_id", "price_date"),
        },
        RAW_DISASTERS: {"dropped": _count_rows_with_nulls("event_id")},
        RAW_WEATHER: {
            "dropped": _count_rows_with_nulls("observation_date"),
            "repeated": _count_duplicates("region_id", "observation_date"),
            "default_grade": _count_rows_with_nulls("precipitation_mm", "wind_max_kmh"),
            "implausible": count_if(is_invalid_weather),
        },
        RAW_ENERGY: {"dropped": _count_rows_with_nulls("value")},
        RAW_COUNTRIES: {
            "dropped": _count_rows_with_nulls("country_code"),
            "default_grade": _count_rows_with_nulls("trade_pct_of_gdp"),
        },
    }


def run_quality_checks(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count implausible rows and rows that staging drops, double-counts or grades by default, in one scan per table."""
    checks = _build_checks()
    results = [
        df.agg(
            F.count("*").alias("total_rows"),
            *(count.alias(name) for name, count in checks[spec].items()),
        )
        .unpivot("total_rows", list(checks[spec]), "check_name", "failing_rows")
        .select(
            lit(spec.name).alias("table_name"),
            "check_name",
            "failing_rows",
            "total_rows",
        )
        for spec, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, results)


def compute_freshness(
    series: DataFrame,
    regions: DataFrame,
    prices: DataFrame,
    energy: DataFrame,
    weather: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute the observed day count, lag and longest gap for each watch list entry."""
    keys = ["source", "request_key"]

    def select_dates(
        df: DataFrame, source: str, key_column: str, day: Column
    ) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            col(key_column).alias("request_key"),
            day.alias("day"),
        )

    observed_dates = (
        select_dates(
            prices.filter(isnotnull("price_value")),
            services.COMMODITIES_SOURCE,
            "series_id",
            col("price_date"),
        )
        .union(
            select_dates(
                energy.filter(isnotnull("value")),
                services.ENERGY_SOURCE,
                "series_id",
                period_date("period"),
            )
        )
        .union(
            select_dates(
                weather, services.WEATHER_SOURCE, "region_id", col("observation_date")
            )
        )
        .filter(col("day") <= as_of)
        .distinct()
    )
    freshness_stats = (
        observed_dates.withColumn("gap", days_since_previous(keys, "day"))
        .groupBy(keys)
        .agg(
            F.count("*").alias("days"),
            F.max("day").alias("last_date"),
            F.max("gap").alias("longest_gap"),
        )
    )
    fetched_series = series.filter(
        col("source").isin(services.COMMODITIES_SOURCE, services.ENERGY_SOURCE)
    )
    watch_list = services.get_watch_list_keys(fetched_series, regions)
    return watch_list.join(freshness_stats, keys, "left").select(
        *keys,
        zeroifnull("days").alias("observed_days"),
        "last_date",
        datediff(lit(as_of), "last_date").alias("days_behind"),
        "longest_gap",
    )


def reconcile_conflicts(
    raw_conflicts: DataFrame, events: DataFrame, countries: DataFrame, dates: DateRange
) -> DataFrame:
    """Find events in ``dates`` missing from the raw table, withdrawn from the feed or with changed coverage metrics."""

    def select_coverage_metrics(df: DataFrame, alias: str) -> DataFrame:
        metric_columns = ["num_mentions", "num_sources", "num_articles", "avg_tone"]
        deduplicated = df.select("global_event_id", *metric_columns).dropDuplicates(
            ["global_event_id"]
        )
        return deduplicated.select(
            "global_event_id", struct(*metric_columns).alias(alias)
        )

    stored_metrics = select_coverage_metrics(
        raw_conflicts.filter(dates.contains("pipeline_date")), "stored"
    )
    feed_metrics = select_coverage_metrics(
        extract_conflicts(events, countries, dates), "feed"
    )
    finding = (
        when(isnull("stored"), "missing")
        .when(isnull("feed"), "withdrawn")
        .otherwise("changed")
    )
    return (
        stored_metrics.join(feed_metrics, "global_event_id", "full")
        .filter(~col("stored").eqNullSafe(col("feed")))
        .select(
            "global_event_id",
            finding.alias("finding"),
            col("stored.num_mentions").alias("stored_mentions"),
            col("feed.num_mentions").alias("feed_mentions"),
            col("stored.avg_tone").alias("stored_tone"),
            col("feed.avg_tone").alias("feed_tone"),
        )
    )
