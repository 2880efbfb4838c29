"""Query entry points that run the health reports on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorline import default_dates
from tremorline.functions.dates import DateRange
from tremorline.monitoring import feeds, raw_layer
from tremorline.schemas import (
    API_RESPONSES,
    DAILY_RAW_TABLES,
    MONITORED_REGIONS,
    RAW_CONFLICTS,
    RAW_ENERGY,
    RAW_PRICES,
    RAW_TABLES,
    RAW_WEATHER,
    TRACKED_COUNTRIES,
    TRACKED_SERIES,
    WORLD_EVENTS,
)
from tremorline.storage.warehouse import read_tables


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-attempt successes, successful retries and failures per service and run date."""
    return feeds.compute_reliability(*read_tables(spark, data_dir, API_RESPONSES))


def missing_observations(
    spark: SparkSession, data_dir: str, dates: DateRange = default_dates.LANDED_RANGE
) -> DataFrame:
    """List monitored series and regions with no rows for a run date, along with the reason."""
    tables = read_tables(
        spark, data_dir, API_RESPONSES, TRACKED_SERIES, MONITORED_REGIONS
    )
    return feeds.find_missing_observations(*tables, dates)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and first and last seen dates of each service's JSON fields."""
    return feeds.compute_field_drift(*read_tables(spark, data_dir, API_RESPONSES))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, distinct key count and latest ingestion time per raw table, feed and run date."""
    return raw_layer.load_metrics(
        dict(zip(RAW_TABLES, read_tables(spark, data_dir, *RAW_TABLES)))
    )


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that are dropped in staging, duplicated, assigned a default grade or implausible."""
    return raw_layer.run_quality_checks(
        dict(zip(RAW_TABLES, read_tables(spark, data_dir, *RAW_TABLES)))
    )


def series_freshness(
    spark: SparkSession, data_dir: str, as_of: date = default_dates.LOADED_RANGE.last
) -> DataFrame:
    """Report the lag and longest gap for each monitored series and region."""
    tables = read_tables(
        spark,
        data_dir,
        TRACKED_SERIES,
        MONITORED_REGIONS,
        RAW_PRICES,
        RAW_ENERGY,
        RAW_WEATHER,
    )
    return raw_layer.compute_freshness(*tables, as_of)


def conflict_reconciliation(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = default_dates.LANDED_AND_LOADED_RANGE,
) -> DataFrame:
    """Reconcile loaded conflict events against the current feed and return the discrepancies."""
    tables = read_tables(
        spark, data_dir, RAW_CONFLICTS, WORLD_EVENTS, TRACKED_COUNTRIES
    )
    return raw_layer.reconcile_conflicts(*tables, dates)


def missed_run_dates(
    spark: SparkSession, data_dir: str, dates: DateRange = default_dates.LOADED_RANGE
) -> DataFrame:
    """List the missing run date ranges to backfill for each daily raw table."""
    tables = dict(
        zip(DAILY_RAW_TABLES, read_tables(spark, data_dir, *DAILY_RAW_TABLES))
    )
    return raw_layer.missed_run_dates(tables, dates)


def hotspot_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflict events per country that the hotspot list selects, misses due to code formatting or omits."""
    return feeds.compute_hotspot_coverage(
        *read_tables(spark, data_dir, WORLD_EVENTS, TRACKED_COUNTRIES)
    )


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile conflict event arrival delays to help size the lookback window for reloads."""
    return feeds.compute_arrival_delays(
        *read_tables(spark, data_dir, WORLD_EVENTS, TRACKED_COUNTRIES)
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices that were revised between loads, with the size of each revision."""
    return raw_layer.price_revisions(*read_tables(spark, data_dir, RAW_PRICES))
