"""Queries that read the feeds directly, without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorline import default_dates
from tremorline.functions.dates import DateRange
from tremorline.schemas import API_RESPONSES, MONITORED_REGIONS, TRACKED_SERIES
from tremorline.sources import countries, disasters, services, weather
from tremorline.storage.warehouse import read_tables


def request_manifest(
    spark: SparkSession, data_dir: str, dates: DateRange = default_dates.LANDED_RANGE
) -> DataFrame:
    """Return all keyed API requests needed to load a range of run dates."""
    return services.request_manifest(
        *read_tables(spark, data_dir, TRACKED_SERIES, MONITORED_REGIONS), dates
    )


def significant_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earthquakes in the landed responses with magnitude 5 or higher that occurred on their run date."""
    return disasters.significant_quakes(*read_tables(spark, data_dir, API_RESPONSES))


def indicator_latest_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed value of each economic indicator per country."""
    return countries.get_latest_indicators(*read_tables(spark, data_dir, API_RESPONSES))


def weather_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per region and day, for all days in the landed responses."""
    return weather.get_latest_readings(
        *read_tables(spark, data_dir, API_RESPONSES, MONITORED_REGIONS)
    )
