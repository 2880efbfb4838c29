"""Query entry points that run the models on a directory of tables. Each call fits its model."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorline import default_dates
from tremorline.functions.dates import DateRange
from tremorline.models import climate, conflict_forecast, coverage, price_response
from tremorline.schemas import (
    DAILY_RAW_TABLES,
    RAW_CONFLICTS,
    RAW_PRICES,
    RAW_WEATHER,
    TRACKED_COUNTRIES,
    WORLD_EVENTS,
)
from tremorline.storage.warehouse import read_tables


def event_coverage_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = default_dates.LAST_FEED_WEEK_START,
) -> DataFrame:
    """Predict the probability of wide coverage for each event added on or after ``cutoff``."""
    return coverage.score_coverage(*read_tables(spark, data_dir, WORLD_EVENTS), cutoff)


def conflict_count_forecast(
    spark: SparkSession,
    data_dir: str,
    training: DateRange = default_dates.EARLIER_MONTHS,
    dates: DateRange = default_dates.LAST_MONTH,
) -> DataFrame:
    """Forecast each hotspot's conflict count one day ahead."""
    tables = read_tables(spark, data_dir, RAW_CONFLICTS, TRACKED_COUNTRIES)
    return conflict_forecast.forecast_conflict_counts(*tables, training, dates)


def price_move_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = default_dates.LAST_MONTH.first
) -> DataFrame:
    """Predict each commodity's next price change from recent conflict intensity."""
    return price_response.forecast_returns(
        *read_tables(spark, data_dir, RAW_PRICES, RAW_CONFLICTS), cutoff
    )


def price_shock_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute large price moves to conflict, disasters, weather and supply."""
    return price_response.attribute_price_shocks(
        *read_tables(spark, data_dir, *DAILY_RAW_TABLES)
    )


def weather_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster producing regions by weather similarity."""
    return climate.cluster_regions(*read_tables(spark, data_dir, RAW_WEATHER))


def weather_gap_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = default_dates.LAST_MONTH.first
) -> DataFrame:
    """Impute mean temperatures for gaps and for a holdout period."""
    return climate.impute_mean_temperature(
        *read_tables(spark, data_dir, RAW_WEATHER), cutoff
    )
