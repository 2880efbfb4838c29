"""External services and the API requests needed to load their data."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, replace, weekday, when

from tremorline.functions.dates import DateRange

# Values of the ``source`` column.
COMMODITIES_SOURCE = "FRED"
EXCHANGE_RATES_SOURCE = "FRANKFURTER"
ALERTS_SOURCE = "GDACS"
EARTHQUAKES_SOURCE = "USGS"
WEATHER_SOURCE = "OPEN_METEO"
ENERGY_SOURCE = "EIA"
COUNTRIES_SOURCE = "REST_COUNTRIES"
INDICATORS_SOURCE = "WORLD_BANK"

# Services that are queried once per watch list entry.
WATCH_LIST_SOURCES = (COMMODITIES_SOURCE, ENERGY_SOURCE, WEATHER_SOURCE)

# Economic indicator column names by request key, and the years to request.
INDICATOR_COLUMNS = {
    "NY.GDP.MKTP.CD": "gdp_usd",
    "NE.TRD.GNFS.ZS": "trade_pct_of_gdp",
    "NE.IMP.GNFS.ZS": "imports_pct_of_gdp",
}
INDICATOR_YEARS = ("2022", "2023")

# Currencies tracked against the US dollar.
CURRENCIES = ("EUR", "GBP", "JPY", "CNY", "RUB", "SAR", "TRY", "EGP", "INR", "BRL")

# Columns that identify a request. Retries, fallbacks and reruns can produce multiple responses per request.
REQUEST_KEY_COLUMNS = ("source", "request_key", "ds")


def build_series_requests(series: DataFrame) -> DataFrame:
    """Add the ``request_key`` used to fetch each tracked series."""
    return series.withColumn("request_key", col("series_id"))


def build_region_requests(regions: DataFrame) -> DataFrame:
    """Add the ``source`` and ``request_key`` used to fetch each monitored region."""
    return regions.withColumns(
        {"source": lit(WEATHER_SOURCE), "request_key": col("region_id")}
    )


def get_watch_list_keys(series: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the ``source`` and ``request_key`` of every watch list entry."""
    keys = ["source", "request_key"]
    return (
        build_series_requests(series)
        .select(keys)
        .unionByName(build_region_requests(regions).select(keys))
    )


def build_daily_requests(
    series: DataFrame, regions: DataFrame, dates: DateRange
) -> DataFrame:
    """Build one request per watch list entry and run date."""
    return get_watch_list_keys(series, regions).withColumn(
        "ds", explode(dates.calendar())
    )


def request_manifest(
    series: DataFrame, regions: DataFrame, dates: DateRange
) -> DataFrame:
    """Return all keyed requests for the run dates, with date ranges in the format each service expects.

    Energy requests start at the run date and have no end date. Indicators are requested only on Sundays.
    """
    is_energy = col("source") == ENERGY_SOURCE
    run_date = col("ds").cast("string")
    daily_requests = build_daily_requests(series, regions, dates).select(
        *REQUEST_KEY_COLUMNS,
        when(is_energy, replace(run_date, lit("-")))
        .otherwise(run_date)
        .alias("range_start"),
        when(~is_energy, run_date).alias("range_end"),
    )
    weekly_requests = (
        dates.to_frame(series.sparkSession, "ds")
        .filter(weekday("ds") == int(calendar.SUNDAY))
        .select(
            lit(INDICATORS_SOURCE).alias("source"),
            explode(lit(list(INDICATOR_COLUMNS))).alias("request_key"),
            "ds",
            lit(INDICATOR_YEARS[0]).alias("range_start"),
            lit(INDICATOR_YEARS[-1]).alias("range_end"),
        )
    )
    return daily_requests.unionByName(weekly_requests)
