"""Reports on weather risks to production: drought, heat, heavy rain and wind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    stddev_samp,
    try_divide,
    when,
)

from tremorline.functions.dates import week_start
from tremorline.functions.grades import HEAVY_RAIN_MM, HIGH_WIND_KMH
from tremorline.operators.timeline import (
    day_range_window,
    days_since_previous,
    date_ordered_window,
    with_run_start,
)
from tremorline.reports import facts
from tremorline.reports.regions import parse_commodities

MIN_DRY_DAYS = 5
BASELINE_DAYS = 30
MIN_BASELINE_READINGS = 20

_REGION_KEYS = ["region_id"]
_DATE_COLUMN = "observation_date"


def _is_heavy_rain() -> Column:
    """Check for heavy rain. Unlike the staging classification, null precipitation does not count as heavy rain."""
    return col("precipitation_mm") >= HEAVY_RAIN_MM


def _is_high_wind() -> Column:
    return col("wind_max_kmh") > HIGH_WIND_KMH


def flag_stressed_region_days(raw: DataFrame) -> DataFrame:
    """Return a ``stressed`` flag per region and day: 1 if any row shows heavy rain or high wind, otherwise 0."""
    stressed = F.max(when(_is_heavy_rain() | _is_high_wind(), 1).otherwise(0))
    return (
        raw.filter(isnotnull(_DATE_COLUMN))
        .groupBy(*_REGION_KEYS, _DATE_COLUMN)
        .agg(stressed.alias("stressed"))
    )


def find_dry_spells(raw: DataFrame) -> DataFrame:
    """Find runs of at least five consecutive dry days per region and flag those that are ongoing."""
    dry_days = (
        facts.get_daily_readings(raw, ["precipitation_mm"])
        .withColumn(
            "is_last",
            lead(_DATE_COLUMN)
            .over(date_ordered_window(_REGION_KEYS, _DATE_COLUMN))
            .isNull(),
        )
        .filter(col("precipitation_mm") == 0)
    )
    return (
        with_run_start(
            dry_days,
            _REGION_KEYS,
            _DATE_COLUMN,
            days_since_previous(_REGION_KEYS, _DATE_COLUMN) == 1,
        )
        .groupBy(*_REGION_KEYS, col("run_start").alias("start_date"))
        .agg(
            F.max(_DATE_COLUMN).alias("end_date"),
            count("*").cast("int").alias("dry_days"),
            bool_or("is_last").alias("is_open"),
        )
        .filter(col("dry_days") >= MIN_DRY_DAYS)
    )


def compute_temperature_anomalies(raw: DataFrame) -> DataFrame:
    """Compute the z-score of each daily maximum temperature against the region's preceding 30 days."""
    window = day_range_window(_REGION_KEYS, _DATE_COLUMN, -BASELINE_DAYS, -1)
    max_temp = col("temp_max_c")
    reading_count = count(max_temp).over(window)
    mean = when(reading_count >= MIN_BASELINE_READINGS, avg(max_temp).over(window))
    stddev = when(
        F.min(max_temp).over(window) < F.max(max_temp).over(window),
        stddev_samp(max_temp).over(window),
    )
    return (
        facts.get_daily_readings(raw, ["temp_max_c"])
        .withColumns(
            {"baseline_days": reading_count, "baseline_mean": mean, "spread": stddev}
        )
        .withColumn("z_score", try_divide(max_temp - col("baseline_mean"), "spread"))
        .drop("spread")
    )


def compute_commodity_stress(raw: DataFrame) -> DataFrame:
    """Count the producing regions with heavy rain or high wind per commodity and week."""
    region_weeks = (
        raw.filter(isnotnull(_DATE_COLUMN))
        .groupBy(
            "region_id",
            "commodities_affected",
            week_start(_DATE_COLUMN).alias("week_start"),
        )
        .agg(
            bool_or(_is_heavy_rain()).alias("rain"),
            bool_or(_is_high_wind()).alias("wind"),
        )
    )
    # A region's commodity list may change mid-week, so aggregate by region first to avoid double counting.
    return (
        region_weeks.withColumn("commodity", explode(parse_commodities()))
        .groupBy("commodity", "week_start", "region_id")
        .agg(bool_or("rain").alias("rain"), bool_or("wind").alias("wind"))
        .groupBy("commodity", "week_start")
        .agg(
            count("*").alias("regions"),
            count_if("rain").alias("rain_regions"),
            count_if("wind").alias("wind_regions"),
            (count_if(col("rain") | col("wind")) / count("*")).alias("stressed_share"),
        )
    )
