"""Weekly energy series reports, deduplicated across overlapping daily loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from tremorline.functions.numbers import relative_change
from tremorline.operators.pick import last_per_key
from tremorline.operators.timeline import day_range_window
from tremorline.reports import facts


def get_latest_period(raw_df: DataFrame, start_date: date) -> DataFrame:
    """Return the latest value of each series and whether its period is on or after ``start_date``."""
    latest = last_per_key(
        facts.get_valid_energy_rows(raw_df),
        ["series_id"],
        ["period_date", "ingested_at", "value"],
    )
    in_range = col("period_date") >= start_date
    return latest.select(
        "series_id", "period_date", "value", "ingested_at", in_range.alias("in_range")
    )


def weekly_change(raw_df: DataFrame) -> DataFrame:
    """Return the latest and first values, week-over-week change and four-week moving average per series and week."""
    versioned_value = struct("ingested_at", "value")
    previous_week_window = day_range_window(["series_id"], "period_date", -7, -7)
    four_week_window = day_range_window(["series_id"], "period_date", -27, 0)
    return (
        facts.get_valid_energy_rows(raw_df)
        .groupBy("series_id", "period_date")
        .agg(
            F.max(versioned_value)["value"].alias("metric_value"),
            F.min(versioned_value)["value"].alias("first_value"),
            (F.min("value") != F.max("value")).alias("revised"),
        )
        .withColumn(
            "weekly_change",
            col("metric_value") - F.max("metric_value").over(previous_week_window),
        )
        .withColumn("four_week_avg", avg("metric_value").over(four_week_window))
    )


def compute_weekly_changes(raw_df: DataFrame) -> DataFrame:
    """Compute each series' relative week-over-week change (``move``), which is comparable across units."""
    change_rate = relative_change(
        "metric_value", col("metric_value") - col("weekly_change")
    )
    return weekly_change(raw_df).select(
        "series_id", "period_date", change_rate.alias("move")
    )
