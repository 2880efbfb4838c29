"""One-day-ahead forecasts of conflict event counts for each hotspot."""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    explode,
    greatest,
    lit,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from tremorline.functions.dates import DateRange
from tremorline.operators.regression import fit_ridge, predict
from tremorline.operators.timeline import day_range_window
from tremorline.reports import facts
from tremorline.sources.events import get_hotspot_codes
from tremorline.storage.workspace import materialize

# Trailing window lengths, in days, for the rolling mean count features.
LAG_DAYS = (1, 3, 7)
RIDGE_PENALTY = 10.0


def forecast_conflict_counts(
    raw: DataFrame, countries: DataFrame, training: DateRange, forecast: DateRange
) -> DataFrame:
    """Return the actual count, the country's training mean and the prediction per hotspot and day in ``forecast``.

    A single autoregressive model, pooled across countries, predicts each day's deviation from the country mean using
    recent deviations and weekend indicators. Deviations are scaled by the square root of the mean (Poisson noise)
    so that high-volume countries do not dominate the fit.
    """
    if forecast.first <= training.last:
        raise ValueError("the forecast must start after the training period")
    baseline = col("baseline")
    noise_scale = sqrt(col("baseline") + 1)
    level = baseline / noise_scale
    features = {
        "level": level,
        "weekend": level * _is_weekend(col("event_date")),
        "after_weekend": level * _is_weekend(date_sub("event_date", 1)),
    }
    for window_days in LAG_DAYS:
        rolling_mean = avg("seen").over(
            day_range_window(["country_code"], "event_date", -window_days, -1)
        )
        features[f"last_{window_days}"] = zeroifnull(
            (rolling_mean - baseline) / noise_scale
        )

    counts = _build_daily_counts(
        raw, countries, training, DateRange(training.first, forecast.last)
    )
    features_df = materialize(
        counts.withColumns(
            {**features, "target": (col("seen") - baseline) / noise_scale}
        )
    )
    weights = fit_ridge(
        features_df.filter(training.contains("event_date")),
        [],
        list(features),
        "target",
        RIDGE_PENALTY,
    )
    prediction = greatest(
        baseline + noise_scale * predict("weights", list(features)), lit(0.0)
    )
    return (
        features_df.filter(forecast.contains("event_date"))
        .withColumn("weights", weights.select("weights").scalar())
        .select(
            "country_code",
            col("event_date").alias("forecast_date"),
            col("count").alias("actual_events"),
            "baseline",
            prediction.alias("predicted_events"),
        )
    )


def _is_weekend(day: Column) -> Column:
    return (weekday(day) >= int(calendar.SATURDAY)).cast("double")


def _build_daily_counts(
    raw: DataFrame, countries: DataFrame, training: DateRange, full_range: DateRange
) -> DataFrame:
    """Return one row per hotspot and day, with its event ``count`` and the training mean as ``baseline``.

    ``seen`` equals ``count``, but is null on days with no events in any hotspot, which are assumed to be missed loads.
    """
    join_keys = ["country_code", "event_date"]
    counts = (
        facts.get_country_events(raw.filter(full_range.contains("event_date")))
        .groupBy(join_keys)
        .count()
    )
    was_loaded = F.sum("count").over(Window.partitionBy("event_date")) > 0
    training_count = when(training.contains("event_date"), col("count"))
    return (
        get_hotspot_codes(countries)
        .withColumn("event_date", explode(full_range.calendar()))
        .join(counts, join_keys, "left")
        .fillna(0, ["count"])
        .withColumn("seen", when(was_loaded, col("count")))
        .withColumn(
            "baseline", avg(training_count).over(Window.partitionBy("country_code"))
        )
    )
