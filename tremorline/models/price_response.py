"""Model commodity price responses to disruption: forecast returns and attribute price shocks."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tremorline.operators.regression import fit_ridge
from tremorline.operators.timeline import day_range_window, date_ordered_window
from tremorline.plans.staging import stage_disasters
from tremorline.reports import facts
from tremorline.reports.energy import compute_weekly_changes
from tremorline.reports.weather import flag_stressed_region_days
from tremorline.sources import services
from tremorline.storage.workspace import materialize

# Shrinks each series' coefficients as much as adding ten typical days with no price response.
RIDGE_PENALTY = 10.0

# A move is attributed to a factor only if its coefficient is at least this many standard errors from zero.
SIGNIFICANCE_THRESHOLD = 3.0

SHOCK_FACTORS = ("conflict", "disaster", "weather", "supply")


def get_returns_with_signal_zscores(
    prices: DataFrame, signals: dict[str, DataFrame], is_baseline: Column
) -> DataFrame:
    """Compute commodity returns with one column per daily signal, summing its z-scores since the previous price.

    Each signal has one (day, level) row per day. Its mean and standard deviation are computed over the days matching
    ``is_baseline``, and a missing day contributes 0. Each sum ends on the day before the price date. Sums are
    differences of running totals, so they cover gaps of any length.
    """
    returns = materialize(
        facts.compute_price_returns(
            prices.filter(col("source") == services.COMMODITIES_SOURCE)
        )
    )
    signal_levels = reduce(
        DataFrame.unionByName,
        (
            df.toDF("day", "level").withColumn("signal", lit(name))
            for name, df in signals.items()
        ),
    )
    price_days = returns.select(col("price_date").alias("day")).distinct()
    date_spine = price_days.withColumn("signal", explode(lit(list(signals))))
    baseline = when(is_baseline, col("level"))
    signal_window = Window.partitionBy("signal")
    z_score = try_divide(
        col("level") - avg(baseline).over(signal_window),
        stddev_pop(baseline).over(signal_window),
    )
    running_totals = materialize(
        signal_levels.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("z_score", z_score)
        .withColumn(
            "before",
            F.sum("z_score").over(
                day_range_window(["signal"], "day", Window.unboundedPreceding, -1)
            ),
        )
        .groupBy(col("day").alias("price_date"))
        .agg(
            *(
                zeroifnull(F.max(when(col("signal") == name, col("before")))).alias(
                    name
                )
                for name in signals
            )
        )
    )
    series_window = date_ordered_window(["series_id"], "price_date")
    z_score_sums = {name: col(name) - lag(name).over(series_window) for name in signals}
    return (
        returns.join(running_totals, "price_date")
        .withColumns(z_score_sums)
        .filter(isnotnull("price_return"))
    )


def forecast_returns(
    prices: DataFrame, conflicts: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each commodity return on or after ``cutoff`` from the conflict intensity of the preceding days.

    Fits one coefficient per series on the returns before ``cutoff``. A series with no training data falls back to
    the mean coefficient of the other series.
    """
    signals = {"conflict": facts.compute_daily_intensity(conflicts)}
    returns = materialize(
        get_returns_with_signal_zscores(prices, signals, col("day") < cutoff)
    )
    is_training = col("price_date") < cutoff
    fits = fit_ridge(
        returns.filter(is_training),
        ["series_id"],
        ["conflict"],
        "price_return",
        RIDGE_PENALTY,
    )
    coefficients = fits.select("series_id", col("weights")[0].alias("response"))
    coefficient = coalesce(
        "response", coefficients.agg(avg("response")).scalar(), lit(0.0)
    )
    return (
        returns.filter(~is_training)
        .join(coefficients, "series_id", "left")
        .select(
            "series_id",
            "price_date",
            col("price_return").alias("actual_return"),
            (coefficient * col("conflict")).alias("predicted_return"),
        )
    )


def attribute_price_shocks(
    conflicts: DataFrame,
    prices: DataFrame,
    disasters: DataFrame,
    weather: DataFrame,
    energy: DataFrame,
) -> DataFrame:
    """Decompose each large commodity price move into four additive factor effects and a residual.

    Each series' returns are regressed on the conflict, disaster, weather and energy supply z-scores summed since
    its previous price. An effect is the coefficient times that sum, or 0 if the coefficient is not statistically
    significant. ``main_cause`` is the factor with the largest effect in the direction of the move, if any, and
    ``main_share`` is its fraction of the move. The decomposition shows association, not causation.
    """
    signals = {
        "conflict": facts.compute_daily_intensity(conflicts),
        "disaster": _sum_daily_alert_scores(disasters),
        "weather": flag_stressed_region_days(weather)
        .groupBy("observation_date")
        .avg("stressed"),
        "supply": compute_weekly_changes(energy).groupBy("period_date").avg("move"),
    }
    returns = materialize(get_returns_with_signal_zscores(prices, signals, lit(True)))
    fits = fit_ridge(
        returns, ["series_id"], SHOCK_FACTORS, "price_return", RIDGE_PENALTY
    )

    def compute_effect(index: int, factor: str) -> Column:
        coefficient = col("weights")[index]
        std_error = col("errors")[index]
        return when(
            F.abs(coefficient) >= SIGNIFICANCE_THRESHOLD * std_error,
            coefficient * col(factor),
        ).otherwise(0.0)

    price_return = col("price_return")
    effects = {
        f"{factor}_effect": compute_effect(index, factor)
        for index, factor in enumerate(SHOCK_FACTORS)
    }
    shares = [
        struct(
            (col(f"{c}_effect") / price_return).alias("share"), lit(c).alias("cause")
        )
        for c in SHOCK_FACTORS
    ]
    top_factor = greatest(*shares)
    return (
        facts.find_large_moves(returns)
        .join(fits, "series_id")
        .withColumns(effects)
        .withColumn("main", when(top_factor["share"] > 0, top_factor))
        .select(
            "series_id",
            "price_date",
            "price_return",
            "move_size",
            *effects,
            (price_return - sum(map(col, effects))).alias("unexplained"),
            col("main.cause").alias("main_cause"),
            col("main.share").alias("main_share"),
        )
    )


def _sum_daily_alert_scores(raw_disasters: DataFrame) -> DataFrame:
    """Sum the alert scores of active disasters per day."""
    grouped_events = stage_disasters(raw_disasters).groupBy(
        "pipeline_date", facts.disaster_dedup_key()
    )
    return (
        grouped_events.agg(F.max("alert_severity_score").alias("score"))
        .groupBy("pipeline_date")
        .sum("score")
    )
