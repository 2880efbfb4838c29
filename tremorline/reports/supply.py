"""Weekly commodity summary: weather stress in producing regions, supply changes and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, log1p

from tremorline.functions.dates import week_start
from tremorline.reports import facts
from tremorline.reports.energy import compute_weekly_changes
from tremorline.reports.weather import compute_commodity_stress

_KEYS = ["commodity", "week_start"]


def compute_supply_stress(
    weather: DataFrame,
    energy: DataFrame,
    prices: DataFrame,
    series_commodities: DataFrame,
) -> DataFrame:
    """Compute the share of weather-stressed regions and the supply and price changes per commodity and week.

    ``series_commodities`` maps each ``series_id`` to a ``commodity``; unmapped series are excluded. Each change is
    the geometric mean across the series observed that week, so it is independent of their units. A null change
    means there were no observations, which is not the same as zero change.
    """
    stress = compute_commodity_stress(weather).select(
        *_KEYS, "regions", "stressed_share"
    )
    returns = facts.compute_price_returns(prices).select(
        "series_id", "price_date", "price_return"
    )
    return (
        stress.join(
            _aggregate_weekly_change(
                compute_weekly_changes(energy), series_commodities, "supply"
            ),
            _KEYS,
            "full",
        )
        .join(
            _aggregate_weekly_change(returns, series_commodities, "price"),
            _KEYS,
            "full",
        )
        .fillna(0, ["regions", "supply_series", "price_series"])
    )


def _aggregate_weekly_change(
    changes: DataFrame, series_commodities: DataFrame, prefix: str
) -> DataFrame:
    """Aggregate (series, date, relative change) rows by commodity and week. Partial aggregation handles skew."""
    weekly_growth = (
        changes.toDF("series_id", "day", "move")
        .filter(col("move") > -1)
        .groupBy("series_id", week_start("day").alias("week_start"))
        .agg(F.sum(log1p("move")).alias("growth"))
    )
    return (
        weekly_growth.join(
            series_commodities.select("series_id", "commodity").dropna(), "series_id"
        )
        .groupBy(*_KEYS)
        .agg(
            count("*").alias(f"{prefix}_series"),
            expm1(avg("growth")).alias(f"{prefix}_change"),
        )
    )
