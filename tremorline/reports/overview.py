"""Cross-feed reports: the daily dashboard panel and the country disruption index."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    rank,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tremorline.functions.grades import ALERT_SCORES
from tremorline.functions.text import fill_null
from tremorline.operators.timeline import day_range_window, date_ordered_window
from tremorline.plans.staging import (
    stage_conflicts,
    stage_disasters,
    stage_energy,
    stage_prices,
    stage_weather,
)
from tremorline.reports import facts
from tremorline.reports.disasters import country_days as disaster_country_days
from tremorline.reports.energy import compute_weekly_changes
from tremorline.reports.weather import flag_stressed_region_days
from tremorline.sources import services
from tremorline.storage.workspace import materialize

# Maximum points that each component can contribute to the disruption score.
INDEX_WEIGHTS = {
    "conflict": 40,
    "disaster": 20,
    "weather": 6,
    "world_weather": 4,
    "energy": 10,
    "price": 20,
}
INDEX_BASELINE_DAYS = 28

# Trade and imports, as a percentage of GDP, at which a country has 50% exposure to a global shock. These are also
# the defaults for countries with missing values.
TYPICAL_TRADE_PCT = 60.0
TYPICAL_IMPORTS_PCT = 30.0


def _full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle. Each must be unique on ``keys``."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def build_daily_panel(
    conflicts: DataFrame,
    prices: DataFrame,
    disasters: DataFrame,
    weather: DataFrame,
    energy: DataFrame,
) -> DataFrame:
    """Build one row per calendar day with summary metrics from the five staging views for that run date."""
    date_col = "pipeline_date"

    def count_distinct_keys(
        df: DataFrame, keys: Sequence[str], **conditions: Column
    ) -> DataFrame:
        """For each condition, count the distinct keys per day with at least one matching row."""
        flags = df.groupBy(date_col, *keys).agg(
            *(bool_or(cond).alias(name) for name, cond in conditions.items())
        )
        return flags.groupBy(date_col).agg(
            *(count_if(name).alias(name) for name in conditions)
        )

    match_all = lit(True)
    is_extreme = col("severity_level") == "EXTREME"
    is_red = col("alert_severity_score") == ALERT_SCORES["RED"]
    is_windy = col("wind_severity").isin("HIGH", "EXTREME")
    counts = [
        count_distinct_keys(
            stage_conflicts(conflicts),
            ["event_id"],
            conflict_events=match_all,
            extreme_events=is_extreme,
        ),
        count_distinct_keys(
            stage_disasters(disasters),
            ["source", "event_id"],
            open_disasters=match_all,
            red_alerts=is_red,
        ),
        count_distinct_keys(
            stage_weather(weather), ["region_id"], windy_regions=is_windy
        ),
        count_distinct_keys(
            stage_energy(energy), ["series_id"], energy_series=match_all
        ),
    ]
    latest_oil_price = F.max(
        when(col("price_category") == "OIL", struct("ingested_at", "price_value"))
    )
    daily_oil_prices = (
        stage_prices(prices)
        .groupBy(date_col, "series_id")
        .agg(latest_oil_price["price_value"].alias("price"))
        .groupBy(date_col)
        .agg(avg("price").alias("avg_oil_price"))
    )
    metrics = materialize(_full_outer_join_all([*counts, daily_oil_prices], [date_col]))
    date_spine = metrics.select(
        explode(sequence(F.min(date_col), F.max(date_col))).alias(date_col)
    )
    count_cols = [
        name for count_df in counts for name in count_df.columns if name != date_col
    ]
    return date_spine.join(metrics, date_col, "left").fillna(0, count_cols)


def disruption_index(
    conflicts: DataFrame,
    prices: DataFrame,
    disasters: DataFrame,
    weather: DataFrame,
    energy: DataFrame,
    countries: DataFrame,
    region_countries: DataFrame,
) -> DataFrame:
    """Compute each country's daily rank, score (0 to 100), points per component and ``observed`` components.

    Three components measure domestic pressure: conflict events weighted by impact, the alert scores of open
    disasters, and the share of producing regions with heavy rain or high wind. Three measure global pressure: the same
    share for all regions outside the ranked countries, and the mean absolute changes in energy values and in
    commodity prices. Global components are scaled by the country's import dependence, or trade dependence for prices.

    A component with pressure p contributes ``p / (p + baseline)`` of its weight, where the baseline is its mean over
    all countries and the observed days of the last four weeks. Baseline pressure therefore contributes half, and no
    component can dominate the others. When a feed has no data for a day, such as a weekend or a missed run, its
    component is forward-filled, defaulting to half if there is no earlier value.
    """
    keys = ["index_date", "country_code"]
    weather_pressure = materialize(
        _compute_weather_pressure(weather, region_countries, countries)
    )
    domestic_dfs = [
        _compute_conflict_pressure(conflicts),
        _compute_disaster_pressure(disasters, countries),
        weather_pressure,
    ]
    domestic_pressure = materialize(_full_outer_join_all(domestic_dfs, keys))
    daily_dfs = [
        weather_pressure.filter(isnull("country_code")).select(
            "index_date", col("weather").alias("world_weather")
        ),
        _compute_energy_pressure(energy),
        _compute_price_pressure(prices),
        _build_zero_pressure_days(conflicts, "pipeline_date", "conflict"),
        _build_zero_pressure_days(disasters, "pipeline_date", "disaster"),
        _build_zero_pressure_days(weather_pressure.dropna(), "index_date", "weather"),
    ]
    date_spine = domestic_pressure.agg(
        sequence(F.min("index_date"), F.max("index_date"))
    ).scalar()

    day_window = Window.partitionBy("index_date")
    history_window = date_ordered_window(["country_code"], "index_date")
    baseline_window = day_range_window(
        ["country_code"], "index_date", 1 - INDEX_BASELINE_DAYS, 0
    )
    pressures = {
        name: zeroifnull(name) + col(f"calm_{name}")
        for name in ("conflict", "disaster")
    }
    has_regions = count("weather").over(Window.partitionBy("country_code")) > 0
    pressures["weather"] = when(has_regions, col("weather")).otherwise(
        col("calm_weather")
    )
    shares = {
        f"{name}_share": when(
            isnotnull(name),
            _saturate(col(name), avg(f"mean_{name}").over(baseline_window)),
        )
        for name in INDEX_WEIGHTS
    }
    import_exposure = _saturate(
        fill_null("imports_pct_of_gdp", TYPICAL_IMPORTS_PCT), lit(TYPICAL_IMPORTS_PCT)
    )
    trade_exposure = _saturate(
        fill_null("trade_pct_of_gdp", TYPICAL_TRADE_PCT), lit(TYPICAL_TRADE_PCT)
    )
    exposure = {
        "world_weather": import_exposure,
        "energy": import_exposure,
        "price": trade_exposure,
    }
    points = {
        f"{name}_points": weight
        * exposure.get(name, 1)
        * fill_null(last(f"{name}_share", True).over(history_window), 0.5)
        for name, weight in INDEX_WEIGHTS.items()
    }
    observed = concat_ws(
        ",", *(when(isnotnull(name), name) for name in INDEX_WEIGHTS)
    ).alias("observed")
    return (
        countries.withColumn("calendar", date_spine)
        .withColumn("index_date", explode("calendar"))
        .join(domestic_pressure, keys, "left")
        .join(_full_outer_join_all(daily_dfs, ["index_date"]), "index_date", "left")
        .withColumns(pressures)
        .withColumns(
            {f"mean_{name}": avg(name).over(day_window) for name in INDEX_WEIGHTS}
        )
        .withColumns(shares)
        .withColumns(points)
        .withColumn("score", sum(map(col, points)))
        .select(
            *keys,
            rank().over(day_window.orderBy(desc("score"))).alias("rank"),
            "score",
            *points,
            observed,
        )
    )


def _build_zero_pressure_days(
    df: DataFrame, date_col: str, component: str
) -> DataFrame:
    """Return a feed's distinct dates with a default pressure of 0, used for countries absent from the feed that day."""
    return df.select(
        col(date_col).alias("index_date"), lit(0.0).alias(f"calm_{component}")
    ).distinct()


def _saturate(value: Column, half_saturation: Column) -> Column:
    """Scale ``value`` to 0 if null or non-positive, 0.5 at ``half_saturation``, and asymptotically to 1 above it."""
    return when(value > 0, value / (value + half_saturation)).otherwise(0.0)


def _compute_conflict_pressure(raw: DataFrame) -> DataFrame:
    """Sum event weights per country and day. Weights range from 1 (mild or unknown impact) to 10."""
    weight = greatest(-col("goldstein_scale"), lit(1.0))
    events = facts.get_country_events(raw, "goldstein_scale")
    return events.groupBy(col("event_date").alias("index_date"), "country_code").agg(
        F.sum(weight).alias("conflict")
    )


def _compute_disaster_pressure(raw: DataFrame, countries: DataFrame) -> DataFrame:
    daily_disasters = disaster_country_days(raw, countries).withColumnRenamed(
        "pipeline_date", "index_date"
    )
    return daily_disasters.select(
        "index_date", "country_code", col("alert_points").alias("disaster")
    )


def _compute_weather_pressure(
    raw: DataFrame, region_countries: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the share of stressed regions per country and day.

    Regions outside ``countries`` are grouped under a null country code.
    """
    return (
        flag_stressed_region_days(raw)
        .join(
            region_countries.join(countries, "country_code", "left_semi"),
            "region_id",
            "left",
        )
        .groupBy(col("observation_date").alias("index_date"), "country_code")
        .agg(avg("stressed").alias("weather"))
    )


def _compute_energy_pressure(raw: DataFrame) -> DataFrame:
    """Compute the mean absolute weekly change per day. Each change applies for seven days from its period end date."""
    return (
        compute_weekly_changes(raw)
        .groupBy("period_date")
        .agg(F.sum(F.abs("move")).alias("moved"), count("move").alias("series"))
        .withColumn(
            "index_date", explode(sequence("period_date", date_add("period_date", 6)))
        )
        .groupBy("index_date")
        .agg(try_divide(F.sum("moved"), F.sum("series")).alias("energy"))
    )


def _compute_price_pressure(raw: DataFrame) -> DataFrame:
    returns = facts.compute_price_returns(
        raw.filter(col("source") == services.COMMODITIES_SOURCE)
    )
    return returns.groupBy(col("price_date").alias("index_date")).agg(
        avg(F.abs("price_return")).alias("price")
    )
