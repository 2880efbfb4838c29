"""Query entry points that run reports on a directory of tables. Queries that write tables use a sandbox."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorline import default_dates
from tremorline.functions.dates import DateRange
from tremorline.reports import (
    actors,
    aftershocks,
    countries,
    disasters,
    energy,
    outlets,
    overview,
    prices,
    publishing,
    regions,
    sketches,
    supply,
    unrest,
    weather,
)
from tremorline.schemas import (
    MONITORED_REGIONS,
    RAW_CONFLICTS,
    RAW_COUNTRIES,
    RAW_DISASTERS,
    RAW_ENERGY,
    RAW_PRICES,
    RAW_TABLES,
    RAW_WEATHER,
    REGION_COUNTRIES,
    SERIES_COMMODITIES,
    TRACKED_COUNTRIES,
    WORLD_EVENTS,
)
from tremorline.storage.warehouse import Warehouse, read_tables


def country_daily_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting table of conflict metrics per country and day."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox()
    publishing.publish_country_days(inputs, sandbox)
    return sandbox.read(publishing.COUNTRY_DAYS)


def country_daily_refresh(
    spark: SparkSession, data_dir: str, dates: DateRange = default_dates.LANDED_RANGE
) -> DataFrame:
    """Return the country-day table after a reload and an incremental refresh of the affected dates."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox(RAW_CONFLICTS)
    publishing.publish_country_days(inputs, sandbox)
    publishing.reload_and_refresh(inputs, sandbox, dates)
    return sandbox.read(publishing.COUNTRY_DAYS)


def daily_disruption_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table with one row of metrics from all feeds per run date."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox()
    publishing.publish_daily_panel(inputs, sandbox)
    return sandbox.read(publishing.DAILY_PANEL)


def disruption_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries daily by a composite score across all feeds."""
    return overview.disruption_index(
        *read_tables(spark, data_dir, *RAW_TABLES, REGION_COUNTRIES)
    )


def conflict_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly conflict totals by country, subregion, region and world."""
    return countries.roll_up_by_region(
        *read_tables(spark, data_dir, RAW_CONFLICTS, RAW_COUNTRIES)
    )


def conflict_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a country's conflict count far exceeds its recent baseline."""
    return countries.find_spike_days(*read_tables(spark, data_dir, RAW_CONFLICTS))


def top_conflict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned conflict events per country and week."""
    return countries.get_most_mentioned_events(
        *read_tables(spark, data_dir, RAW_CONFLICTS)
    )


def country_pair_tension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly event and conflict metrics for each country pair."""
    return countries.compute_pair_tension(*read_tables(spark, data_dir, WORLD_EVENTS))


def country_trade_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's trade dependence with monthly conflict counts for it and its neighbors."""
    return countries.compute_trade_exposure(
        *read_tables(spark, data_dir, RAW_CONFLICTS, RAW_COUNTRIES)
    )


def border_shock_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the border crossings from each country to the nearest of each day's worst-hit countries."""
    return countries.compute_border_distances(
        *read_tables(spark, data_dir, RAW_CONFLICTS, RAW_COUNTRIES)
    )


def conflict_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conflict events by month and one-degree grid cell."""
    return unrest.aggregate_by_grid_cell(*read_tables(spark, data_dir, RAW_CONFLICTS))


def conflict_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of sustained unrest per location."""
    return unrest.find_episodes(*read_tables(spark, data_dir, RAW_CONFLICTS))


def protest_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and how soon violence followed each protest at the same location."""
    return unrest.protest_escalation(*read_tables(spark, data_dir, RAW_CONFLICTS))


def conflict_spread_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatiotemporal clusters of conflict events."""
    return unrest.find_spread_clusters(*read_tables(spark, data_dir, RAW_CONFLICTS))


def actor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score actors by the events that target them, directly and through other actors."""
    return actors.compute_influence_rank(*read_tables(spark, data_dir, WORLD_EVENTS))


def actor_conflict_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of actors linked by conflict events."""
    return actors.find_conflict_networks(*read_tables(spark, data_dir, RAW_CONFLICTS))


def news_outlet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each news outlet's conflict share and its tone relative to other outlets."""
    return outlets.build_outlet_profiles(*read_tables(spark, data_dir, WORLD_EVENTS))


def price_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, moving average and volatility for each price."""
    return prices.compute_returns_and_volatility(
        *read_tables(spark, data_dir, RAW_PRICES)
    )


def price_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill all price series on a shared daily calendar."""
    return prices.forward_fill_prices(*read_tables(spark, data_dir, RAW_PRICES))


def price_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly open, high, low, close, mean and drawdown per series."""
    return prices.summarize_monthly_prices(*read_tables(spark, data_dir, RAW_PRICES))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price indexes for oil, gas, other commodities and currencies."""
    return prices.compute_category_index(*read_tables(spark, data_dir, RAW_PRICES))


def commodity_local_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert commodity prices to the ten tracked currencies."""
    return prices.convert_to_local_prices(*read_tables(spark, data_dir, RAW_PRICES))


def price_shock_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak or trough price and the recovery time for each large commodity move."""
    return prices.compute_shock_recovery(*read_tables(spark, data_dir, RAW_PRICES))


def price_shock_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes around each hotspot's worst days of conflict."""
    return prices.run_shock_event_study(
        *read_tables(spark, data_dir, RAW_CONFLICTS, TRACKED_COUNTRIES, RAW_PRICES)
    )


def conflict_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' returns with conflict intensity at lags of up to a week."""
    return prices.compute_conflict_correlation(
        *read_tables(spark, data_dir, RAW_CONFLICTS, RAW_PRICES)
    )


def energy_latest_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date = default_dates.LAST_MONTH.first,
) -> DataFrame:
    """Return the latest value of each energy series with a freshness flag."""
    return energy.get_latest_period(
        *read_tables(spark, data_dir, RAW_ENERGY), start_date
    )


def energy_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly energy values with their revisions and changes."""
    return energy.weekly_change(*read_tables(spark, data_dir, RAW_ENERGY))


def weather_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of five or more consecutive dry days per region."""
    return weather.find_dry_spells(*read_tables(spark, data_dir, RAW_WEATHER))


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's maximum temperature against the region's previous thirty days."""
    return weather.compute_temperature_anomalies(
        *read_tables(spark, data_dir, RAW_WEATHER)
    )


def commodity_weather_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of each commodity's regions with heavy rain or high wind."""
    return weather.compute_commodity_stress(*read_tables(spark, data_dir, RAW_WEATHER))


def commodity_supply_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's weekly weather stress with its supply and price changes."""
    return supply.compute_supply_stress(
        *read_tables(
            spark, data_dir, RAW_WEATHER, RAW_ENERGY, RAW_PRICES, SERIES_COMMODITIES
        )
    )


def commodity_conflict_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly conflict events near the regions that produce each commodity."""
    return regions.compute_conflict_exposure(
        *read_tables(spark, data_dir, RAW_CONFLICTS, MONITORED_REGIONS)
    )


def country_daily_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open disasters and their alert levels per tracked country and run date."""
    return disasters.country_days(
        *read_tables(spark, data_dir, RAW_DISASTERS, RAW_COUNTRIES)
    )


def disaster_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each disaster."""
    return disasters.get_latest_state(*read_tables(spark, data_dir, RAW_DISASTERS))


def disaster_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each alert's level was unchanged."""
    return disasters.build_alert_history(*read_tables(spark, data_dir, RAW_DISASTERS))


def disaster_nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each disaster's nearest producing region within 300 km."""
    return disasters.find_nearest_region(
        *read_tables(spark, data_dir, RAW_DISASTERS, MONITORED_REGIONS)
    )


def quake_aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each significant earthquake to the mainshock of its sequence."""
    return aftershocks.find_aftershock_sequences(
        *read_tables(spark, data_dir, RAW_DISASTERS)
    )


def quake_cross_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match earthquake alerts to the same earthquake in the other feed."""
    return disasters.match_quakes_across_feeds(
        *read_tables(spark, data_dir, RAW_DISASTERS)
    )


def conflict_around_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nearby conflict events in the weeks before and after each disaster was first seen."""
    return disasters.count_nearby_conflicts(
        *read_tables(spark, data_dir, RAW_DISASTERS, RAW_CONFLICTS)
    )


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article, actor and location counts per country."""
    return sketches.estimate_country_reach(*read_tables(spark, data_dir, WORLD_EVENTS))


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tone and coverage quantiles per country and event type."""
    return sketches.estimate_tone_quantiles(*read_tables(spark, data_dir, WORLD_EVENTS))


def approx_frequent_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent actors per day with approximate counts."""
    return sketches.estimate_frequent_actors(
        *read_tables(spark, data_dir, WORLD_EVENTS)
    )


def approx_rolling_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct conflict locations per country over the trailing four weeks."""
    return sketches.estimate_rolling_locations(
        *read_tables(spark, data_dir, RAW_CONFLICTS)
    )
