"""Publish reports as warehouse tables for dashboards."""

from __future__ import annotations

from pyspark.sql.functions import col

from tremorline.concurrency import map_concurrently
from tremorline.functions.dates import DateRange
from tremorline.plans.loads import load_conflicts
from tremorline.reports import countries, overview
from tremorline.schemas import (
    DAILY_RAW_TABLES,
    DATE,
    DOUBLE,
    LONG,
    RAW_CONFLICTS,
    RAW_COUNTRIES,
    STRING,
    TableSpec,
)
from tremorline.storage.registry import register_table
from tremorline.storage.warehouse import Warehouse, distinct_values

COUNTRY_DAYS = TableSpec(
    "country_daily_conflict",
    {
        "country_code": STRING,
        "event_date": DATE,
        "events": LONG,
        "protests": LONG,
        "violent_events": LONG,
        "extreme_events": LONG,
        "mentions": LONG,
        "avg_goldstein": DOUBLE,
        "weighted_tone": DOUBLE,
    },
    ("event_date",),
)

DAILY_PANEL = TableSpec(
    "daily_disruption_panel",
    {
        "pipeline_date": DATE,
        "conflict_events": LONG,
        "extreme_events": LONG,
        "open_disasters": LONG,
        "red_alerts": LONG,
        "windy_regions": LONG,
        "energy_series": LONG,
        "avg_oil_price": DOUBLE,
    },
)

TRADE_EXPOSURE = TableSpec(
    "country_trade_exposure",
    {
        "country_code": STRING,
        "month_start": DATE,
        "trade_vulnerability": STRING,
        "own_events": LONG,
        "neighbor_events": LONG,
        "neighbors_in_conflict": LONG,
        "events_per_million": DOUBLE,
    },
)

# Run-date partitions that contain, or once contained, events from another date. Loads write each event to the
# partition for its event date, so mismatches only come from legacy data, and a full rebuild finds them all.
MISFILED_DAYS = TableSpec(
    "misfiled_event_dates", {"pipeline_date": DATE, "event_date": DATE}
)


def publish_country_days(raw_layer: Warehouse, warehouse: Warehouse) -> None:
    """Rebuild the country-day table from the full conflict table."""
    raw = raw_layer.read(RAW_CONFLICTS)
    table = warehouse.open(COUNTRY_DAYS)
    misfiled = (
        raw.filter("event_date != pipeline_date")
        .select(*MISFILED_DAYS.columns)
        .distinct()
    )
    warehouse.open(MISFILED_DAYS).append_missing(misfiled, misfiled.columns)
    table.replace(countries.country_days(raw), table.partitions())


def reload_and_refresh(
    inputs: Warehouse, warehouse: Warehouse, dates: DateRange
) -> None:
    """Reload the conflict table for the given run dates and incrementally refresh the affected country-days.

    Only partitions containing the affected event dates are read. If the job fails after the reload, a rerun detects
    the same stale dates. The country-day table is built in full if it does not exist yet.
    """
    raw_table = warehouse.open(RAW_CONFLICTS)
    report_table = warehouse.open(COUNTRY_DAYS)
    raw_table.create()
    if (
        not report_table.partitions()
        or not warehouse.table(MISFILED_DAYS).location.exists()
    ):
        publish_country_days(warehouse, warehouse)
    load_conflicts(inputs, warehouse, dates)

    misfiled = warehouse.read(MISFILED_DAYS)
    stale_dates = sorted(
        {
            *dates.days(),
            *distinct_values(
                misfiled.filter(dates.contains("pipeline_date")), "event_date"
            ),
        }
    )
    is_stale = col("event_date").isin(stale_dates)
    source_partitions = {
        *stale_dates,
        *distinct_values(misfiled.filter(is_stale), "pipeline_date"),
    }
    report_table.replace(
        countries.country_days(raw_table.read(source_partitions).filter(is_stale)),
        stale_dates,
    )


def publish_daily_panel(raw_layer: Warehouse, warehouse: Warehouse) -> None:
    """Rebuild the dashboard panel from the five daily raw tables."""
    warehouse.open(DAILY_PANEL).rewrite(
        overview.build_daily_panel(*map(raw_layer.read, DAILY_RAW_TABLES))
    )


def publish_trade_exposure(raw_layer: Warehouse, warehouse: Warehouse) -> None:
    """Rebuild the monthly table of trade dependence and conflict."""
    exposure = countries.compute_trade_exposure(
        raw_layer.read(RAW_CONFLICTS), raw_layer.read(RAW_COUNTRIES)
    )
    warehouse.open(TRADE_EXPOSURE).rewrite(exposure)


def publish_marts(warehouse: Warehouse) -> list[str]:
    """Build the three reporting tables concurrently, register them in the ``marts`` schema and return their names."""
    publishers = [publish_country_days, publish_trade_exposure, publish_daily_panel]
    map_concurrently(
        warehouse.spark, lambda publish: publish(warehouse, warehouse), publishers
    )
    return [
        register_table(warehouse, spec, "marts")
        for spec in (COUNTRY_DAYS, TRADE_EXPOSURE, DAILY_PANEL)
    ]
