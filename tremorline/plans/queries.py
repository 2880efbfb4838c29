"""Load jobs and staging views exposed as queries over a directory of tables.

The directory is never modified. Jobs that write run in a sandbox with copies of the tables they need, and the
query returns the result, so a job's effect can be previewed before it runs against the real warehouse.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from tremorline import default_dates, schemas
from tremorline.concurrency import map_concurrently
from tremorline.functions.dates import DateRange
from tremorline.plans import ingest, loads, maintenance, runs, staging
from tremorline.reports.publishing import DAILY_PANEL
from tremorline.schemas import (
    DAILY_RAW_TABLES,
    RAW_CONFLICTS,
    RAW_COUNTRIES,
    RAW_PRICES,
    RAW_WEATHER,
)
from tremorline.sources import services
from tremorline.sources.countries import UNKNOWN_NAME
from tremorline.storage.registry import CATALOG_LOCK
from tremorline.storage.warehouse import Warehouse, read_tables

logger = logging.getLogger(__name__)

_IMMEDIATE_RETRY = runs.RetryPolicy(delay=timedelta(0))


def stg_conflict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflict events with normalized codes and names and a severity level."""
    return staging.stage_conflicts(*read_tables(spark, data_dir, RAW_CONFLICTS))


def stg_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete price records, classified by category and type."""
    return staging.stage_prices(*read_tables(spark, data_dir, RAW_PRICES))


def stg_disaster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disasters with a normalized type and level and an alert score."""
    return staging.stage_disasters(*read_tables(spark, data_dir, schemas.RAW_DISASTERS))


def stg_weather_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather readings with a non-null date, adding the temperature range and rain and wind categories."""
    return staging.stage_weather(*read_tables(spark, data_dir, RAW_WEATHER))


def stg_energy_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy records with a non-null value, classified by metric type."""
    return staging.stage_energy(*read_tables(spark, data_dir, schemas.RAW_ENERGY))


def stg_country_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with GDP in billions and a trade dependency level."""
    return staging.stage_countries(*read_tables(spark, data_dir, RAW_COUNTRIES))


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six staging views and return their row counts."""
    return staging.build_staging(Warehouse(spark, data_dir))


def staging_catalog_views(
    spark: SparkSession,
    data_dir: str,
    run_date: date = default_dates.NEXT_DAILY_RUN,
    weekly_date: date = default_dates.NEXT_WEEKLY_RUN,
) -> DataFrame:
    """Compare the catalog's staging views from new sessions before and after a reload and daily and weekly runs."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox(*schemas.RAW_TABLES)

    def get_view_stats(view: str) -> tuple:
        return (
            spark.newSession()
            .table(view)
            .agg(F.count("*"), F.max("pipeline_date"))
            .first()
        )

    with CATALOG_LOCK:
        views = staging.register_staging(sandbox)
        before = map_concurrently(spark, get_view_stats, views)
        loads.load_conflicts(inputs, sandbox, DateRange.single(run_date - timedelta(1)))
        runs.run_daily(inputs, sandbox, run_date, _IMMEDIATE_RETRY)
        loads.load_countries(inputs, sandbox, weekly_date, force=True)
        after = map_concurrently(spark, get_view_stats, views)
    return spark.createDataFrame(
        [
            (view, old[0], new[0], old[1], new[1])
            for view, old, new in zip(views, before, after)
        ],
        "view_name string, rows_before long, rows_after long, latest_before date, latest_after date",
    )


def conflict_feed_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole event feed into a new raw table and return its staging view."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox()
    loads.load_conflicts(inputs, sandbox)
    return staging.stage_conflicts.publish(sandbox)


def conflict_load(
    spark: SparkSession, data_dir: str, run_date: date = default_dates.LOADED_RANGE.last
) -> DataFrame:
    """Return the conflict table after overwriting the ``run_date`` partition from the event feed."""
    inputs = Warehouse(spark, data_dir)
    report = loads.load_conflicts(
        inputs, inputs.sandbox(RAW_CONFLICTS), DateRange.single(run_date)
    )
    logger.info("%s now has %d rows", RAW_CONFLICTS.name, report.table_rows())
    return report.table.read()


def conflict_backfill(
    spark: SparkSession, data_dir: str, dates: DateRange = default_dates.LANDED_RANGE
) -> DataFrame:
    """Return the conflict table after backfilling a range of run dates in one job."""
    inputs = Warehouse(spark, data_dir)
    return loads.load_conflicts(
        inputs, inputs.sandbox(RAW_CONFLICTS), dates
    ).table.read()


def _append_and_read(load: loads.ResponseLoad, inputs: Warehouse) -> DataFrame:
    return load.append(inputs, inputs.sandbox(load.target)).table.read()


def price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table after appending all landed observations and exchange rates."""
    return _append_and_read(loads.PRICES, Warehouse(spark, data_dir))


def disaster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disaster table after appending all landed alerts and earthquakes."""
    return _append_and_read(loads.DISASTERS, Warehouse(spark, data_dir))


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather table after appending all landed readings."""
    return _append_and_read(loads.WEATHER, Warehouse(spark, data_dir))


def energy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy table after appending all landed records, including fallbacks."""
    return _append_and_read(loads.ENERGY, Warehouse(spark, data_dir))


def country_reference_load(
    spark: SparkSession, data_dir: str, run_date: date = default_dates.NEXT_WEEKLY_RUN
) -> DataFrame:
    """Return the country table after overwriting it with the ``run_date`` snapshot, even if incomplete."""
    inputs = Warehouse(spark, data_dir)
    return loads.load_countries(
        inputs, inputs.sandbox(RAW_COUNTRIES), run_date, force=True
    ).table.read()


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = default_dates.NEXT_DAILY_RUN
) -> DataFrame:
    """Run the five daily tasks for ``run_date`` and return the result of each."""
    inputs = Warehouse(spark, data_dir)
    reports = runs.run_daily(
        inputs, inputs.sandbox(*DAILY_RAW_TABLES), run_date, _IMMEDIATE_RETRY
    )
    counts = map_concurrently(
        spark, loads.LoadReport.table_rows, list(reports.values())
    )
    results = [
        (name, report.status, report.records, count)
        for (name, report), count in zip(reports.items(), counts)
    ]
    return spark.createDataFrame(
        results, "task string, status string, records long, table_rows long"
    )


def daily_run_restart(
    spark: SparkSession, data_dir: str, dates: DateRange = default_dates.LANDED_RANGE
) -> DataFrame:
    """Interrupt and restart a catch-up run to test recovery, returning row counts per table and run date.

    The failure is injected at the worst-case point: after prices are written but before the write is logged.
    """
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox()

    def fail_after_price_write(report: loads.LoadReport) -> None:
        if report.table.spec is RAW_PRICES:
            raise InterruptedError("stopped for the drill")

    with suppress(InterruptedError):
        runs.catch_up(
            inputs, sandbox, dates, _IMMEDIATE_RETRY, on_written=fail_after_price_write
        )
    runs.catch_up(inputs, sandbox, dates, _IMMEDIATE_RETRY)

    keys = ["table_name", "pipeline_date"]
    dfs = [
        sandbox.read(spec).withColumn("table_name", lit(spec.name)).select(keys)
        for spec in DAILY_RAW_TABLES
    ]
    counts = (
        reduce(DataFrame.unionByName, dfs)
        .groupBy(keys)
        .agg(F.count("*").alias("row_count"))
    )
    names = explode(lit([spec.name for spec in DAILY_RAW_TABLES]))
    return (
        dates.to_frame(spark, "pipeline_date")
        .withColumn("table_name", names)
        .join(counts, keys, "left")
        .fillna(0)
    )


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load for each landed week in date order, returning country table statistics after each run."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox(RAW_COUNTRIES)
    aggs = [
        F.max("pipeline_date"),
        F.count("*"),
        count_if(col("country_name") == UNKNOWN_NAME),
        *map(F.count, services.INDICATOR_COLUMNS.values()),
    ]
    results = []
    for run_date in runs.get_weekly_run_dates(inputs):
        report = runs.run_weekly(inputs, sandbox, run_date, _IMMEDIATE_RETRY)
        results.append(
            (run_date, report.status, *report.table.read().agg(*aggs).first())
        )
    return spark.createDataFrame(
        results,
        "run_date date, status string, snapshot_date date, table_rows long, unknown_countries long, "
        "with_gdp long, with_trade long, with_imports long",
    )


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that cannot be decoded and return them with their rejection reasons."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox()
    ingest.quarantine_responses(inputs, sandbox)
    return sandbox.read(ingest.RESPONSE_QUARANTINE)


def conflict_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event feed by ID and return one row per conflict event with its merge action."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox()
    sandbox.open(RAW_CONFLICTS).append(inputs.read(RAW_CONFLICTS).distinct())
    actions = maintenance.merge_conflicts(inputs, sandbox)
    merged = sandbox.read(RAW_CONFLICTS).join(actions, "global_event_id", "left")
    return merged.fillna({"merge_action": "kept"}).select(
        "global_event_id",
        "event_date",
        "event_type",
        "action_country",
        "num_mentions",
        "num_sources",
        "num_articles",
        "avg_tone",
        "pipeline_date",
        "merge_action",
    )


def price_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table after reloading the landed run dates from their latest successful responses."""
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox(RAW_PRICES)
    maintenance.replace_prices(inputs, sandbox)
    return sandbox.read(RAW_PRICES)


def weather_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather table deduplicated to one reading per region and day, with each reading's version count."""
    sandbox = Warehouse(spark, data_dir).sandbox(RAW_WEATHER)
    version_counts = maintenance.compact_weather(sandbox)
    keys = ["region_id", "observation_date"]
    compacted = sandbox.read(RAW_WEATHER).join(version_counts, keys, "left")
    return compacted.select(*keys, *schemas.WEATHER_MEASURES, "ingested_at", "versions")
