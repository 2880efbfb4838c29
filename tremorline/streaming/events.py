"""Streaming jobs for the news event feed.

All deliveries of an event have the same arrival timestamp, so deduplication only needs to check the partition
for its arrival date, no matter how late a duplicate is delivered.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from tremorline.functions.dates import utc_date
from tremorline.functions.grades import is_conflict
from tremorline.functions.numbers import total
from tremorline.functions.text import clean_code
from tremorline.plans.staging import stage_conflicts
from tremorline.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TRACKED_COUNTRIES,
    WORLD_EVENTS,
    TableSpec,
)
from tremorline.sources.events import extract_conflicts_by_arrival, get_hotspot_codes
from tremorline.storage.warehouse import distinct_values
from tremorline.storage.workspace import cached
from tremorline.streaming.runner import MicroBatch, StreamJob, with_batch_partition

WINDOW_DURATION = "6 hours"
SLIDE_DURATION = "1 hour"

STAGED_CONFLICTS = TableSpec(
    "live_conflict_events",
    {
        "event_id": STRING,
        "event_date": DATE,
        "event_code": STRING,
        "event_root_code": STRING,
        "event_type": STRING,
        "actor1_country": STRING,
        "actor1_name": STRING,
        "actor2_country": STRING,
        "actor2_name": STRING,
        "goldstein_scale": DOUBLE,
        "severity_abs": DOUBLE,
        "severity_level": STRING,
        "num_mentions": LONG,
        "num_sources": LONG,
        "num_articles": LONG,
        "avg_tone": DOUBLE,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "country_code": STRING,
        "location_name": STRING,
        "source_url": STRING,
        "ingested_at": TIMESTAMP,
        "pipeline_date": DATE,
    },
    ("pipeline_date",),
)

_METRIC_COLUMNS = {"events": LONG, "conflict_events": LONG, "conflict_mentions": LONG}

# State tables: IDs of events already counted, and hourly aggregates of each batch's new events.
HOTSPOT_EVENT_IDS = with_batch_partition(
    TableSpec(
        "hotspot_event_ids",
        {"globaleventid": LONG, "arrival_date": DATE},
        ("arrival_date",),
    )
)
HOTSPOT_HOURS = with_batch_partition(
    TableSpec(
        "hotspot_hours",
        {
            "country_code": STRING,
            "hour": TIMESTAMP,
            **_METRIC_COLUMNS,
            "arrival_date": DATE,
        },
        ("arrival_date",),
    )
)

HOTSPOT_WINDOWS = TableSpec(
    "hotspot_windows",
    {
        "country_code": STRING,
        "window_start": TIMESTAMP,
        **_METRIC_COLUMNS,
        "window_date": DATE,
    },
    ("window_date",),
)


def _filter_conflict_events(feed: DataFrame) -> DataFrame:
    return feed.filter(is_conflict("eventrootcode"))


def ingest_conflicts(batch: MicroBatch) -> None:
    """Stage and deduplicate the batch's hotspot conflict events, and append those not already stored."""
    events = stage_conflicts(
        extract_conflicts_by_arrival(batch.rows, batch.inputs.read(TRACKED_COUNTRIES))
    )
    with cached(events):
        pipeline_dates = distinct_values(events, "pipeline_date")
        if pipeline_dates:
            batch.warehouse.open(STAGED_CONFLICTS).append_missing(
                events.distinct(), ["event_id"], pipeline_dates
            )


def _select_arrival_columns(feed: DataFrame) -> DataFrame:
    columns = {
        "country_code": clean_code("actiongeo_countrycode"),
        "is_conflict": is_conflict("eventrootcode"),
        "arrival_date": utc_date("dateadded"),
    }
    return feed.withColumns(columns).select(
        "globaleventid", "dateadded", "nummentions", *columns
    )


def _aggregate_hourly(events: DataFrame) -> DataFrame:
    hour = window("dateadded", SLIDE_DURATION)["start"].alias("hour")
    return events.groupBy("arrival_date", "country_code", hour).agg(
        count("*").alias("events"),
        count_if("is_conflict").alias("conflict_events"),
        total(when(col("is_conflict"), col("nummentions"))).alias("conflict_mentions"),
    )


def _aggregate_sliding_windows(hourly_totals: DataFrame) -> DataFrame:
    return (
        hourly_totals.groupBy(
            "country_code",
            window("hour", WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
                "window_start"
            ),
        )
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        .withColumn("window_date", utc_date("window_start"))
    )


def update_hotspot_windows(batch: MicroBatch) -> None:
    """Aggregate new hotspot events by hour, then recompute the affected dates' sliding windows from stored totals."""
    hotspot_events = batch.rows.join(
        get_hotspot_codes(batch.inputs.read(TRACKED_COUNTRIES)),
        "country_code",
        "left_semi",
    )
    with cached(hotspot_events.distinct()) as events:
        arrival_dates = distinct_values(events, "arrival_date")
        if not arrival_dates:
            return
        seen_ids = (
            batch.warehouse.table(HOTSPOT_EVENT_IDS)
            .read(arrival_dates)
            .filter(col("batch_id") != batch.number)
        )
        new_events = events.join(seen_ids, "globaleventid", "left_anti")
        batch.add_to(HOTSPOT_HOURS, _aggregate_hourly(new_events))
        batch.add_to(HOTSPOT_EVENT_IDS, new_events)
    # A window containing an event starts on the event's arrival date or the day before.
    window_dates = {
        day - timedelta(offset) for day in arrival_dates for offset in (0, 1)
    }
    hourly_totals = batch.warehouse.table(HOTSPOT_HOURS).read(
        {day + timedelta(offset) for day in window_dates for offset in (0, 1)}
    )
    windows = _aggregate_sliding_windows(hourly_totals).filter(
        col("window_date").isin(sorted(window_dates))
    )
    batch.warehouse.open(HOTSPOT_WINDOWS).overwrite_partitions(windows)


CONFLICT_INGEST_JOB = StreamJob(
    "conflict-ingest",
    WORLD_EVENTS,
    (STAGED_CONFLICTS,),
    _filter_conflict_events,
    ingest_conflicts,
)
HOTSPOT_WINDOWS_JOB = StreamJob(
    "hotspot-windows",
    WORLD_EVENTS,
    (HOTSPOT_EVENT_IDS, HOTSPOT_HOURS, HOTSPOT_WINDOWS),
    _select_arrival_columns,
    update_hotspot_windows,
)
