"""Event-level disaster reports and proximity analyses, built from daily snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    split,
    transform,
    zeroifnull,
)

from tremorline.functions.dates import iso_time, rss_time
from tremorline.functions.geo import is_valid_coordinate
from tremorline.functions.grades import ALERT_SCORES, alert_score
from tremorline.functions.text import clean_code
from tremorline.operators.nearest import find_nearest_site
from tremorline.operators.pick import first_per_key, last_per_key
from tremorline.operators.skew import SaltedRows
from tremorline.operators.timeline import (
    day_range_window,
    date_ordered_window,
    with_run_start,
)
from tremorline.plans.staging import stage_disasters
from tremorline.reports import facts
from tremorline.reports.regions import with_nearest_region
from tremorline.sources import services
from tremorline.sources.countries import UNKNOWN_NAME
from tremorline.sources.disasters import UNKNOWN
from tremorline.storage.workspace import materialize

QUAKE_MATCH_RADIUS_KM = 100.0
QUAKE_MATCH_WINDOW = timedelta(minutes=60)
COMPARISON_WINDOW_DAYS = 7

_EVENT_KEYS = ["source", "event_id"]
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def _get_geolocated_disasters(raw_df: DataFrame) -> DataFrame:
    return facts.get_identified_disasters(raw_df).filter(
        is_valid_coordinate(*_COORDINATE_COLUMNS)
    )


def get_latest_state(raw_df: DataFrame) -> DataFrame:
    """Return each disaster's latest snapshot, with its first and last seen dates and number of days seen."""
    state_columns = ["event_type", "alert_level", "event_name", *_COORDINATE_COLUMNS]
    latest = last_per_key(
        stage_disasters(facts.get_identified_disasters(raw_df)),
        _EVENT_KEYS,
        ["pipeline_date", "ingested_at", *state_columns],
        first_seen=F.min("pipeline_date"),
        days_seen=count_distinct("pipeline_date"),
    )
    return latest.select(
        *_EVENT_KEYS,
        *state_columns,
        "first_seen",
        col("pipeline_date").alias("last_seen"),
        "days_seen",
    )


def get_daily_alert_scores(df: DataFrame) -> DataFrame:
    """Return the maximum ``score`` per ``pipeline_date`` for each alert with a known ID."""
    alerts = df.filter(
        (col("source") == services.ALERTS_SOURCE) & (col("event_id") != UNKNOWN)
    )
    return alerts.groupBy("event_id", "pipeline_date").agg(
        F.max(alert_score(clean_code("alert_level"))).alias("score")
    )


def build_alert_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each alert's score. Days without a snapshot do not end a period."""
    alert_keys = ["event_id"]
    is_unchanged = lag("score").over(
        date_ordered_window(alert_keys, "pipeline_date")
    ) == col("score")
    period_window = date_ordered_window(alert_keys, "valid_from")
    return (
        with_run_start(
            get_daily_alert_scores(raw_df), alert_keys, "pipeline_date", is_unchanged
        )
        .groupBy("event_id", col("run_start").alias("valid_from"), "score")
        .agg(F.max("pipeline_date").alias("last_seen"))
        .select(
            "event_id",
            "valid_from",
            lead("valid_from").over(period_window).alias("valid_to"),
            "last_seen",
            "score",
            lag("score").over(period_window).alias("previous_score"),
        )
    )


def country_days(raw_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Count open disasters and red alerts, and sum their scores (each at least 1), per country and run date.

    Reports without an ID are counted in ``unidentified_alerts`` and in the sum, but in neither of the other counts.
    The feeds have no country codes, so the join key is the country name: alerts list their countries, and a quake's
    location ends with one.
    """
    named_countries = countries.filter(col("country_name") != UNKNOWN_NAME)
    candidate_names = array_union(
        array(clean_code("country")), transform(split("country", ","), clean_code)
    )
    has_id = isnull("disaster.unidentified")
    return (
        stage_disasters(raw_df)
        .withColumn("name", explode(candidate_names))
        .join(
            named_countries.select(
                "country_code", clean_code("country_name").alias("name")
            ),
            "name",
        )
        .groupBy("country_code", "pipeline_date", facts.disaster_dedup_key())
        .agg(F.max("alert_severity_score").alias("score"))
        .groupBy("country_code", "pipeline_date")
        .agg(
            count_if(has_id).alias("open_disasters"),
            count_if(has_id & (col("score") == ALERT_SCORES["RED"])).alias(
                "red_alerts"
            ),
            count_if(~has_id).alias("unidentified_alerts"),
            F.sum(greatest("score", lit(1))).alias("alert_points"),
        )
    )


def find_nearest_region(raw_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Match each disaster's latest location to the nearest producing region in range and its commodities."""
    latest = last_per_key(
        _get_geolocated_disasters(raw_df),
        _EVENT_KEYS,
        ["pipeline_date", "ingested_at", *_COORDINATE_COLUMNS],
    )
    return with_nearest_region(
        latest.select(*_EVENT_KEYS, *_COORDINATE_COLUMNS), _EVENT_KEYS, regions
    )


def match_quakes_across_feeds(raw_df: DataFrame) -> DataFrame:
    """Match each earthquake alert to the nearby quake in the earthquake feed that is closest in time."""

    def get_earliest_reports(df: DataFrame, timestamp: Column) -> DataFrame:
        timestamped_df = (
            _get_geolocated_disasters(df)
            .withColumn("at", timestamp)
            .filter(isnotnull("at"))
        )
        return first_per_key(timestamped_df, ["event_id"], ["at", *_COORDINATE_COLUMNS])

    is_quake_alert = (col("source") == services.ALERTS_SOURCE) & (
        clean_code("event_type") == "EQ"
    )
    alerts = get_earliest_reports(raw_df.filter(is_quake_alert), rss_time("pub_date"))
    quakes = get_earliest_reports(
        raw_df.filter(col("source") == services.EARTHQUAKES_SOURCE),
        iso_time("pub_date"),
    )
    return find_nearest_site(
        alerts, ["event_id"], quakes, QUAKE_MATCH_RADIUS_KM, QUAKE_MATCH_WINDOW
    ).select(
        col("event_id").alias("alert_id"),
        col("at").alias("alert_at"),
        col("site.event_id").alias("quake_id"),
        col("site.at").alias("quake_at"),
        "distance_km",
    )


def count_nearby_conflicts(raw_df: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Count conflict events in each disaster's one-degree grid cell in the week before and after it was first seen."""
    cell_keys = ["cell_lat", "cell_lon"]
    cell_date_keys = [*cell_keys, "first_seen"]

    def to_grid_cell(*coordinates: str) -> list[Column]:
        return [
            floor(degrees).try_cast("int").alias(name)
            for degrees, name in zip(coordinates, cell_keys)
        ]

    first_snapshots = first_per_key(
        _get_geolocated_disasters(raw_df),
        _EVENT_KEYS,
        ["pipeline_date", "ingested_at", *_COORDINATE_COLUMNS],
    )
    disasters = materialize(
        first_snapshots.select(
            *_EVENT_KEYS,
            col("pipeline_date").alias("first_seen"),
            *to_grid_cell(*_COORDINATE_COLUMNS),
        )
    )
    geolocated_conflicts = conflicts.dropna(subset=["action_lat", "action_lon"])
    events = facts.conflict_events(
        geolocated_conflicts, *to_grid_cell("action_lat", "action_lon")
    )

    # Union the disaster dates into each cell's timeline as zero-event rows, so a window can sum the events around them.
    timeline = (
        events.withColumnRenamed("event_date", "first_seen")
        .unionByName(disasters.select(cell_date_keys), allowMissingColumns=True)
        .groupBy(cell_date_keys)
        .agg(
            count("global_event_id").alias("events"),
            bool_or(isnull("global_event_id")).alias("wanted"),
        )
    )
    window_frames = {
        "events_before": (-COMPARISON_WINDOW_DAYS, -1),
        "events_after": (1, COMPARISON_WINDOW_DAYS),
    }
    window_sums = {
        name: zeroifnull(
            F.sum("events").over(day_range_window(cell_keys, "first_seen", *frame))
        )
        for name, frame in window_frames.items()
    }
    nearby_counts = timeline.withColumns(window_sums).filter("wanted")
    return (
        SaltedRows(disasters, cell_date_keys, "event_id")
        .join(nearby_counts)
        .select(*disasters.columns, *window_frames)
    )
