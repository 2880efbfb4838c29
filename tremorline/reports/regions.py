"""Match events to their nearest producing region to identify the commodities at risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lower

from tremorline.functions.dates import week_start
from tremorline.functions.geo import is_valid_coordinate
from tremorline.functions.grades import VIOLENT_TYPES
from tremorline.functions.text import list_entries
from tremorline.operators.nearest import find_nearest_site
from tremorline.reports import facts
from tremorline.storage.workspace import materialize

REGION_RADIUS_KM = 300.0


def parse_commodities() -> Column:
    """Parse a region's manually maintained commodity list into distinct lowercase entries."""
    return list_entries(lower("commodities_affected"))


def with_nearest_region(
    points: DataFrame, keys: Sequence[str], regions: DataFrame
) -> DataFrame:
    """Add ``region_id``, ``commodities_affected`` and ``distance_km`` for the nearest region in the search radius."""
    sites = regions.select("region_id", "commodities_affected", "latitude", "longitude")
    matched = find_nearest_site(points, keys, sites, REGION_RADIUS_KM)
    return matched.select(
        *points.columns, "site.region_id", "site.commodities_affected", "distance_km"
    )


def compute_conflict_exposure(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate conflict events per commodity and week, using each event's nearest region in the search radius.

    Many events share coordinates, so the region lookup runs once per distinct coordinate pair.
    """
    coord_cols = ["latitude", "longitude"]
    events = facts.conflict_events(
        raw,
        col("action_lat").alias("latitude"),
        col("action_lon").alias("longitude"),
        col("event_type").isin(*VIOLENT_TYPES).alias("is_violent"),
        where=is_valid_coordinate("action_lat", "action_lon"),
    )
    grouped = events.groupBy(*coord_cols, week_start("event_date").alias("week_start"))
    weekly_counts = materialize(
        grouped.agg(count("*").alias("events"), count_if("is_violent").alias("violent"))
    )
    nearest_regions = with_nearest_region(
        weekly_counts.select(coord_cols).distinct(), coord_cols, regions
    )
    return (
        weekly_counts.join(nearest_regions, coord_cols)
        .withColumn("commodity", explode(parse_commodities()))
        .groupBy("commodity", "week_start")
        .agg(
            count_distinct("region_id").alias("regions"),
            F.sum("events").alias("events"),
            F.sum("violent").alias("violent_events"),
            F.min("distance_km").alias("nearest_km"),
        )
    )
