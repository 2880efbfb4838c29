"""Spatiotemporal conflict reports: heat map, episodes, escalation and spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tremorline.functions.dates import month_start
from tremorline.functions.geo import is_valid_coordinate
from tremorline.functions.grades import VIOLENT_TYPES
from tremorline.functions.numbers import total
from tremorline.operators.graphs import connected_components
from tremorline.operators.skew import SaltedRows
from tremorline.operators.timeline import (
    day_range_window,
    days_since_previous,
    with_run_start,
)
from tremorline.reports import facts
from tremorline.storage.workspace import materialize

EPISODE_GAP_DAYS = 3
ESCALATION_DAYS = 7
SPREAD_CELLS_PER_DEGREE = 4

# (row, column) offsets to half of a cell's neighbors. Edges are undirected, so symmetry covers the other half.
_FORWARD_NEIGHBORS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _has_location() -> Column:
    return col("location_name") != ""


def _event_totals() -> list[Column]:
    return [
        count("*").alias("events"),
        total("num_mentions").alias("mentions"),
        F.min("goldstein_scale").alias("worst_goldstein"),
    ]


def _merge_totals() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        F.sum("mentions").alias("mentions"),
        F.min("worst_goldstein").alias("worst_goldstein"),
    ]


def aggregate_by_grid_cell(raw: DataFrame) -> DataFrame:
    """Compute event count, mentions, minimum Goldstein score and most frequent type per month and one-degree cell."""
    keys = ["month_start", "cell_lat", "cell_lon"]
    events = facts.conflict_events(
        raw,
        floor("action_lat").cast("int").alias("cell_lat"),
        floor("action_lon").cast("int").alias("cell_lon"),
        "event_type",
        "num_mentions",
        "goldstein_scale",
        where=is_valid_coordinate("action_lat", "action_lon"),
    )
    most_frequent_type = F.min(struct(-col("events"), "event_type"))["event_type"]
    return (
        events.withColumn("month_start", month_start("event_date"))
        .groupBy(*keys, "event_type")
        .agg(*_event_totals())
        .groupBy(keys)
        .agg(*_merge_totals(), most_frequent_type.alias("main_type"))
    )


def find_episodes(raw: DataFrame) -> DataFrame:
    """Sessionize each location's events into episodes in which consecutive events are at most three days apart."""
    keys = ["location_name"]
    events = facts.conflict_events(
        raw, *keys, "num_mentions", "goldstein_scale", where=_has_location()
    )
    daily_totals = events.groupBy(*keys, "event_date").agg(*_event_totals())
    return (
        with_run_start(
            daily_totals,
            keys,
            "event_date",
            days_since_previous(keys, "event_date") <= EPISODE_GAP_DAYS,
        )
        .groupBy(*keys, col("run_start").alias("start_date"))
        .agg(
            F.max("event_date").alias("end_date"),
            count("*").alias("active_days"),
            *_merge_totals(),
        )
    )


def protest_escalation(raw: DataFrame) -> DataFrame:
    """For each protest, count violent events at the same location in the next seven days and identify the first.

    The lookahead is computed once per location and day, which avoids joining protests to individual violent events.
    """
    keys = ["location_name", "event_date"]
    is_protest = col("event_type") == "PROTEST"
    is_violent = col("event_type").isin(*VIOLENT_TYPES)
    is_relevant = _has_location() & (is_protest | is_violent)
    events = materialize(
        facts.conflict_events(raw, "location_name", "event_type", where=is_relevant)
    )
    violent_id = when(is_violent, col("global_event_id"))
    daily_counts = events.groupBy(keys).agg(
        count(violent_id).alias("violent"), F.min(violent_id).alias("lowest_id")
    )
    lookahead_window = day_range_window(
        ["location_name"], "event_date", 1, ESCALATION_DAYS
    )
    subsequent_violence = daily_counts.select(
        *keys,
        zeroifnull(F.sum("violent").over(lookahead_window)).alias("violent_events"),
        F.min(when(col("violent") > 0, struct("event_date", "lowest_id")))
        .over(lookahead_window)
        .alias("first"),
    )
    salted_protests = SaltedRows(events.filter(is_protest), keys, "global_event_id")
    return salted_protests.join(subsequent_violence).select(
        "global_event_id",
        *keys,
        "violent_events",
        col("first.lowest_id").alias("first_violent_id"),
        datediff("first.event_date", "event_date").alias("days_to_violence"),
    )


def find_spread_clusters(raw: DataFrame) -> DataFrame:
    """Assign each event to a cluster of events connected through adjacent grid cells and days.

    Events in the same cell on consecutive days always share a cluster, so each such run becomes one graph node.
    Each cell-day emits at most twelve edges, so the graph does not grow with the number of events in a cell.
    """
    cell_keys = ["grid_row", "grid_column"]
    cell_day_keys = [*cell_keys, "event_date"]
    events = facts.conflict_events(
        raw,
        floor(col("action_lat") * SPREAD_CELLS_PER_DEGREE).alias("grid_row"),
        _wrap_grid_column(floor(col("action_lon") * SPREAD_CELLS_PER_DEGREE)).alias(
            "grid_column"
        ),
        where=is_valid_coordinate("action_lat", "action_lon"),
    )
    events = materialize(events)
    cell_days = events.groupBy(cell_day_keys).agg(
        F.min("global_event_id").alias("lowest_id"), count("*").alias("events")
    )
    runs = with_run_start(
        cell_days,
        cell_keys,
        "event_date",
        days_since_previous(cell_keys, "event_date") == 1,
    )
    cell_days = materialize(
        runs.withColumn(
            "node", F.min("lowest_id").over(Window.partitionBy(*cell_keys, "run_start"))
        )
    )

    components = connected_components(_link_adjacent_runs(cell_days))
    cell_days = materialize(
        cell_days.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    clusters = cell_days.groupBy("component").agg(
        F.min("lowest_id").alias("cluster_id"),
        F.sum("events").alias("cluster_size"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    labeled_cell_days = SaltedRows(cell_days, ["component"], "lowest_id").join(clusters)
    labeled_events = SaltedRows(events, cell_day_keys, "global_event_id").join(
        labeled_cell_days
    )
    return labeled_events.select(
        "global_event_id", "cluster_id", "cluster_size", "first_date", "last_date"
    )


def _wrap_grid_column(grid_column: Column) -> Column:
    return pmod(grid_column, 360 * SPREAD_CELLS_PER_DEGREE)


def _link_adjacent_runs(cell_days: DataFrame) -> DataFrame:
    offset = col("step")
    neighbors = (
        cell_days.withColumn(
            "step", explode(lit([list(neighbor) for neighbor in _FORWARD_NEIGHBORS]))
        )
        .withColumn("days_later", explode(lit([-1, 0, 1])))
        .select(
            col("node").alias("source"),
            (col("grid_row") + offset[0]).alias("grid_row"),
            _wrap_grid_column(col("grid_column") + offset[1]).alias("grid_column"),
            date_add("event_date", "days_later").alias("event_date"),
        )
    )
    return neighbors.join(cell_days, ["grid_row", "grid_column", "event_date"]).select(
        "source", col("node").alias("target")
    )
