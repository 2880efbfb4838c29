"""Link aftershocks to their mainshocks without a pairwise comparison of the quakes in a swarm.

Quakes are indexed on a spatiotemporal grid, and each is compared only with the strongest few in each nearby cell. If
one qualifies as its parent, no other quake in that cell can rank higher. Otherwise the cell is recursively subdivided
and the strongest quake of each child is checked. Cells that are out of range or cannot improve on the best parent so
far are pruned.
"""

from __future__ import annotations

import itertools
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tremorline.functions.dates import iso_time
from tremorline.functions.geo import (
    to_cartesian_km,
    great_circle_km,
    is_valid_coordinate,
)
from tremorline.functions.numbers import decimal_number
from tremorline.operators.graphs import find_tree_roots
from tremorline.operators.pick import last_per_key, top_n_per_key
from tremorline.reports import facts
from tremorline.sources import services
from tremorline.sources.disasters import SIGNIFICANT_MAGNITUDE
from tremorline.storage.workspace import materialize

AFTERSHOCK_KM = 100.0
AFTERSHOCK_MICROS = timedelta(hours=168) // timedelta(microseconds=1)

# The parent is almost always among this many of a top-level cell's strongest quakes, however dense the cell is.
TOP_QUAKES_PER_CELL = 64

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "t")
# At this level a cell is millimetres wide and spans less than a microsecond. Deeper levels split by event ID hash.
_FINEST_LEVEL = 14


def find_aftershock_sequences(
    raw_df: DataFrame, leaders_per_cell: int = TOP_QUAKES_PER_CELL
) -> DataFrame:
    """Return each significant quake with its parent, mainshock (the root of its parent chain) and sequence size.

    The parent is the strongest earlier quake within a week and 100 km that is at least as strong; ties are broken by
    earliest time, then by smallest ID.
    """
    quakes = materialize(_get_significant_quakes(raw_df))
    with_parents = materialize(
        quakes.join(_find_parents(quakes, leaders_per_cell), "event_id", "left")
    )
    mainshocks = find_tree_roots(
        with_parents.selectExpr("event_id AS node", "parent_id AS parent")
    ).toDF("event_id", "main_id")
    sequence_sizes = materialize(
        mainshocks.groupBy("main_id").agg(count("*").alias("sequence_size"))
    )
    sequences = with_parents.join(mainshocks, "event_id").join(
        sequence_sizes, "main_id"
    )
    return sequences.select(
        "event_id", "occurred_at", "magnitude", "parent_id", "main_id", "sequence_size"
    )


def _get_significant_quakes(raw_df: DataFrame) -> DataFrame:
    reports = (
        facts.get_identified_disasters(raw_df)
        .filter(
            (col("source") == services.EARTHQUAKES_SOURCE)
            & is_valid_coordinate("latitude", "longitude")
        )
        .withColumns(
            {
                "occurred_at": iso_time("pub_date"),
                "magnitude": decimal_number("severity_value"),
            }
        )
        .filter(isnotnull("occurred_at") & (col("magnitude") >= SIGNIFICANT_MAGNITUDE))
    )
    latest = last_per_key(
        reports,
        ["event_id"],
        ["ingested_at", "occurred_at", "magnitude", "latitude", "longitude"],
    )
    return latest.withColumns(
        dict(
            zip(
                _AXES,
                (*to_cartesian_km("latitude", "longitude"), unix_micros("occurred_at")),
            )
        )
    )


def _find_parents(quakes: DataFrame, leaders_per_cell: int) -> DataFrame:
    """Map each ``event_id`` to its ``parent_id``. Quakes are packed into structs that sort by parent priority."""
    negated_magnitude = (-col("magnitude")).alias("weakness")
    placed = quakes.select(
        struct(
            negated_magnitude, "t", "event_id", "latitude", "longitude", *_SPATIAL_AXES
        ).alias("quake")
    )
    rank = struct("strongest.weakness", "strongest.t", "strongest.event_id")
    parent_rank = when(_is_parent_candidate(col("strongest")), rank)
    can_improve = expr("best IS NULL OR rank < best")

    resolved = []
    candidates = _get_candidate_cells(placed, leaders_per_cell).withColumn(
        "best", parent_rank
    )
    for level in itertools.count(1):
        candidates = candidates.select("quake", "cell", "best", rank.alias("rank"))
        candidates = candidates.withColumn(
            "best", F.min("best").over(Window.partitionBy("quake.event_id"))
        )
        candidates = candidates.filter(can_improve | (col("rank") == col("best")))
        search = when(can_improve, struct("quake", "cell"))
        candidates = materialize(
            candidates.select("quake.event_id", "best", search.alias("search"))
        )
        resolved.append(candidates.filter(isnull("search")))
        pending = candidates.filter(isnotnull("search")).select("search.*", "best")
        if pending.isEmpty():
            by_quake = reduce(DataFrame.union, resolved).groupBy("event_id")
            return by_quake.agg(F.min("best")["event_id"].alias("parent_id"))
        cells_to_split = materialize(pending.select("cell").distinct())
        placed = materialize(
            placed.join(
                cells_to_split, _cell_key(level - 1) == col("cell"), "left_semi"
            )
        )
        candidates = _refine_candidates(
            pending, materialize(_outlines(placed, level))
        ).withColumn("best", least(parent_rank, "best"))


def _is_parent_candidate(candidate: Column) -> Column:
    """Check whether ``candidate`` precedes the row's ``quake`` within the aftershock time window and radius."""
    in_time_window = (col("quake.t") - candidate["t"]).between(1, AFTERSHOCK_MICROS)
    distance_km = great_circle_km(
        "quake.latitude",
        "quake.longitude",
        candidate["latitude"],
        candidate["longitude"],
    )
    return in_time_window & (distance_km <= AFTERSHOCK_KM)


def _get_candidate_cells(placed: DataFrame, size: int) -> DataFrame:
    """Pair each ``quake`` with every top-level ``cell`` that may contain its parent.

    ``strongest`` is the first parent candidate among the cell's top ``size`` quakes. If none qualifies, it is the
    last of them, which is an upper bound for the rest of the cell.
    """
    top_quakes = top_n_per_key(
        placed.withColumn("cell", _cell_key(0)), ["cell"], ["quake"], size
    )
    top_quakes = materialize(
        top_quakes.groupBy("cell").agg(
            sort_array(collect_list("quake")).alias("leaders")
        )
    )
    search_cells = placed
    for axis in _AXES:
        offsets = (
            (-AFTERSHOCK_MICROS, 0) if axis == "t" else (-AFTERSHOCK_KM, AFTERSHOCK_KM)
        )
        search_cells = search_cells.withColumn(
            axis,
            explode(sequence(*(_axis_index(axis, 0, offset) for offset in offsets))),
        )
    search_cells = search_cells.select("quake", array(*_AXES, lit(0)).alias("cell"))

    def is_candidate_or_bound(top_quake: Column, index: Column) -> Column:
        return (top_quake["weakness"] <= col("quake.weakness")) & (
            _is_parent_candidate(top_quake) | (index == size - 1)
        )

    strongest = explode(F.slice(F.filter("leaders", is_candidate_or_bound), 1, 1))
    return search_cells.join(top_quakes, "cell").select(
        "quake", "cell", strongest.alias("strongest")
    )


def _refine_candidates(pending: DataFrame, cell_summaries: DataFrame) -> DataFrame:
    """Replace each ``cell`` with the child cells that may contain a better parent, each with its ``strongest``."""
    # Euclidean distance is a lower bound on great-circle distance, so this never prunes a quake that is in range.
    bbox_distance_km = sqrt(
        sum(
            expr(f"pow(greatest(low.{a} - quake.{a}, quake.{a} - high.{a}, 0), 2)")
            for a in _SPATIAL_AXES
        )
    )
    in_range = (bbox_distance_km <= AFTERSHOCK_KM) & expr(
        f"low.t < quake.t AND high.t >= quake.t - {AFTERSHOCK_MICROS}"
    )
    candidates = pending.join(cell_summaries, "cell").filter(
        "strongest.weakness <= least(quake.weakness, best.weakness)"
    )
    candidates = candidates.filter(
        in_range & ((col("members") > 1) | _is_parent_candidate(col("strongest")))
    )
    return candidates.select("quake", col("child").alias("cell"), "strongest", "best")


def _axis_index(axis: str, level: int, offset: float = 0) -> Column:
    cell_size = (
        AFTERSHOCK_MICROS / 8**level if axis == "t" else 4 * AFTERSHOCK_KM / 4**level
    )
    return floor((col("quake")[axis] + offset) / cell_size)


def _cell_key(level: int) -> Column:
    hash_bucket = pmod(
        xxhash64("quake.event_id"), lit(256 ** max(level - _FINEST_LEVEL, 0))
    )
    return array(
        *(_axis_index(axis, min(level, _FINEST_LEVEL)) for axis in _AXES), hash_bucket
    )


def _outlines(placed: DataFrame, level: int) -> DataFrame:
    """Summarize each ``child`` cell at ``level``: its parent ``cell``, strongest quake, count and bounding box."""
    return placed.groupBy(
        _cell_key(level - 1).alias("cell"), _cell_key(level).alias("child")
    ).agg(
        F.min("quake").alias("strongest"),
        count("*").alias("members"),
        struct(*(F.min(f"quake.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(f"quake.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )
