"""An exact geospatial nearest-neighbour join.

Positions are converted to x, y, z (and time), scaled by the search limits and indexed on a grid, so each point
is joined only to sites in nearby cells. Only dense cells are subdivided, one level at a time. At each level,
cells that cannot improve on a point's best known site are pruned. This keeps the number of candidate pairs
small regardless of site density, without approximating the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tremorline.functions.geo import EARTH_RADIUS_KM, to_cartesian_km, great_circle_km
from tremorline.operators.pick import first_per_key
from tremorline.storage.workspace import materialize, release

SITES_PER_CELL = 64

_SPATIAL_AXES = ("x", "y", "z")
_TOP_CELL_SIZE = 4.0

# A temporal search splits only the time axis for this many levels. Sites that still share a cell have nearly
# identical timestamps, so deeper levels split the spatial axes as well.
_TIME_ONLY_LEVELS = 4

# Distance tolerance that prevents floating-point error from pruning a site on the boundary.
_EPSILON = 1e-6


@dataclass(frozen=True)
class _Grid:
    """The hierarchical grid for a given search radius and optional time window."""

    reach_km: float
    window: timedelta | None

    @property
    def axes(self) -> tuple[str, ...]:
        return (*_SPATIAL_AXES, "t") if self.window else _SPATIAL_AXES

    @property
    def window_micros(self) -> int:
        return self.window // timedelta(microseconds=1)

    @property
    def time_unit(self) -> float:
        """Microseconds per grid unit. Division by a power of two is exact, so equal time differences stay equal."""
        return float(2 ** self.window_micros.bit_length())

    def space_splits(self, level: int) -> int:
        return max(0, level - _TIME_ONLY_LEVELS) if self.window else level

    def time_splits(self, level: int) -> int:
        """Return the number of time splits at ``level``, capped once a cell covers a single microsecond."""
        return min(level, math.ceil(math.log(_TOP_CELL_SIZE * self.time_unit, 16)))

    def can_split(self, level: int) -> bool:
        """Return whether cells are wider than the distance tolerance, so that splitting still allows pruning."""
        return _TOP_CELL_SIZE / 4 ** self.space_splits(level) > _EPSILON

    def coordinates(self) -> dict[str, Column]:
        """Return a row's coordinate on each axis, scaled so that the search limit is at most 1."""
        chord_km = (
            2
            * EARTH_RADIUS_KM
            * math.sin(min(self.reach_km / EARTH_RADIUS_KM, math.pi) / 2)
        )
        scaled = {
            axis: km / chord_km
            for axis, km in zip(_SPATIAL_AXES, to_cartesian_km("latitude", "longitude"))
        }
        if self.window:
            scaled["t"] = unix_micros("at") / self.time_unit
        return scaled

    def cell(self, level: int) -> Column:
        """Return a row's cell at ``level``. A split yields about 16 children: in time, or 4 by 4 on the surface."""
        divisions = dict.fromkeys(_SPATIAL_AXES, 4 ** self.space_splits(level))
        if self.window:
            divisions["t"] = 16 ** self.time_splits(level)
        return struct(
            *(
                floor(col(a) * (divisions[a] / _TOP_CELL_SIZE)).alias(f"cell_{a}")
                for a in self.axes
            )
        )

    def may_win(self, low: str, high: str, min_name_col: str) -> Column:
        """Check whether a site in the bounding box with name >= ``min_name_col`` could tie or outrank ``to_beat``."""
        distance = _distance_to_box(low, high)
        best = col("to_beat.distance")
        if not self.window:
            return distance <= best + _EPSILON
        dt = _axis_distance("t", low, high)
        return (
            (dt <= best)
            & ((dt < best) | (col(min_name_col) <= col("to_beat.name")))
            & (distance <= 1 + _EPSILON)
        )

    def rank(self, site_col: str) -> Column:
        """Return a site's (distance, name) sort key, or null unless it is within the radius minus the tolerance."""
        spatial_distance = _distance_to_box(site_col, site_col)
        distance = (
            _axis_distance("t", site_col, site_col) if self.window else spatial_distance
        )
        return when(
            spatial_distance <= 1 - _EPSILON,
            struct(distance.alias("distance"), f"{site_col}.name"),
        )


def find_nearest_site(
    points: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    reach_km: float,
    window: timedelta | None = None,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add ``site``, a struct of the nearest site's columns, and ``distance_km`` to each point; null if unmatched.

    Both inputs need ``latitude`` and ``longitude``. Points must be unique by ``keys``, and the first column of
    ``sites`` must be a unique name. Only sites within ``reach_km`` are considered. With a ``window``, both inputs
    also need the timestamp ``at``, only sites within the window are considered, and nearest means closest in
    time. Ties are broken by the smallest name. ``keys`` may include the position columns.
    """
    grid = _Grid(reach_km, window)
    position_cols = (
        ["latitude", "longitude", "at"] if window else ["latitude", "longitude"]
    )
    unique_sites = first_per_key(
        sites.withColumn("site", struct("*")), position_cols, ["site"]
    )
    grid_sites = materialize(
        unique_sites.withColumns(grid.coordinates()).select("site", *grid.axes)
    )
    grid_sites = grid_sites.withColumn(
        "member", struct(col("site")[sites.columns[0]].alias("name"), *grid.axes)
    )
    points = materialize(points)

    pair_dfs = []
    point_positions = points.select(*dict.fromkeys([*keys, *position_cols]))
    candidates = _get_candidate_cells(
        point_positions.withColumns(grid.coordinates()), grid
    )
    for level in count():
        grid_sites = grid_sites.withColumn("cell", grid.cell(level))
        cell_sites = grid_sites.select("site", "member", "cell")
        dense_cells = (
            grid_sites.groupBy("cell").count().filter(col("count") > sites_per_cell)
        )
        if not grid.can_split(level) or dense_cells.isEmpty():
            pair_dfs.append(candidates.join(cell_sites, "cell"))
            break
        pair_dfs.append(
            candidates.join(cell_sites.join(dense_cells, "cell", "left_anti"), "cell")
        )
        grid_sites = materialize(
            grid_sites.join(dense_cells, "cell", "left_semi").drop("cell")
        )
        cell_bounds = materialize(_compute_cell_bounds(grid_sites, grid, level + 1))
        candidates = materialize(
            _refine_candidates(candidates, keys, cell_bounds, grid)
        )
        release(cell_bounds)

    candidate_pairs = reduce(DataFrame.unionByName, pair_dfs).filter(
        grid.may_win("member", "member", "member.name")
    )
    return points.join(
        _select_nearest_pairs(candidate_pairs, keys, grid), list(keys), "left"
    )


def _get_candidate_cells(points: DataFrame, grid: _Grid) -> DataFrame:
    """Return one row per point and nearby top-level ``cell``, with ``to_beat`` initialized to the search limit."""
    index_cols = [f"cell_{axis}" for axis in grid.axes]
    for axis, index_col in zip(grid.axes, index_cols):
        low, high = (
            floor((col(axis) + sign * (1 + _EPSILON)) / _TOP_CELL_SIZE)
            for sign in (-1, 1)
        )
        points = points.withColumn(index_col, explode(sequence(low, high)))
    initial_rank = struct(lit(1.0).alias("distance"), lit(None).alias("name"))
    return points.withColumns(
        {"cell": struct(*index_cols), "to_beat": initial_rank}
    ).drop(*index_cols)


def _compute_cell_bounds(sites: DataFrame, grid: _Grid, level: int) -> DataFrame:
    """Return the parent ``cell``, site bounding box and two sample sites for each ``child`` cell at ``level``."""
    return sites.groupBy(
        grid.cell(level - 1).alias("cell"), grid.cell(level).alias("child")
    ).agg(
        struct(*(F.min(axis).alias(axis) for axis in grid.axes)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in grid.axes)).alias("high"),
        F.min("member").alias("first_member"),
        min_by("member", xxhash64(*grid.axes)).alias("any_member"),
    )


def _axis_distance(axis: str, low: str, high: str) -> Column:
    return expr(f"greatest({low}.{axis} - {axis}, {axis} - {high}.{axis}, 0)")


def _distance_to_box(low: str, high: str) -> Column:
    """Return the distance from a point to the bounding box with corners ``low`` and ``high``, which may coincide."""
    deltas = [_axis_distance(axis, low, high) for axis in _SPATIAL_AXES]
    return sqrt(sum(delta * delta for delta in deltas))


def _refine_candidates(
    candidates: DataFrame, keys: Sequence[str], cell_bounds: DataFrame, grid: _Grid
) -> DataFrame:
    """Replace each candidate cell with the child cells that may contain the point's nearest site."""
    is_candidate = grid.may_win("low", "high", "first_member.name")
    best_rank = least(grid.rank("first_member"), grid.rank("any_member"), "to_beat")
    return (
        candidates.join(cell_bounds, "cell")
        .filter(is_candidate)
        .withColumn("to_beat", F.min(best_rank).over(Window.partitionBy(*keys)))
        .filter(is_candidate)
        .withColumn("cell", col("child"))
        .select(*candidates.columns)
    )


def _select_nearest_pairs(
    pairs: DataFrame, keys: Sequence[str], grid: _Grid
) -> DataFrame:
    distance = great_circle_km(
        "latitude", "longitude", "site.latitude", "site.longitude"
    )
    pairs = pairs.withColumn("distance_km", distance).filter(
        col("distance_km") <= grid.reach_km
    )
    if grid.window:
        time_diff = F.abs(unix_micros("at") - unix_micros("site.at"))
        pairs = pairs.withColumn("gap", time_diff).filter(
            col("gap") <= grid.window_micros
        )
    else:
        pairs = pairs.withColumn("gap", col("distance_km"))
    return first_per_key(pairs, keys, ["gap", "site", "distance_km"]).drop("gap")
