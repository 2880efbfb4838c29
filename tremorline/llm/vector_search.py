"""Exact maximum inner product search (MIPS) using a pivot-based index.

Vectors are scaled and augmented with an extra dimension so they lie on the unit sphere, where a higher inner product
means a shorter distance. They are sorted by nearest pivot and distance to it, then split into shards. By the triangle
inequality, a vector at distance d from a pivot is at least |d - d(query, pivot)| from the query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    floor,
    forall,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tremorline.llm.arrays import find_run_starts, spread
from tremorline.llm.steps import map_batches, save_narrow, checkpoint_step

# Maximum total number of vector components sampled to fit the pivots. Pivots affect search cost, not results.
SAMPLE_COMPONENTS = 1_000_000
ANNULUS_VECTORS = 256

# Added to every search radius on the unit sphere to absorb floating-point error in the distances.
_TOLERANCE = 1e-5
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere and holds the pivots in that space."""

    width: int
    longest: float
    pivots: np.ndarray

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width))
        row, column = spread(pc.list_value_length(vectors).to_numpy())
        in_bounds = column < self.width
        matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[
            in_bounds
        ]
        return matrix

    def points(self, matrix: np.ndarray, of_queries: bool) -> np.ndarray:
        scaled = matrix / (
            np.maximum(np.linalg.norm(matrix, axis=1), 1)[:, None]
            if of_queries
            else self.longest
        )
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def pivot_distances(self, matrix: np.ndarray, of_queries: bool) -> np.ndarray:
        return np.sqrt(
            np.maximum(2 - 2 * self.points(matrix, of_queries) @ self.pivots.T, 0)
        )

    def radii(self, query_norms: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector can meet its score threshold."""
        cosines = thresholds / (self.longest * np.maximum(query_norms, 1))
        return (
            np.where(query_norms > 0, np.sqrt(np.clip(2 - 2 * cosines, 0, 4)), 2)
            + _TOLERANCE
        )


@dataclass(frozen=True)
class PivotIndex:
    """A reusable, sharded index of vectors sorted by pivot, distance and id. Create it with ``build_index``."""

    sphere: _SphereProjection
    shards: DataFrame
    scale: float

    def search(
        self, queries: DataFrame, k: int = 10, block_queries: int = 1024
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors of each query.

        Ties are broken by ascending id. Queries are preprocessed like the indexed rows and never match the vector
        with their own id. Each query block searches its nearest shards first, then uses the k-th best score to prune
        the remaining shards.
        """
        blocks = _build_sorted_blocks(
            _quantize(queries, self.scale), self.sphere, block_queries, of_queries=True
        )
        shard_ranges = self.shards.select(
            col("number").alias("shard"), inline("ranges")
        )
        block_ranges = blocks.select(
            col("number").alias("block"), inline("ranges")
        ).toDF("block", "pivot", "low", "high")
        blocks = blocks.select(
            col("number").alias("block"), struct("ids", "vectors").alias("queries")
        )

        gap = struct(
            F.abs(col("near") + col("far") - col("low") - col("high")), "shard"
        )
        nearest = (
            block_ranges.join(shard_ranges, "pivot")
            .groupBy("block", "pivot")
            .agg(min_by("shard", gap).alias("shard"))
        )
        initial_probes = save_narrow(nearest.select("block", "shard").distinct())
        unbounded = blocks.withColumn(
            "floors", lit(None).cast("array<struct<query_id:long,score:long>>")
        )
        initial_top_k = save_narrow(
            _top_k(self._visit(initial_probes, unbounded, k), k)
        )

        thresholds = initial_top_k.filter(col("rank") == k).groupBy("block")
        thresholds = thresholds.agg(
            collect_list(struct("query_id", "score")).alias("floors")
        )
        bounded = blocks.join(thresholds, "block", "left")
        overlaps = (
            self._reach(bounded)
            .join(shard_ranges, "pivot")
            .filter("near <= high AND far >= low")
        )
        extra_probes = (
            overlaps.select("block", "shard")
            .distinct()
            .join(initial_probes, ["block", "shard"], "left_anti")
        )
        candidates = initial_top_k.drop("rank").unionByName(
            self._visit(extra_probes, bounded, k)
        )
        return _top_k(candidates, k).select("query_id", "rank", "vec_id", "score")

    def _reach(self, blocks: DataFrame) -> DataFrame:
        """Return, per block and pivot, the range of pivot distances that could contain a better match."""
        sphere = self.sphere

        def compute_bounds(batches):
            for row in _rows(batches):
                _, queries, thresholds = _unpack_queries(row, sphere)
                query_distances = sphere.pivot_distances(queries, of_queries=True)
                radii = sphere.radii(np.linalg.norm(queries, axis=1), thresholds)[
                    :, None
                ]
                low = (query_distances - radii).min(axis=0)
                high = (query_distances + radii).max(axis=0)
                yield {
                    "block": [row["block"]] * len(low),
                    "pivot": range(len(low)),
                    "low": low,
                    "high": high,
                }

        return map_batches(
            blocks, compute_bounds, "block long, pivot long, low double, high double"
        )

    def _visit(self, probes: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
        sphere = self.sphere
        shards = self.shards.withColumnRenamed("number", "shard").drop("ranges")
        # Force sort-merge joins: rows can be megabytes, so size estimates must not trigger a broadcast or hash join.
        tiles = probes.join(blocks.hint("merge"), "block").join(
            shards.hint("merge"), "shard"
        )
        schema = "block long, query_id long, vec_id long, score long"
        return map_batches(
            tiles,
            lambda batches: (_search_shard(row, sphere, k) for row in _rows(batches)),
            schema,
        )


def build_index(
    vectors: DataFrame, scale: float = 1024, pivots: int = 64, shard_vectors: int = 8192
) -> PivotIndex:
    """Index rows of ``vec_id`` and ``embedding``, quantizing each component x to the integer floor(scale * x).

    Rows with a null id, a null vector, or null or non-finite components are dropped. Shorter vectors are zero-padded,
    rows are deduplicated by id, and components and scores are clamped to the int64 range.
    """
    quantized = checkpoint_step(_quantize(vectors, scale))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    dimension, max_norm = quantized.agg(
        F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    sphere = _SphereProjection(dimension or 1, max_norm or 1.0, np.empty(0))
    sample = (
        quantized.orderBy(xxhash64("vec_id"))
        .limit(max(SAMPLE_COMPONENTS // sphere.width, 1))
        .toArrow()
    )
    points = sphere.points(
        sphere.matrix(sample["vector"].combine_chunks()), of_queries=False
    )
    sphere = _SphereProjection(
        sphere.width, sphere.longest, _fit_pivots(points, pivots)
    )
    return PivotIndex(
        sphere,
        _build_sorted_blocks(quantized, sphere, shard_vectors, of_queries=False),
        scale,
    )


def _quantize(vectors: DataFrame, scale: float) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    df = df.filter(
        col("vec_id").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    return df.groupBy("vec_id").agg(
        F.max(transform("embedding", lambda x: floor(x * scale))).alias("vector")
    )


def _fit_pivots(points: np.ndarray, num_pivots: int, iterations: int = 8) -> np.ndarray:
    """Fit pivots with spherical k-means, initialized from the first points of a randomly ordered sample."""
    pivots = points[:num_pivots].copy() if len(points) else np.eye(1, points.shape[1])
    for _ in range(iterations):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (points @ pivots.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=pivots, where=norms > _TOLERANCE)
    return pivots


def _build_sorted_blocks(
    df: DataFrame, sphere: _SphereProjection, size: int, of_queries: bool
) -> DataFrame:
    """Sort rows by pivot, distance and id, and pack them into numbered blocks of at most ``size`` rows.

    Including the id in the sort key allows even identical vectors to be split across partitions.
    """

    def add_sort_keys(batches):
        for batch in batches:
            distances = sphere.pivot_distances(
                sphere.matrix(batch["vector"]), of_queries
            )
            keys = {
                "pivot": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
            }
            yield {**keys, "vec_id": batch["vec_id"], "vector": batch["vector"]}

    def pack_blocks(batches):
        for block in (
            batch.slice(start, size)
            for batch in batches
            for start in range(0, len(batch), size)
        ):
            pivots, distances, ids = (block[name].to_numpy() for name in sort_key)
            starts = find_run_starts(pivots)
            ranges = zip(
                pivots[starts],
                distances[starts],
                np.maximum.reduceat(distances, starts),
            )
            arrays = {
                "pivots": pivots,
                "distances": distances,
                "ids": ids,
                "vectors": sphere.matrix(block["vector"]),
            }
            yield [
                {
                    "ranges": list(ranges),
                    **{name: values.tobytes() for name, values in arrays.items()},
                }
            ]

    sort_key = ("pivot", "distance", "vec_id")
    keyed = map_batches(
        df,
        add_sort_keys,
        "pivot long, distance double, vec_id long, vector array<long>",
    )
    schema = (
        "ranges array<struct<pivot:long,near:double,far:double>>, "
        "pivots binary, distances binary, ids binary, vectors binary"
    )
    blocks = map_batches(
        keyed.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key),
        pack_blocks,
        schema,
    )
    return checkpoint_step(blocks.withColumn("number", monotonically_increasing_id()))


def _rows(batches):
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _unpack_queries(
    row: dict, sphere: _SphereProjection
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's query ids, query vectors, and a lower bound on each query's k-th best score."""
    ids = np.frombuffer(row["queries"]["ids"], np.int64)
    kth_scores = {
        item["query_id"]: item["score"]
        for item in row["floors"] or []
        if item["score"] > _INT64_INFO.min
    }
    thresholds = np.array(
        [kth_scores.get(query_id, -np.inf) for query_id in ids.tolist()], float
    )
    return (
        ids,
        np.frombuffer(row["queries"]["vectors"]).reshape(-1, sphere.width),
        thresholds,
    )


def _search_shard(tile: dict, sphere: _SphereProjection, k: int) -> dict:
    """Find the top ``k`` matches in one shard for a block of queries.

    Annuli are scanned nearest first. Each query skips those outside its search radius, which shrinks as matches improve.
    """
    query_ids, queries, thresholds = _unpack_queries(tile, sphere)
    ids = np.frombuffer(tile["ids"], np.int64)
    pivots = np.frombuffer(tile["pivots"], np.int64)
    distances = np.frombuffer(tile["distances"])
    vectors = np.frombuffer(tile["vectors"]).reshape(-1, sphere.width)
    starts = find_run_starts(pivots, np.arange(len(ids)) // ANNULUS_VECTORS)
    ends = np.append(starts[1:], len(ids))
    query_distances = sphere.pivot_distances(queries, of_queries=True)[
        :, pivots[starts]
    ]
    lower_bounds = np.maximum(
        distances[starts] - query_distances, query_distances - distances[ends - 1]
    )
    query_norms = np.linalg.norm(queries, axis=1)
    best = np.empty((3, 0), np.int64)
    kth_ids = np.full(len(queries), _INT64_INFO.max)
    kth_scores = np.full(len(queries), _INT64_INFO.min)

    for annulus in np.argsort(lower_bounds.min(axis=0)):
        radii = sphere.radii(query_norms, thresholds)
        if lower_bounds[:, annulus].min() > radii.max():
            break
        active = np.flatnonzero(lower_bounds[:, annulus] <= radii)
        members = slice(starts[annulus], ends[annulus])
        scores = _inner_products(
            queries[active], vectors[members], query_norms.max() * sphere.longest
        )
        loses_tie = (scores == kth_scores[active, None]) & (
            ids[members] > kth_ids[active, None]
        )
        excluded = (
            (scores < thresholds[active, None])
            | loses_tie
            | (query_ids[active, None] == ids[members])
        )
        row, column = np.nonzero(~excluded)
        best = np.hstack(
            [best, [active[row], ids[members][column], scores[row, column]]]
        )
        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        ranks = spread(np.bincount(best[0]))[1]
        query_idx, vec_id, score = best[
            :, (ranks == k - 1) & (best[2] > _INT64_INFO.min)
        ]
        thresholds[query_idx], kth_scores[query_idx], kth_ids[query_idx] = (
            score,
            score,
            vec_id,
        )
        best = best[:, ranks < k]
    block_ids = np.full(best.shape[1], tile["block"])
    return {
        "block": block_ids,
        "query_id": query_ids[best[0]],
        "vec_id": best[1],
        "score": best[2],
    }


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_score: float
) -> np.ndarray:
    """Compute exact inner products of integer-valued doubles, using Python ints from 2**52 up to avoid rounding."""
    if max_score < 2**52:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_int(queries) @ to_int(vectors).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
