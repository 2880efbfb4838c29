from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import with_conflicting_columns, with_duplicate_and_null_id_rows
from tremorline.llm import queries
from tremorline.llm.vector_search import PivotIndex, build_index


def embeddings(spark, vectors):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(enumerate(vectors)), "vec_id long, embedding array<double>"
        )
    )


def brute_force_top_k(vectors, query_ids, k):
    valid_vectors = {
        i: v
        for i, v in enumerate(vectors)
        if v is not None and None not in v and all(map(math.isfinite, v))
    }
    quantized = {
        i: [math.floor(1024 * x) for x in vector] for i, vector in valid_vectors.items()
    }
    for query_id in (query_id for query_id in query_ids if query_id in quantized):
        scores = {
            i: sum(x * y for x, y in zip(quantized[query_id], vector))
            for i, vector in quantized.items()
            if i != query_id
        }
        for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:k], 1):
            yield query_id, rank, i, scores[i]


def test_search_on_clustered_vectors_is_exact_and_prunes_most_shards(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centroids = np.eye(8)[rng.integers(0, 8, 2400)]
    vectors = (centroids + rng.normal(scale=0.02, size=centroids.shape)).tolist() + [
        [1.0] + [0.0] * 7
    ] * 600
    embeddings_df = embeddings(spark, vectors)
    visited_tiles = []
    original_visit = PivotIndex._visit
    monkeypatch.setattr(
        PivotIndex,
        "_visit",
        lambda self, tiles, *args: visited_tiles.append(tiles)
        or original_visit(self, tiles, *args),
    )
    index = build_index(embeddings_df, pivots=32, shard_vectors=100)
    result_df = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), k=10, block_queries=5
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(vectors, range(0, 3000, 20), 10)
    )
    assert sum(tiles.count() for tiles in visited_tiles) < 30 * 30 / 3


def test_search_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [0.0, 0.0],
        [-0.0001, 3.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors += [[], [0.5], [-1.0, -1.0, 2.0], [2e6 + 0.001, 1.0], [2e6 + 0.002, -1.0]]
    embeddings_df = with_duplicate_and_null_id_rows(
        embeddings(spark, vectors), 1, "vec_id"
    )
    index = build_index(embeddings_df, pivots=3, shard_vectors=2)
    for k in (2, 20):
        assert sorted(index.search(embeddings_df, k).collect()) == list(
            brute_force_top_k(vectors, range(len(vectors)), k)
        )


def test_top_inner_products_match_reference_sql(spark, data_dir, sql_rows):
    assert sorted(queries.top_inner_products(spark, data_dir).collect()) == sql_rows(
        "top_inner_products"
    )
