from __future__ import annotations

import random
from collections import Counter
from itertools import chain, combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    make_shingles,
    with_duplicate_and_null_id_rows,
)
from tremorline.llm import queries
from tremorline.llm.jaccard_join import JaccardJoin, jaccard_join


def brute_force_pairs(shingles: dict, percent: int) -> set:
    pairs = (
        (a, b, shingles[a], shingles[b]) for a, b in combinations(sorted(shingles), 2)
    )
    candidates = (
        (a, b, x, y)
        for a, b, x, y in pairs
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y), 1)
    )
    return {
        (a, b)
        for a, b, x, y in candidates
        if (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    }


def brute_force_clusters(shingles: dict, percent: int) -> dict:
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in brute_force_pairs(shingles, percent):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    }


def make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate groups of texts by randomly editing earlier ones, so many pairs fall near the similarity threshold."""
    vocabulary, texts = random_words(rng, 25), []
    for length in (1, 2, 3, 5, 8, 13, 20, 35, 60, 150):
        variants = [rng.choices(vocabulary, k=length)]
        for _ in range(25):
            words = list(rng.choice(variants))
            max_edit_length = 1 + length // 15
            start = rng.randrange(len(words) + 1)
            end = start + rng.randint(0, max_edit_length)
            words[start:end] = rng.choices(
                vocabulary, k=rng.randint(0, max_edit_length)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(4, 85, None), (2, 75, 20), (1, 80, 1000), (3, 60, 0)],
)
def test_pairs_and_clusters_match_brute_force_for_any_boundary(
    spark, width, percent, boundary
):
    texts = [
        *make_near_duplicate_texts(random.Random(percent)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in enumerate(texts)}
    join = jaccard_join(
        with_duplicate_and_null_id_rows(documents(spark, texts), 5),
        width,
        percent,
        boundary,
    )
    assert collect_by_id(join.classes()) == brute_force_clusters(shingles, percent)
    representatives = {
        doc_id: shingles[doc_id]
        for doc_id in {
            shingles[doc_id]: doc_id for doc_id in reversed(shingles)
        }.values()
    }
    assert sorted(row[:2] for row in join.links().collect()) == sorted(
        brute_force_pairs(representatives, percent)
    )


def test_link_counts_per_document_include_exact_duplicates(spark):
    texts = make_near_duplicate_texts(random.Random(1))
    texts += [*texts[:40], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    degrees = Counter(
        chain(
            *brute_force_pairs(
                {doc_id: make_shingles(text, 3) for doc_id, text in enumerate(texts)},
                70,
            )
        )
    )
    counts_df = jaccard_join(
        with_duplicate_and_null_id_rows(documents(spark, texts), 5), 3, 70
    ).link_counts()
    assert sorted(counts_df.collect()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base = random_words(random.Random(3), 150)
    candidate_counts = []
    original_verify = JaccardJoin._verify
    texts = [
        " ".join([*base[: i % 150], f"edit{i}", *base[i % 150 + 1 :]])
        for i in range(1500)
    ]
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda join, df: candidate_counts.append(df.count())
        or original_verify(join, df),
    )
    clusters_df = jaccard_join(documents(spark, texts), 4, 85).classes()
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(candidate_counts) < 30 * len(texts)


def test_sample_matches_brute_force(spark, data_dir, sample):
    shingles = {doc_id: make_shingles(row["text"], 4) for doc_id, row in sample.items()}
    assert collect_by_id(
        queries.near_duplicate_classes(spark, data_dir)
    ) == brute_force_clusters(shingles, 85)
