from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_duplicate_and_null_id_rows,
    split_words,
)
from tremorline.llm import queries
from tremorline.llm.mixing import allocate_capped_shares, plan_mix


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        np.array([1.0, 2, 3]), np.array([1000.0, 45, 10]), 100
    ).tolist() == [45, 45, 10]
    assert allocate_capped_shares(
        np.array([1.0, 0]), np.array([5.0, 5]), 100
    ).tolist() == [5, 0]


def test_edge_case_rows_match_hand_computed_targets(spark):
    texts = ["w " * 30, "w " * 30, "w " * 2, "w " * 30, *EDGE_CASE_TEXTS]
    sources = ["Z", "Z", "a", None, "é", "é", "é", None, None, None, None]
    actual = collect_by_id(
        plan_mix(
            with_duplicate_and_null_id_rows(documents(spark, texts, sources), 0),
            queries.widening_weights,
        ).per_document()
    )
    assert [actual[doc_id].size for doc_id in range(len(texts))] == [
        len(split_words(text)) for text in texts
    ]
    # Of the 101-word budget, "a" is capped at 6 and "é" at 0. "Z" and null each have weight 1 and split the other 95.
    assert {sources[doc_id]: row.target for doc_id, row in actual.items()} == {
        "Z": 47.5,
        "a": 6,
        "é": 0,
        None: 47.5,
    }
    assert sorted(actual[doc_id].taken for doc_id in (0, 1, 2, 4)) == [0, 6, 18, 30]


def test_training_order_follows_weight_schedules(spark):
    docs = documents(spark, ["w " * 10] * 300, ["early", "late", "middle"] * 100)
    mix = plan_mix(
        docs, lambda _: [(2, 0, 0), (0, 0, 2), (0, 2, 0)], whole_documents=True
    )
    draws = sorted(
        mix.draws.collect(), key=lambda draw: (draw.position, draw.doc_id, draw.epoch)
    )
    assert Counter(draw.source for draw in draws) == {
        "early": 75,
        "middle": 150,
        "late": 75,
    }
    # A source whose weight decays linearly to zero at 50% progress has used 75% of its word budget by 25% progress.
    assert sum(draw.source == "early" and draw.progress < 0.25 for draw in draws) == 56
    assert all(draw.progress > 0.5 for draw in draws if draw.source == "late")
    cumulative_words = list(accumulate(draw.words for draw in draws))
    assert [draw.position for draw in draws] == pytest.approx(cumulative_words, abs=20)
    ordered_df = mix.training_order(with_duplicate_and_null_id_rows(docs, 2))
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        draw.doc_id for draw in draws
    ]


def test_sample_meets_targets_regardless_of_partitioning(
    spark, data_dir, sample, configure
):
    actual = collect_by_id(queries.source_mix(spark, data_dir))
    words_by_source = Counter()
    for doc_id, row in sample.items():
        assert (
            actual[doc_id].taken
            <= 3 * actual[doc_id].size
            == 3 * len(split_words(row["text"]))
        )
        words_by_source[row["source"]] += actual[doc_id].taken
    assert words_by_source == pytest.approx(
        {sample[doc_id]["source"]: row.target for doc_id, row in actual.items()},
        abs=0.5,
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_by_id(queries.source_mix(spark, data_dir)) == actual
