from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    documents,
    with_duplicate_and_null_id_rows,
    split_words,
)
from tremorline.llm import queries, steps
from tremorline.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tremorline.llm.quotient_filter import QuotientFilter

TEXTS = [
    "ab c",
    "a b  c",
    "a\tb\n c",
    "Abc",
    "ab\xa0c",
    "é é",
    "éé",
    "alone",
    *EDGE_CASE_TEXTS,
    "x" * 69_999 + "y",
]


@pytest.mark.parametrize("bits", [0, 5, 20, 60])
def test_quotient_filters_of_different_sizes_merge_losslessly(bits):
    rng = np.random.default_rng(bits)
    fingerprints = rng.integers(0, 1 << bits, 700)
    batches = [rng.choice(fingerprints, size) for size in (0, 1, 40, 2000)]
    serialized = [
        QuotientFilter.of(batch, np.ones(len(batch), np.int64), bits).to_row()
        for batch in batches
    ]
    merged = QuotientFilter.merge(map(QuotientFilter.from_row, serialized))
    assert list(zip(merged.fingerprints(), merged.counts)) == sorted(
        Counter(np.concatenate(batches)).items()
    )


@pytest.mark.parametrize(
    ("bits", "broadcast_rows"), [(60, steps.BROADCAST_ROWS), (2, 0)]
)
def test_groups_are_independent_of_hash_collisions_and_join_strategy(
    spark, monkeypatch, configure, bits, broadcast_rows
):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = collect_by_id(
        find_duplicate_groups(
            documents(spark, TEXTS), fingerprint_bits=bits, filter_slots=2
        )
    )
    normalized_texts = ["".join(split_words(text)) for text in TEXTS]
    for doc_id, normalized_text in enumerate(normalized_texts):
        group = [
            other_id
            for other_id, other_text in enumerate(normalized_texts)
            if other_text == normalized_text
        ]
        keep_id = min(
            group, key=lambda other_id: (-len(TEXTS[other_id] or ""), other_id)
        )
        assert actual[doc_id] == (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            digest(normalized_text),
        )


def test_keeps_one_copy_of_duplicate_rows(spark):
    docs = with_duplicate_and_null_id_rows(documents(spark, ["a b", "ab", "c", "d"]), 2)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(collect_by_id(deduped_df)) == [0, 2, 3]


def test_sample_matches_sql_reference(spark, data_dir, sql_rows):
    assert sorted(queries.exact_duplicates(spark, data_dir).collect()) == sql_rows(
        "exact_duplicates"
    )
