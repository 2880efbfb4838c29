from __future__ import annotations

import random
from functools import cache

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    with_duplicate_and_null_id_rows,
    split_words,
)
from tremorline.llm import later_sources, queries, seeds, steps
from tremorline.llm.chaining import (
    MaxFenwickTree,
    align_chain,
    find_collinear_chains,
    edit_distance,
)
from tremorline.llm.passages import (
    PassageConfig,
    drop_repeated_passages,
    find_repeated_passages,
)
from tremorline.storage.workspace import materialize


def test_fenwick_tree_returns_prefix_maxima():
    rng = random.Random(0)
    tree = MaxFenwickTree(37, 0)
    reference = [0] * 37
    for _ in range(300):
        index = rng.randrange(37)
        value = rng.randrange(10_000)
        tree.raise_to(index, value)
        reference[index] = max(reference[index], value)
        assert [tree.before(end) for end in range(38)] == [
            max(reference[:end], default=0) for end in range(38)
        ]


def test_wavefront_edit_distance_matches_recursive_reference():
    @cache
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = random.Random(0)
    for _ in range(300):
        a, b = (tuple(rng.choices(range(3), k=rng.randrange(12))) for _ in range(2))
        assert edit_distance(list(a), list(b), 5) == (
            levenshtein(a, b) if levenshtein(a, b) <= 5 else None
        )


def test_chain_spans_insertion_but_excludes_non_collinear_and_distant_matches():
    positions, source_positions = np.array(
        [(0, 100), (10, 110), (15, 3), (25, 120), (35, 130), (400, 495)]
    ).T
    assert sorted(
        chain.tolist()
        for chain in find_collinear_chains(positions, source_positions, 5)
    ) == [[0, 1, 3, 4], [2], [5]]


def test_removes_exact_and_near_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(2)
    passage, (a, b, c, d, e, f) = random_words(rng, 150), (
        random_words(rng, 30) for _ in range(6)
    )
    edited = [
        *passage[:30],
        "changed",
        *passage[31:65],
        "two",
        "more",
        *passage[65:105],
        *passage[108:],
    ]
    long_doc = random_words(rng, 20_000)
    self_repeat = random_words(rng, 80)
    word_lists = [
        a + passage + b,
        c + edited + d,
        e + passage[:50],
        f + passage[:49],
        self_repeat + self_repeat,
        long_doc,
        long_doc,
    ]
    texts = (
        [" " + " ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
        + ["la " * 300, "LA " * 60]
    )
    actual = collect_by_id(
        drop_repeated_passages(
            with_duplicate_and_null_id_rows(documents(spark, texts), 4)
        )
    )

    assert actual[1].passages == [(30, 179, 0, 30, 180, 6)]
    assert actual[1].text == " " + " ".join(c + d)
    assert actual[2].passages == [(30, 80, 0, 30, 80, 0)]
    removed_counts = {
        doc_id: row.removed_words
        for doc_id, row in actual.items()
        if row.text != (texts[doc_id] or "")
    }
    assert removed_counts == {1: 149, 2: 50, 6: 20_000, len(texts) - 1: 60}
    assert {doc_id for doc_id, row in actual.items() if row.shares_passage} == {
        *removed_counts,
        0,
        5,
        len(texts) - 2,
    }


def test_detects_short_passages_regardless_of_edit_positions(spark):
    rng, texts, expected_sizes = random.Random(3), [], {}
    for size in (50, 55, 60, 80):
        for percent in (5, 10, 15):
            for _ in range(10):
                passage, n_edits = random_words(rng, size), size * percent // 100
                evenly_spaced = [
                    size * (i + 1) // (n_edits + 1) for i in range(n_edits)
                ]
                edit_positions = rng.choice(
                    [evenly_spaced, rng.sample(range(5, size - 5), n_edits)]
                )
                texts += [
                    passage,
                    [
                        "changed" if i in edit_positions else word
                        for i, word in enumerate(passage)
                    ],
                ]
                expected_sizes[len(texts) - 1] = size
    actual = collect_by_id(
        drop_repeated_passages(documents(spark, [" ".join(words) for words in texts]))
    )
    assert {
        doc_id: row.removed_words for doc_id, row in actual.items() if row.passages
    } == expected_sizes


def test_spurious_seed_does_not_invalidate_preceding_passage():
    text, source = (
        [*range(50), *range(filler, filler + 16), *range(50, 55)]
        for filler in (100, 200)
    )
    assert list(align_chain(text, source, [(0, 0), (45, 45), (66, 66)], 50, 0.2)) == [
        ((0, 0), (50, 50), 0)
    ]


def test_detects_passage_when_all_fragments_appear_in_earlier_documents(spark):
    passage = random_words(random.Random(4), 60)
    texts = [
        " ".join(words) for words in (passage[:40], passage[20:], passage, passage)
    ]
    actual = collect_by_id(drop_repeated_passages(documents(spark, texts)))
    assert [actual[doc_id].passages for doc_id in range(4)] == [
        [],
        [],
        [],
        [(0, 60, 2, 0, 60, 0)],
    ]


def test_detects_edited_passage_despite_many_earlier_partial_matches(spark):
    rng = random.Random(4)
    passage = random_words(rng, 60)
    other = random_words(rng, 60)
    texts = [
        passage[:40],
        passage[20:],
        passage,
        [*passage[:30], "changed", *passage[31:]],
    ]
    for size in [*range(30, 48)] * 3:
        texts += [
            other[:size] + random_words(rng, 30),
            random_words(rng, 30) + other[-size:],
        ]
    texts += [
        other,
        [*other[:15], "more", *other[15:30], "changed", *other[31:44], *other[45:]],
    ]
    actual = collect_by_id(
        drop_repeated_passages(documents(spark, [" ".join(words) for words in texts]))
    )
    expected = {
        3: [(0, 60, 2, 0, 60, 1)],
        len(texts) - 1: [(0, 60, len(texts) - 2, 0, 60, 3)],
    }
    assert {
        doc_id: row.passages for doc_id, row in actual.items() if row.passages
    } == expected
    assert actual[2].shares_passage and actual[3].shares_passage


def test_checkpoint_size_is_bounded_for_near_duplicate_cluster(spark, monkeypatch):
    rng, checkpoint_sizes = random.Random(5), []
    original = random_words(rng, 400)
    texts = [
        " ".join(f"edit{n}" if n and rng.random() < 0.01 else word for word in original)
        for n in range(100)
    ]

    def materialize_and_record_size(df):
        materialized_df = materialize(df)
        checkpoint_sizes.append(materialized_df.toArrow().nbytes)
        return materialized_df

    monkeypatch.setattr(steps, "materialize", materialize_and_record_size)
    assert {
        row.doc_id for row in find_repeated_passages(documents(spark, texts)).collect()
    } == set(range(1, 100))
    assert max(checkpoint_sizes) < 4 * sum(map(len, texts))


def test_sources_with_common_line_are_compared_once_unless_overlap_is_longer():
    suffixes = [range(100 * i, 100 * i + 20) for i in [*range(1, 301), 200]]
    excerpts = [
        np.array([*range(42), *suffix], np.uint32).tobytes() for suffix in suffixes
    ]
    *sources, target = [
        {"doc_id": n, "place": 0, "offset": 0, "words": words}
        for n, words in enumerate(excerpts)
    ]
    source_index = later_sources._SourceIndex(sources, PassageConfig())
    assert source_index._representatives(
        np.flatnonzero(~source_index.rare), 300
    ).tolist() == [0]
    actual = source_index.passages(
        target | {"open": np.packbits(np.arange(66) < 58).tobytes()}
    )
    assert [tuple(passage.values()) for passage in actual] == [
        (300, 0, 62, 199, 0, 62, 0)
    ]


def test_multi_pass_execution_finds_same_passages(spark, monkeypatch):
    rng, texts = random.Random(6), []
    for passage in (random_words(rng, 60) for _ in range(12)):
        texts += [
            passage[:40],
            passage[20:],
            passage,
            [*passage[:30], "changed", *passage[31:]],
        ]
    monkeypatch.setattr(seeds, "_SHARDS_FOR_TWO_PASSES", 0)
    monkeypatch.setattr(later_sources, "LEAST_PASS_BYTES", 1)
    passages_df = find_repeated_passages(
        documents(spark, [" ".join(words) for words in texts])
    )
    assert sorted(passages_df.collect()) == [
        (doc_id, 0, 60, doc_id - 1, 0, 60, 1) for doc_id in range(3, len(texts), 4)
    ]


def test_removes_all_shared_passages_from_sample_without_false_positives(
    spark, data_dir, sample
):
    actual = collect_by_id(queries.texts_without_repeats(spark, data_dir))
    doc_id_by_shingle = {}
    lowercased = {
        doc_id: [word.encode().lower() for word in split_words(row["text"])]
        for doc_id, row in sample.items()
    }
    for doc_id, words in lowercased.items():
        removed_mask = [False] * len(words)
        for start, end, source_id, source_start, source_end, n_edits in actual[
            doc_id
        ].passages:
            assert source_id < doc_id and end - start >= max(50, 5 * n_edits)
            assert (
                edit_distance(
                    words[start:end],
                    lowercased[source_id][source_start:source_end],
                    n_edits,
                )
                is not None
            )
            removed_mask[start:end] = [True] * (end - start)
        expected_words = [
            word
            for word, is_removed in zip(
                split_words(sample[doc_id]["text"]), removed_mask
            )
            if not is_removed
        ]
        assert split_words(actual[doc_id].text) == expected_words
        for start in (
            start
            for start in range(len(words) - 49)
            if not any(removed_mask[start : start + 50])
        ):
            assert (
                doc_id_by_shingle.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                == doc_id
            )
