from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    with_duplicate_and_null_id_rows,
)
from tremorline.llm import queries
from tremorline.llm.subwords import LONGEST, SHORTEST, extract_subwords
from tremorline.llm.toxicity import score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def test_subwords_are_the_character_ngrams_of_each_word():
    row_indices, word_ids, subword_word_ids, hashes = extract_subwords(
        pa.array(["Ñandú a\tñandú", None, "😀bc"])
    )
    assert row_indices.tolist() == [0, 0, 0, 2]
    hashes_per_word = [
        sorted(hashes[subword_word_ids == word_id]) for word_id in word_ids
    ]
    assert hashes_per_word[0] == hashes_per_word[2]
    expected_counts = [
        sum(max(length + 3 - n, 0) for n in range(SHORTEST, LONGEST + 1))
        for length in (5, 1, 5, 3)
    ]
    assert [len(set(word_hashes)) for word_hashes in hashes_per_word] == expected_counts


def test_detects_unseen_misspellings_and_handles_edge_case_rows(spark):
    rng = random.Random(0)

    def make_text(*extra_words):
        return " ".join([*random_words(rng, 60), *extra_words])

    # The insults and their misspellings are synthetic.
    train_texts = [
        make_text("snorkwit", "plonktor") if doc_id % 4 == 0 else make_text()
        for doc_id in range(200)
    ]
    docs = documents(
        spark,
        [
            *train_texts,
            make_text("snorkwitt", "PLONKT0R", "snoorkwit"),
            make_text(),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (201, None),
        (None, 1),
        (0, 1),
        (999, 1),
    ]
    model = train_toxicity(
        with_duplicate_and_null_id_rows(docs, 0),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        examples_per_class=80,
    )
    scores = {
        doc_id: row.score
        for doc_id, row in collect_by_id(score_toxicity(docs, model)).items()
    }
    assert [doc_id for doc_id in sorted(scores) if scores[doc_id] >= 0.3] == list(
        range(0, 201, 4)
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        score_toxicity(with_duplicate_and_null_id_rows(docs, 0), model).count()
        == len(scores) + 2
    )


def test_detects_rare_insults_among_many_common_ones(spark):
    rng = random.Random(0)
    # Synthetic insults. The common ones alone produce thousands of subwords.
    common = ["".join(rng.choices("ijklmnopqrstu", k=8)) for _ in range(300)]
    rare = "vwxyzzyx"
    insults = (
        [rng.sample(common, 100) for _ in range(80)] + [[rare] * 3] * 10 + [[]] * 200
    )
    docs = documents(
        spark,
        [
            " ".join(random_words(rng, 60) + extra_words)
            for extra_words in [*insults, [rare + "x"] * 3]
        ],
    )
    labels = spark.createDataFrame(
        [
            (doc_id, int(bool(extra_words)))
            for doc_id, extra_words in enumerate(insults)
        ],
        LABELS_SCHEMA,
    )
    model = train_toxicity(docs, labels)
    assert np.isin(extract_subwords(pa.array([rare]))[3], model.dictionary).all()
    flagged_ids = [
        doc_id
        for doc_id, row in sorted(collect_by_id(score_toxicity(docs, model)).items())
        if row.score >= 0.3
    ]
    assert flagged_ids == [*range(90), len(insults)]


def test_single_class_training_gives_constant_score(spark):
    docs = documents(spark, ["calm words", "other words", None])
    model = train_toxicity(docs, spark.createDataFrame([(0, 0), (2, 0)], LABELS_SCHEMA))
    (score,) = {row.score for row in score_toxicity(docs, model).collect()}
    assert score < 0.3


def test_held_out_precision_and_recall(spark, large_data_dir):
    labels = queries.read_table(spark, large_data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, large_data_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    toxic, predicted = np.array(
        [(row.toxic, row.predicted) for row in rows if row.held_out], bool
    ).T
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.9
