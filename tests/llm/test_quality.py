from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    with_duplicate_and_null_id_rows,
    split_words,
)
from tremorline.llm import queries
from tremorline.llm.kneser_ney import train_trigram_model
from tremorline.llm.lexicon import START, TOKENS
from tremorline.llm.quality import score_quality
from tremorline.llm.word_model import SPELLING_BUCKETS, WordModel, estimate_discounts
from tremorline.llm.words import WordSpans


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(
        self, counts: Counter, vocab_size: int = TOKENS, lower_orders: int = 2
    ):
        self.followers = defaultdict(Counter)
        self.outcomes = vocab_size
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        self.discounts = estimate_discounts(
            np.bincount(list(counts.values()), minlength=5)
        )
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        self.lower = (
            ReferenceKneserNeyModel(continuation_counts, vocab_size, lower_orders - 1)
            if lower_orders
            else None
        )

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.lower.chance(ngram[1:]) if self.lower else 1 / self.outcomes
        )
        next_token_counts = self.followers.get(ngram[:-1])
        if not next_token_counts:
            return lower_order_prob
        count, discount_mass = next_token_counts[ngram[-1]], sum(
            self.discounts[min(count, 3)] for count in next_token_counts.values()
        )
        return (
            count - self.discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / next_token_counts.total()


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(np.array([0, 100, 50, 25, 10])) == pytest.approx(
        [0, 0.5, 1.25, 2.2]
    )
    assert estimate_discounts(np.array([0, 7, 0, 0, 0])).tolist() == [0, 0.5, 1, 1.5]


def test_sharded_perplexities_match_reference_model(spark, sample):
    texts = [row["text"] for row in sample.values() if len(row["text"]) < 1500]
    train_texts = texts[:150]
    eval_texts = texts[140:165] + EDGE_CASE_TEXTS
    model = train_trigram_model(documents(spark, train_texts), task_bytes=1000)

    def token_trigrams(text):
        tokens = [
            START,
            START,
            *model.lexicon.tokens(WordSpans.of(pa.array([text]))).tolist(),
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def word_trigrams(text):
        words = [START, START, *split_words(text)]
        return list(zip(words, words[1:], words[2:]))

    token_reference = ReferenceKneserNeyModel(
        Counter(ngram for text in train_texts for ngram in token_trigrams(text))
    )
    word_reference = ReferenceKneserNeyModel(
        Counter(ngram for text in train_texts for ngram in word_trigrams(text)),
        SPELLING_BUCKETS,
    )
    assert model.bigrams.sum(axis=1) == pytest.approx(1, abs=1e-4)
    actual = collect_by_id(
        model.perplexities(
            with_duplicate_and_null_id_rows(documents(spark, eval_texts * 3), 0)
        )
    )
    assert set(actual) == {
        doc_id for doc_id, text in enumerate(eval_texts * 3) if split_words(text)
    }
    for doc_id in actual.keys() & range(len(eval_texts)):
        token_surprisals = [
            -math.log(token_reference.chance(ngram))
            for ngram in token_trigrams(eval_texts[doc_id])
        ]
        word_surprisals = [
            -math.log(word_reference.chance(ngram))
            for ngram in word_trigrams(eval_texts[doc_id])
        ]
        expected = (
            len(token_surprisals),
            math.exp(np.mean(word_surprisals)),
            math.exp(np.mean(token_surprisals)),
        )
        assert actual[doc_id][1:] == pytest.approx(expected, rel=1e-3)


def test_surprisal_has_one_row_per_document_across_shards(spark):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, 200)) for _ in range(20)]
    docs = documents(spark, texts).select("doc_id", "text")
    total_bytes = sum(map(len, texts))
    model = train_trigram_model(docs, task_bytes=total_bytes // 6)
    assert sorted(
        row.doc_id for row in model.words.surprises(docs, total_bytes).collect()
    ) == [*range(20)]
    form_surprisals_df = model.trigrams.surprises(
        docs, total_bytes, lambda *_: lambda keys: np.ones(len(keys))
    )
    assert sorted(form_surprisals_df.collect()) == [
        (doc_id, 200, 0) for doc_id in range(20)
    ]


def test_stored_trigrams_are_smaller_than_raw_hashes(spark):
    rng = random.Random(0)
    text = " ".join(rng.choices(random_words(rng, 1000), k=300_000))
    model = WordModel.fit(documents(spark, [text]), len(text), 32 << 20)
    stored_bytes = sum(
        len(column)
        for part in model.trigrams
        for row in part.collect()
        for column in row.columns
    )
    assert stored_bytes < 4 * model.tallies[2, 1:].sum()


def test_word_model_does_not_cap_vocabulary_size(spark):
    words = sorted(set(random_words(random.Random(0), 20 * TOKENS)))
    model = train_trigram_model(
        documents(spark, [" ".join(words), *[" ".join(words[:TOKENS])] * 2])
    )
    assert (
        model.words.tallies[:, 1:].sum(axis=1).tolist() == [len(words)] * 3
        and len(words) > 10 * TOKENS
    )


def test_rare_word_order_affects_perplexity(spark):
    # Synthetic words. The rare ones share a word shape and are too infrequent to get their own tokens.
    frequent = [f"w{i}" for i in range(TOKENS)]
    rare = [f"r{i:04}r" for i in range(300)]
    model = train_trigram_model(
        documents(spark, [" ".join(frequent)] * 5 + [" ".join(rare)] * 2)
    )
    texts = [" ".join(rare), " ".join(random.Random(0).sample(rare, len(rare)))]
    actual = collect_by_id(model.perplexities(documents(spark, texts)))
    assert actual[1].form_perplexity == actual[0].form_perplexity
    assert actual[1].perplexity > 100 * actual[0].perplexity


def test_empty_training_set_gives_uniform_distribution(spark):
    model = train_trigram_model(documents(spark, []))
    actual = collect_by_id(model.perplexities(documents(spark, ["any three words"])))
    assert actual[0][1:] == pytest.approx((3, SPELLING_BUCKETS, TOKENS), rel=1e-3)


def test_rejects_gibberish_with_prose_structure(spark):
    rng = random.Random(0)

    def make_vocab(letters: str) -> list[str]:
        return ["".join(rng.choices(letters, k=8)) for _ in range(4 * TOKENS)]

    def make_prose(nouns: list[str]) -> str:
        return " ".join(f"the {noun}" for noun in rng.sample(nouns, 300))

    # Both vocabularies are synthetic; the second never occurs in the training text.
    seen_vocab = make_vocab("abcdefgh")
    unseen_vocab = make_vocab("stuvwxyz")
    docs = documents(
        spark, [*(make_prose(seen_vocab) for _ in range(220)), make_prose(unseen_vocab)]
    )
    actual = collect_by_id(score_quality(docs, docs.filter("doc_id < 200")))
    assert [doc_id for doc_id, row in actual.items() if not row.kept] == [220]
    assert actual[220].form_perplexity < actual[220].form_threshold


def test_thresholds_are_computed_per_language(spark):
    rng = random.Random(0)

    def make_prose():
        return " ".join(
            rng.choices(["the cat sat.", "a dog ran home.", "the dog sat down."], k=60)
        )

    # Synthetic data: the all-caps text simulates spam and the numeric text simulates an unseen language.
    numeric_texts = [
        " ".join(str(rng.randrange(10**6)) for _ in range(100)) for _ in range(4)
    ]
    texts = [
        *(make_prose() for _ in range(40)),
        *["BUY!! NOW!! " * 50] * 60,
        *numeric_texts,
        None,
        " ",
        make_prose(),
    ]
    langs = ["en"] * 101 + [None] * 3 + ["en", "en", "xx"]
    docs = with_duplicate_and_null_id_rows(documents(spark, texts, langs=langs), 30)
    actual = collect_by_id(
        score_quality(docs, docs.filter("doc_id < 20 OR lang = 'xx'"))
    )
    assert len(actual) == len(texts)
    assert sorted(doc_id for doc_id, row in actual.items() if row.kept) == [
        *range(40),
        101,
        102,
        103,
        106,
    ]
    assert actual[104][2:] == (0, None, None, False, None, None)


def test_predictions_agree_with_held_out_labels(spark, large_data_dir):
    docs, labels = (
        queries.read_table(spark, large_data_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
