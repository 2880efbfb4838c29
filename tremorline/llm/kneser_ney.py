"""Two interpolated, modified Kneser-Ney trigram models: a word model and a form model.

The word model is a ``WordModel``. The form model replaces each rare word with its shape token. Its trigram counts are
also distributed, sharded by context, so each shard needs only the lower-order probabilities to compute its own. Those
fit in a table of ``TOKENS`` squared entries, which is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit, octet_length

from tremorline.llm.arrays import lookup_sorted, find_run_starts
from tremorline.llm.count_join import LOG_UNIT, Estimator, ShardedCounts
from tremorline.llm.lexicon import TOKEN_BITS, TOKENS, Lexicon
from tremorline.llm.steps import select_texts_with_id
from tremorline.llm.word_model import WordModel, estimate_discounts
from tremorline.storage.workspace import release

# With this many shards, each holds about 8 million counts even if every possible trigram occurs.
SUFFICIENT_TRIGRAM_SHARDS = 1024


@dataclass(frozen=True)
class TrigramModel:
    """Trained word and form models. ``bigrams[v, w]`` is the lower-order probability of token w given token v."""

    words: WordModel
    lexicon: Lexicon
    trigrams: ShardedCounts
    discounts: np.ndarray
    bigrams: np.ndarray

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, the word-level ``perplexity`` and the token-level ``form_perplexity``.

        Documents with a null id or no words are dropped.
        """
        texts = select_texts_with_id(docs)
        total_bytes = _total_text_bytes(texts)
        bigrams_bc = docs.sparkSession.sparkContext.broadcast(self.bigrams.ravel())
        # Materialize one join before starting the other, so their shuffle files are never on disk at the same time.
        word_surprisals = self.words.surprises(texts, total_bytes)
        partial_scores = self.trigrams.surprises(
            texts, total_bytes, _make_trigram_estimator(self.discounts, bigrams_bc)
        )
        # Rows with the same id are summed, which preserves their mean. Add a marker row for each to count duplicates.
        for extra_df in (
            word_surprisals,
            texts.select("doc_id", lit(1).alias("copies")),
        ):
            partial_scores = partial_scores.unionByName(
                extra_df, allowMissingColumns=True
            )
        form_total = F.sum("surprise")
        word_total = F.sum("word_surprise")
        per_word_scale = LOG_UNIT / F.sum("keys")
        scored = partial_scores.groupBy("doc_id").agg(
            expr("sum(keys) DIV sum(copies)").alias("n_words"),
            exp(word_total * per_word_scale).alias("perplexity"),
            exp(form_total * per_word_scale).alias("form_perplexity"),
        )
        return scored.dropna()

    def release(self) -> None:
        """Delete the materialized counts. Call only after all results that depend on them have been computed."""
        release(self.trigrams.table)
        self.words.release()


def train_trigram_model(corpus: DataFrame, task_bytes: int = 32 << 20) -> TrigramModel:
    """Train on every word in the ``text`` column. Each task handles the n-grams of about ``task_bytes`` of text.

    A corpus with no words yields uniform distributions over both tokens and words.
    """
    total_bytes = _total_text_bytes(corpus)
    lexicon = Lexicon.fit(corpus)
    num_bigrams = TOKENS**2
    num_shards = max(
        total_bytes // task_bytes,
        4 * corpus.sparkSession.sparkContext.defaultParallelism,
    )
    trigrams = ShardedCounts.of(
        corpus,
        total_bytes,
        lexicon.trigrams,
        min(num_shards, SUFFICIENT_TRIGRAM_SHARDS),
        task_bytes,
    )

    def bin_by_suffix_and_count(keys, counts):
        return np.append(keys % num_bigrams, num_bigrams + np.minimum(counts, 5)), 1

    continuations, count_of_counts = np.split(
        trigrams.totals(num_bigrams + 6, bin_by_suffix_and_count), [num_bigrams]
    )
    continuations = continuations.reshape(TOKENS, TOKENS)
    unigrams = _interpolate(
        (continuations > 0).sum(axis=0, keepdims=True), np.float32(1 / TOKENS)
    )
    discounts = estimate_discounts(count_of_counts.astype(float))
    bigrams = _interpolate(continuations, unigrams)
    return TrigramModel(
        WordModel.fit(corpus, total_bytes, task_bytes),
        lexicon,
        trigrams,
        discounts,
        bigrams,
    )


def _make_trigram_estimator(discounts: np.ndarray, bigrams_bc: Broadcast) -> Estimator:
    """Build an estimator for the probability of a trigram's last token given its first two."""

    def fit_shard(trigrams, counts):
        starts = find_run_starts(trigrams >> TOKEN_BITS)
        applied_discounts = discounts[np.minimum(counts, 3)]
        contexts = trigrams[starts] >> TOKEN_BITS
        totals = np.add.reduceat(counts, starts)
        backoff_weights = np.add.reduceat(applied_discounts, starts) / totals
        discounted_probs = np.subtract(counts, applied_discounts, out=applied_discounts)
        discounted_probs /= np.repeat(totals, np.diff(starts, append=len(counts)))

        def compute_probabilities(keys):
            backoff_probs = (
                lookup_sorted(contexts, backoff_weights, keys >> TOKEN_BITS, 1.0)
                * bigrams_bc.value[keys % TOKENS**2]
            )
            return lookup_sorted(trigrams, discounted_probs, keys, 0.0) + backoff_probs

        return compute_probabilities

    return fit_shard


def _interpolate(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Discount and normalize each row of counts, redistributing the discounted mass according to ``lower_order``."""
    discounts = estimate_discounts(
        np.array([np.count_nonzero(counts == count) for count in range(5)])
    )
    applied_discounts = discounts.astype(np.float32)[
        np.minimum(counts, 3).astype(np.uint8)
    ]
    totals = counts.sum(axis=1, keepdims=True)
    backoff_mass = np.where(totals > 0, applied_discounts.sum(axis=1, keepdims=True), 1)
    return (
        (counts - applied_discounts + backoff_mass * lower_order)
        / np.maximum(totals, 1)
    ).astype(np.float32)


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0
