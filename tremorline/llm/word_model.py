"""An interpolated, modified Kneser-Ney trigram model over the full vocabulary, with no text normalization.

Trigrams are sharded by middle word, so each shard holds the complete contexts of its trigrams and bigrams. It lacks
only the unigram counts of their last words, which it requests once from those words' shards. No n-gram table is
collected to the driver. Words are 48-bit hashes; the low 32 bits distinguish the neighbours of a given middle word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from tremorline.llm.arrays import (
    lengths_to_offsets,
    factorize_by_frequency,
    group_indices_by_shard,
    lookup_sorted,
    pack,
    find_run_starts,
    sum_by_key,
    unpack,
)
from tremorline.llm.count_join import LOG_UNIT
from tremorline.llm.document_sums import (
    PACKED_SUMS_SCHEMA,
    merge_sums,
    pack_sums,
    explode_sums,
)
from tremorline.llm.steps import map_batches, map_shards, save_narrow, checkpoint_step
from tremorline.llm.words import BLOCK_BYTES, WordSpans, iter_text_blocks
from tremorline.session import session_settings
from tremorline.storage.workspace import release

# Probability mass discounted from known words is distributed uniformly over a vocabulary of this size.
SPELLING_BUCKETS = 1 << 24

# Pads each text, twice at the start and once at the end. No word hash has these low bits.
_BOUNDARY_TOKEN = 0
_LOW_32_MASK = (1 << 32) - 1
# A large corpus is processed one shard range at a time, so only that range's trigrams are on disk at once.
_MAX_PASSES = 6
_PACKED_SCHEMA = "shard int, columns array<binary>"
_PACKED_WITH_SENDER_SCHEMA = f"{_PACKED_SCHEMA}, sender int"
# Sentinel sender ids for a shard's own counts. Any other sender is a shard that responded to its request.
_OWN_TRIGRAMS, _OWN_UNIGRAMS = -2, -1
# Each row of counts holds an entire shard, so the Parquet reader must not batch thousands of them.
_SINGLE_ROW_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "1"}


def estimate_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, where ``count_freqs[c]`` n-grams occur c times.

    Falls back to 0.5, 1 and 1.5 for nonzero counts if the corpus is too small or too repetitive for the estimate.
    """
    if count_freqs[1:5].all():
        counts = np.arange(1, 4)
        estimate = (
            counts
            - (counts + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[2:5]
            / count_freqs[1:4]
        )
        if (estimate > 0).all():
            return np.append(0.0, estimate)
    return np.array([0.0, 0.5, 1.0, 1.5])


@dataclass(frozen=True)
class WordModel:
    """A sharded trigram language model.

    ``tallies[n - 1, c]`` is the number of n-grams with count c (capped at 5). Column 0 holds the sum of their counts.
    """

    shards: int
    task_bytes: int
    trigrams: list[DataFrame]
    unigrams: DataFrame
    tallies: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, text_bytes: int, task_bytes: int) -> WordModel:
        """Fit the model by counting every trigram in the ``text`` column, whose total size is ``text_bytes``."""
        shard_bytes = max(task_bytes // 8, 1 << 12)
        num_shards = max(
            text_bytes // shard_bytes,
            2 * texts.sparkSession.sparkContext.defaultParallelism,
        )

        def count_trigrams(shard, rows):
            middle, first, last = map(
                np.concatenate, zip(*(_unpack_row(row) for row in rows))
            )
            words, middle = np.unique(middle, return_inverse=True)
            bigrams, bigram_idx = np.unique(
                middle << 32 | last & _LOW_32_MASK, return_inverse=True
            )
            high_bits = np.zeros(len(bigrams), np.int64)
            np.maximum.at(high_bits, bigram_idx, last >> 32)
            # The end-of-text token is never predicted. It only registers the final word with that word's shard.
            keys, counts = np.unique(
                (bigram_idx << 32 | first)[last != _BOUNDARY_TOKEN], return_counts=True
            )
            yield [
                _NgramCounts.packed(
                    shard,
                    words,
                    bigrams,
                    high_bits << 32 | bigrams & _LOW_32_MASK,
                    keys,
                    counts,
                )
            ]

        def request_unigram_counts(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                ngrams = _NgramCounts.of(row)
                last_words, unigram_counts = np.unique(
                    ngrams.followers[ngrams.pair_counts > 0], return_counts=True
                )
                groups, sender = group_indices_by_shard(last_words % num_shards), {
                    "sender": row["shard"]
                }
                yield [
                    _pack_row(shard, last_words[idx], unigram_counts[idx]) | sender
                    for shard, idx in groups
                ]
                count_freqs = [
                    *[0] * 6,
                    *_count_of_counts(ngrams.pair_counts),
                    *_count_of_counts(ngrams.counts),
                ]
                yield [{"shard": -1 - row["shard"], "tally": count_freqs}]

        def serve_unigram_counts(shard, rows):
            if shard < 0:
                yield list(rows)
                return
            by_sender = {row["sender"]: _unpack_row(row) for row in rows}
            words, counts = sum_by_key(*map(np.concatenate, zip(*by_sender.values())))
            responses = {
                dest: pack(lookup_sorted(words, counts, keys, 0))
                for dest, (keys, _) in by_sender.items()
            }
            yield [
                {"shard": dest, "sender": shard, "columns": [response]}
                for dest, response in responses.items()
            ]
            yield [
                _pack_row(shard, words, counts)
                | {
                    "sender": _OWN_UNIGRAMS,
                    "tally": [*_count_of_counts(counts), *[0] * 12],
                }
            ]

        texts, schema = (
            texts.select(lit(0).alias("doc_id"), "text"),
            f"{_PACKED_WITH_SENDER_SCHEMA}, tally array<long>",
        )
        trigrams = [
            checkpoint_step(
                map_shards(
                    _shard_trigrams(texts, num_shards, shard_range, to_score=False),
                    count_trigrams,
                    _PACKED_SCHEMA,
                )
            )
            for shard_range in _plan_passes(num_shards, text_bytes, task_bytes)
        ]
        with session_settings(texts.sparkSession, _SINGLE_ROW_BATCH_CONF):
            requests = map_batches(_union_all(trigrams), request_unigram_counts, schema)
            unigrams = save_narrow(map_shards(requests, serve_unigram_counts, schema))
        sums = dict(
            unigrams.select(posexplode("tally")).groupBy("pos").sum("col").collect()
        )
        count_freqs_by_order = np.array(
            [sums.get(pos, 0) for pos in range(18)], float
        ).reshape(3, 6)
        return cls(num_shards, task_bytes, trigrams, unigrams, count_freqs_by_order)

    def surprises(self, texts: DataFrame, text_bytes: int) -> DataFrame:
        """Return the surprisal (``word_surprise``) per ``doc_id`` and text block, in units of ``LOG_UNIT``."""
        num_shards = self.shards
        count_freqs_by_order = self.tallies

        def score_shard(shard, rows):
            rows_by_sender = {}
            for is_request, group in groupby(rows, lambda row: row["sender"] is None):
                if not is_request:
                    rows_by_sender = {row["sender"]: row for row in group}
                    continue
                compute_factors = _make_estimator(
                    rows_by_sender, num_shards, count_freqs_by_order
                )
                for middle, first, last, doc_idx, doc_ids, (block_id,) in map(
                    _unpack_row, group
                ):
                    surprisal = np.rint(
                        -np.log(compute_factors(first, middle, last)) / LOG_UNIT
                    )
                    yield [
                        pack_sums(block_id, doc_ids, np.bincount(doc_idx, surprisal))
                    ]

        trigrams = _union_all(self.trigrams).withColumn("sender", lit(_OWN_TRIGRAMS))
        model = trigrams.unionByName(self.unigrams.drop("tally"))
        partial_sums = []
        for shard_range in _plan_passes(num_shards, text_bytes, self.task_bytes):
            inputs = model.filter(
                col("shard").between(shard_range.start, shard_range.stop - 1)
            )
            inputs = inputs.unionByName(
                _shard_trigrams(texts, num_shards, shard_range, to_score=True),
                allowMissingColumns=True,
            )
            scores = map_shards(
                inputs, score_shard, PACKED_SUMS_SCHEMA, col("sender").isNull()
            )
            partial_sums.append(save_narrow(merge_sums(scores)))
        return explode_sums(_union_all(partial_sums), "word_surprise")

    def release(self) -> None:
        release(*self.trigrams, self.unigrams)


@dataclass(frozen=True)
class _NgramCounts:
    """N-gram counts for one shard.

    Bigram keys (``pairs``) pack (middle word index, last word). Trigram keys pack (bigram index, first word).
    """

    words: np.ndarray
    pairs: np.ndarray
    followers: np.ndarray
    pair_counts: np.ndarray
    trigrams: np.ndarray
    counts: np.ndarray

    @staticmethod
    def packed(shard: int, words, bigrams, last_words, trigrams, counts) -> dict:
        """Serialize counts to the row format read by ``of``. Hashes do not compress, so they are dictionary-encoded."""
        bigram_columns = np.diff(bigrams >> 32, prepend=0), *factorize_by_frequency(
            last_words
        )
        trigram_columns = np.diff(trigrams >> 32, prepend=0), *factorize_by_frequency(
            trigrams & _LOW_32_MASK
        )
        return _pack_row(shard, words, counts, *bigram_columns, *trigram_columns)

    @classmethod
    def of(cls, row: dict | None) -> _NgramCounts:
        columns = _unpack_row(row) if row else np.empty((8, 0), np.int64)
        (
            words,
            counts,
            word_deltas,
            last_vocab,
            last_codes,
            bigram_deltas,
            first_vocab,
            first_codes,
        ) = columns
        last_words = last_vocab[last_codes]
        trigrams = np.cumsum(bigram_deltas) << 32 | first_vocab[first_codes]
        bigrams = np.cumsum(word_deltas) << 32 | last_words & _LOW_32_MASK
        return cls(
            words,
            bigrams,
            last_words,
            np.bincount(trigrams >> 32, minlength=len(bigrams)),
            trigrams,
            counts,
        )


def _make_estimator(
    rows_by_sender: dict[int, dict], num_shards: int, count_freqs_by_order: np.ndarray
) -> Callable:
    """Build a function for one shard that computes each trigram's factor in the probability of its text.

    The factor is P(last | first, middle) / P(last) * P(middle). The unigram probabilities cancel out over a text,
    so the shard does not need P(last) for unseen bigrams.
    """
    ngrams = _NgramCounts.of(rows_by_sender.get(_OWN_TRIGRAMS))
    discounts = [estimate_discounts(freqs) for freqs in count_freqs_by_order]
    total = max(count_freqs_by_order[0, 0], 1)
    oov_prob = (
        count_freqs_by_order[0, 1:] @ discounts[0][[1, 2, 3, 3, 3]] / total or 1
    ) / SPELLING_BUCKETS

    def compute_unigram_probs(counts):
        return (counts - discounts[0][np.minimum(counts, 3)]) / total + oov_prob

    words = ngrams.words
    bigrams = ngrams.pairs
    trigrams = ngrams.trigrams
    has_count = ngrams.pair_counts > 0
    last_words, inverse = np.unique(ngrams.followers[has_count], return_inverse=True)
    unigram_counts = np.zeros(len(last_words), np.int64)
    last_probs = np.ones(len(bigrams))
    for sender, idx in group_indices_by_shard(last_words % num_shards):
        unigram_counts[idx] = unpack(rows_by_sender[sender]["columns"][0])
    last_probs[has_count] = compute_unigram_probs(unigram_counts)[inverse]
    unigrams = (
        _unpack_row(rows_by_sender[_OWN_UNIGRAMS])
        if _OWN_UNIGRAMS in rows_by_sender
        else np.empty((2, 0), np.int64)
    )
    middle_probs = compute_unigram_probs(lookup_sorted(*unigrams, words, 0))
    bigram_terms, bigram_backoff = _apply_discounts(
        ngrams.pair_counts, bigrams >> 32, len(words), discounts[1]
    )
    contexts, inverse = np.unique(
        bigrams[trigrams >> 32] & ~_LOW_32_MASK | trigrams & _LOW_32_MASK,
        return_inverse=True,
    )
    trigram_terms, trigram_backoff = _apply_discounts(
        ngrams.counts, inverse, len(contexts), discounts[2]
    )
    bigram_terms /= last_probs
    trigram_terms /= last_probs[trigrams >> 32]
    word_indices = np.arange(len(words))
    bigram_indices = np.arange(len(bigrams))

    def compute_factors(first, middle, last):
        key_prefix = lookup_sorted(words, word_indices, middle, -1) << 32
        bigram_idx = lookup_sorted(bigrams, bigram_indices, key_prefix | last, -1)
        is_known = bigram_idx >= 0
        ratio = lookup_sorted(words, bigram_backoff, middle, 1.0)
        ratio[is_known] += bigram_terms[bigram_idx[is_known]]
        ratio *= lookup_sorted(contexts, trigram_backoff, key_prefix | first, 1.0)
        ratio[is_known] += lookup_sorted(
            trigrams, trigram_terms, bigram_idx[is_known] << 32 | first[is_known], 0.0
        )
        ratio[last == _BOUNDARY_TOKEN] = 1
        return ratio * np.where(
            middle == _BOUNDARY_TOKEN,
            1,
            lookup_sorted(words, middle_probs, middle, oov_prob),
        )

    return compute_factors


def _apply_discounts(
    counts: np.ndarray, contexts: np.ndarray, num_contexts: int, discounts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the discounted probability of each n-gram and the backoff weight of each context."""
    ngram_discounts = discounts[np.minimum(counts, 3)]
    totals = np.bincount(contexts, counts, num_contexts)
    backoff = np.where(
        totals > 0, np.bincount(contexts, ngram_discounts, num_contexts), 1
    ) / np.maximum(totals, 1)
    return (counts - ngram_discounts) / np.maximum(totals, 1)[contexts], backoff


def _shard_trigrams(
    texts: DataFrame, num_shards: int, shard_range: range, to_score: bool
) -> DataFrame:
    """Pack trigrams, sorted by middle word, into one row per text block and shard in ``shard_range``.

    If ``to_score`` is set, also include the document each trigram came from.
    """

    def partition_trigrams(batches):
        for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
            first, middle, last, rows = map(
                np.concatenate, zip(*_extract_trigrams(block, num_shards, shard_range))
            )
            doc_ids = block["doc_id"].to_numpy()
            packed_rows = []
            for shard, idx in group_indices_by_shard(middle % num_shards):
                idx = idx[np.argsort(middle[idx])]
                if to_score:
                    in_shard = np.bincount(rows[idx], minlength=len(block)) > 0
                    extra_columns = (
                        last[idx] & _LOW_32_MASK,
                        np.cumsum(in_shard)[rows[idx]] - 1,
                        doc_ids[in_shard],
                        doc_ids[:1],
                    )
                else:
                    extra_columns = (last[idx],)
                packed_rows.append(
                    _pack_row(
                        shard, middle[idx], first[idx] & _LOW_32_MASK, *extra_columns
                    )
                )
            yield packed_rows

    return map_batches(texts, partition_trigrams, _PACKED_SCHEMA)


def _extract_trigrams(
    block: pa.RecordBatch, num_shards: int, shard_range: range
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (first word, middle word, last word, row index) arrays for trigrams whose shard is in ``shard_range``."""
    row_offset = 0
    for texts in iter_text_blocks([block], BLOCK_BYTES // 2):
        words = WordSpans.of(texts["text"])
        hashes = (words.hashes() >> np.uint64(16)).view(np.int64)
        # Adjacent texts share one boundary token, which ends the first and starts the second.
        tokens = np.insert(
            hashes + (hashes & _LOW_32_MASK == _BOUNDARY_TOKEN),
            words.bounds,
            _BOUNDARY_TOKEN,
        )
        shard = tokens[:-1] % num_shards
        pos = np.flatnonzero((shard >= shard_range.start) & (shard < shard_range.stop))
        rows = (
            row_offset
            + np.searchsorted(lengths_to_offsets(words.counts + 1), pos, "right")
            - 1
        )
        yield np.where(
            tokens[pos] == _BOUNDARY_TOKEN, _BOUNDARY_TOKEN, tokens[pos - 1]
        ), tokens[pos], tokens[pos + 1], rows
        row_offset += len(texts)


def _plan_passes(num_shards: int, text_bytes: int, task_bytes: int) -> list[range]:
    num_passes = min(text_bytes // (4 * task_bytes) + 1, _MAX_PASSES, num_shards)
    return [
        range(num_shards * i // num_passes, num_shards * (i + 1) // num_passes)
        for i in range(num_passes)
    ]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]


def _pack_row(shard: int, sorted_keys: np.ndarray, *columns: np.ndarray) -> dict:
    return {
        "shard": shard,
        "columns": [pack(np.diff(sorted_keys, prepend=0)), *map(pack, columns)],
    }


def _unpack_row(row: dict) -> list[np.ndarray]:
    deltas, *columns = map(unpack, row["columns"])
    return [np.cumsum(deltas), *columns]
