"""Bag-of-character-n-gram features and a linear softmax classifier over their averaged embeddings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tremorline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lookup_sorted,
    mix64,
    spread,
    sum_by_key,
)
from tremorline.llm.words import WordSpans

SHORTEST, LONGEST = 3, 7
# Smoothing term added to each text's word count, so one weak subword cannot dominate a very short text.
PADDING_WORDS = 50

LEARNING_RATE = 0.2
# A penalty on each embedding's norm shrinks subwords that only fit an outlier toward zero. Like sampling noise,
# it scales with the square root of the number of examples.
LENGTH_PENALTY, WEIGHT_DECAY = 0.00075, 0.01


def extract_subwords(
    texts: pa.Array, hash_filter: Callable | None = None
) -> tuple[np.ndarray, ...]:
    """Return four arrays: the row index and word id of each word occurrence, and the word id and hash of each subword.

    Subwords are the character n-grams of a lowercased word padded with a space on each side. They are extracted once
    per distinct word. ``hash_filter`` takes an array of hashes and returns a Boolean mask of those to keep.
    """
    words = WordSpans.of(texts, fold_case=True)
    unique_hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    word_idx, offsets = spread(
        words.ends[occurrence_idx] - words.starts[occurrence_idx] + 2
    )
    word_bytes = words.data[words.starts[occurrence_idx][word_idx] + offsets - 1]
    word_bytes[word_bytes - np.uint8(9) < 5] = ord(" ")
    chars = np.frombuffer(
        word_bytes.tobytes().decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )

    word_idx = (np.cumsum(chars == ord(" ")) - 1) // 2
    rolling_hash = mix64(chars)
    parent_ids = []
    subwords = []
    for length in range(2, LONGEST + 1):
        rolling_hash = (rolling_hash[:-1] ^ chars[length - 1 :]) * GOLDEN_GAMMA
        if length >= SHORTEST:
            hashes = rolling_hash.view(np.int64)
            within_word = word_idx[: len(rolling_hash)] == word_idx[length - 1 :]
            selected_idx = np.flatnonzero(
                within_word & hash_filter(hashes) if hash_filter else within_word
            )
            parent_ids.append(word_idx[selected_idx])
            subwords.append(hashes[selected_idx])
    return (
        spread(words.counts)[0],
        word_ids,
        np.concatenate(parent_ids),
        np.concatenate(subwords),
    )


def count_subwords(
    rows, word_ids, parent_ids, subwords
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, subword ids and counts, sorted by row.

    Takes the output of ``extract_subwords`` with the subword hashes replaced by integer ids.
    """
    subwords = subwords[np.argsort(parent_ids, kind="stable")]
    sizes = np.bincount(parent_ids, minlength=len(word_ids))
    row_word_keys, freqs = np.unique(rows << 32 | word_ids, return_counts=True)
    rows, word_ids = np.divmod(row_word_keys, 1 << 32)
    idx, offsets = spread(sizes[word_ids])
    keys, counts = sum_by_key(
        rows[idx] << 32 | subwords[lengths_to_offsets(sizes)[word_ids][idx] + offsets],
        freqs[idx],
    )
    return *np.divmod(keys, 1 << 32), counts


@dataclass(frozen=True)
class SubwordBags:
    """Sparse counts of dictionary subwords for ``size`` texts, normalized by each text's smoothed word count."""

    size: int
    rows: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, dictionary: np.ndarray) -> SubwordBags:
        # Prefilter on the hash prefix to eliminate most subwords before the binary search.
        prefix_mask = np.zeros(1 << 20, bool)
        prefix_mask[dictionary >> 44] = True
        rows, word_ids, parent_ids, hashes = extract_subwords(
            texts, lambda hashes: prefix_mask[hashes >> 44]
        )
        subword_ids = lookup_sorted(dictionary, np.arange(len(dictionary)), hashes, -1)
        row, subword, count = count_subwords(
            rows, word_ids, parent_ids[subword_ids >= 0], subword_ids[subword_ids >= 0]
        )
        return cls(
            len(texts), row, subword, count / (np.bincount(rows)[row] + PADDING_WORDS)
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier over subword embeddings.

    ``vectors`` has one row per hash in the sorted ``dictionary``. Out-of-vocabulary subwords map to the zero vector.
    """

    dictionary: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return both class probabilities for each text. The layer is linear, so it can be applied before averaging."""
        logits = (
            _sparse_matmul(
                bags.rows,
                bags.shares,
                self.vectors @ self.weights,
                bags.subwords,
                bags.size,
            )
            + self.biases
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @classmethod
    def fit(
        cls,
        dictionary: np.ndarray,
        bags: SubwordBags,
        labels: np.ndarray,
        dimensions: int = 16,
        steps: int = 200,
    ) -> SubwordClassifier:
        """Jointly train the embeddings and softmax layer on 0/1 labels, minimizing cross-entropy with Adam."""
        initial_weights = np.random.default_rng(0).normal(size=(dimensions, 2))
        model = cls(
            dictionary,
            np.zeros((len(dictionary), dimensions)),
            initial_weights,
            np.zeros(2),
        )
        params = (model.vectors, model.weights, model.biases)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            for param, m, v, gradient in zip(
                params, first_moments, second_moments, model._gradients(bags, labels)
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                param -= LEARNING_RATE * (1 - step / steps) * direction
        return model

    def _gradients(
        self, bags: SubwordBags, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        errors = self.probabilities(bags) - np.eye(2)[labels]
        subword_grads = _sparse_matmul(
            bags.subwords, bags.shares, errors, bags.rows, len(self.dictionary)
        )
        norms = np.linalg.norm(self.vectors, axis=1, keepdims=True)
        return (
            subword_grads @ self.weights.T
            + LENGTH_PENALTY * np.sqrt(bags.size) * self.vectors / (norms + 0.1),
            self.vectors.T @ subword_grads + WEIGHT_DECAY * self.weights,
            errors.sum(axis=0),
        )


def _sparse_matmul(
    rows: np.ndarray,
    values: np.ndarray,
    matrix: np.ndarray,
    cols: np.ndarray,
    size: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix by ``matrix``, adding ``values[i] * matrix[cols[i]]`` to output row ``rows[i]``."""
    return np.column_stack(
        [np.bincount(rows, values * column[cols], size) for column in matrix.T]
    )
