"""Vocabulary for the form model: frequent words are kept verbatim, and all others map to word shapes.

Tokens capture a text's style rather than its topic. The words themselves are scored by a separate model.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tremorline.llm.arrays import lookup_sorted, spread
from tremorline.llm.steps import map_batches
from tremorline.llm.words import BLOCK_BYTES, WordSpans, iter_text_blocks

TOKEN_BITS = 11
TOKENS = 1 << TOKEN_BITS

# A word shape combines the character classes of the first and last byte with one of four length buckets.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",",
    "\"'()",
]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            6 + byte // 128,
        )
        for byte in range(256)
    ]
)
# Every text is left-padded with two START tokens. REPEAT replaces a rare word that repeats the previous word.
START, REPEAT, FIRST_SHAPE = 0, 1, 2
FIRST_WORD_TOKEN = FIRST_SHAPE + 8 * 8 * 4


@dataclass(frozen=True)
class Lexicon:
    """Word-to-token mapping. ``words`` holds the sorted hashes of the in-vocabulary words."""

    words: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, min_count: int = 3) -> Lexicon:
        """Count all words in the ``text`` column and build the vocabulary from the most frequent ones."""

        def count_words(batches):
            for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
                hashes = np.concatenate(
                    [
                        WordSpans.of(chunk["text"]).hashes()
                        for chunk in iter_text_blocks([block])
                    ]
                )
                unique_hashes, counts = np.unique(
                    hashes.view(np.int64), return_counts=True
                )
                yield {"word": unique_hashes, "count": counts}

        partial_counts = map_batches(
            texts.select("text"), count_words, "word long, count long"
        )
        word_counts = (
            partial_counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") >= min_count)
        )
        top_words = word_counts.orderBy(desc("count"), "word").limit(
            TOKENS - FIRST_WORD_TOKEN
        )
        return cls(np.array(sorted(row.word for row in top_words.collect()), np.int64))

    def tokens(self, words: WordSpans) -> np.ndarray:
        return self._tokens(words, words.hashes().view(np.int64))

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's row index and the token trigram ending at that word, bit-packed into one integer."""
        word_counts, trigrams = [], []
        for words in _iter_word_blocks(texts):
            tokens, positions = self.tokens(words), spread(words.counts)[1]
            first, second = (
                np.where(positions >= lag, np.roll(tokens, lag), START)
                for lag in (2, 1)
            )
            word_counts.append(words.counts)
            trigrams.append((first << TOKEN_BITS | second) << TOKEN_BITS | tokens)
        return _rows(word_counts), np.concatenate(trigrams)

    def _tokens(self, words: WordSpans, hashes: np.ndarray) -> np.ndarray:
        first_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts]]
        last_class = _BYTE_TO_CHAR_CLASS[words.data[words.ends - 1]]
        shapes = (
            FIRST_SHAPE
            + (first_class * 8 + last_class) * 4
            + np.minimum((words.ends - words.starts + 1) // 4, 3)
        )
        is_repeat = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
        is_repeat[words.bounds] = False
        fallback_tokens = np.where(is_repeat[: len(hashes)], REPEAT, shapes)
        return lookup_sorted(
            self.words,
            FIRST_WORD_TOKEN + np.arange(len(self.words)),
            hashes,
            fallback_tokens,
        )


def _iter_word_blocks(texts: pa.Array) -> Iterator[WordSpans]:
    return (
        WordSpans.of(block["text"])
        for block in iter_text_blocks(
            [pa.record_batch({"text": texts})], BLOCK_BYTES // 2
        )
    )


def _rows(word_counts: list[np.ndarray]) -> np.ndarray:
    words_per_text = np.concatenate(word_counts)
    return np.repeat(np.arange(len(words_per_text), dtype=np.int32), words_per_text)
