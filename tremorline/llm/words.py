"""Vectorized tokenization and hashing of Arrow text arrays, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, spread

WHITESPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about ``block_bytes`` of ``column`` to bound task memory. Rows are never split."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        starts = np.unique(offsets[:-1] // block_bytes, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> WordSpans:
        """Tokenize texts on whitespace, treating nulls as empty. ``fold_case`` lowercases ASCII letters only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so an 8-byte read is safe at any offset within a word.
        joined = b" ".join([b"", *encoded, b" " * 8])
        data = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
        is_space = (data == 32) | (data - np.uint8(9) < 5)
        starts, ends = np.ascontiguousarray(
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx, chunk_idx = spread(num_extra_chunks)
        word_idx = long_words[word_idx]
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            u64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` elements, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
