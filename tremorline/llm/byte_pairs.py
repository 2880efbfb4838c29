"""Byte-level BPE encoding and decoding of documents. Neither requires a shuffle; only the vocabulary is broadcast."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorline.llm.arrays import to_list_array, lengths_to_offsets
from tremorline.llm.steps import map_batches
from tremorline.llm.transducer import MergeTransducer
from tremorline.llm.utf8 import IncrementalUtf8Decoder
from tremorline.llm.words import BLOCK_BYTES, iter_text_blocks

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. Rank files are applied with the Unicode 16 character tables,
# so these code points are pre-tokenized as symbols.
NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_NEWER_UNICODE_CLASS = "".join(
    re.sub(r"\w+", lambda match: chr(int(match[0], 16)), span)
    for span in NEWER_UNICODE_CODE_POINTS.split()
)
# Match one wide range first: it rejects most text much faster than the many narrow ranges do.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_CLASS[0]}-{_NEWER_UNICODE_CLASS[-1]}](?<=[{_NEWER_UNICODE_CLASS}])"
)
_PIECE_BATCH_SIZE = 65_536


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class Vocabulary:
    """BPE encoder and decoder without special tokens. Lookup tables are built lazily on each worker.

    The split ``pattern`` must not contain capturing groups or match the empty string.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        pieces_per_text = [self._split(text or "") for text in texts]
        data = np.frombuffer("".join(map("".join, pieces_per_text)).encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
        piece_offsets = char_offsets[
            lengths_to_offsets(
                np.fromiter(map(len, chain.from_iterable(pieces_per_text)), np.int64)
            )
        ]
        ids, counts = [], []
        for start in range(0, len(piece_offsets), _PIECE_BATCH_SIZE):
            batch_offsets = piece_offsets[start : start + _PIECE_BATCH_SIZE + 1]
            batch_ids, token_offsets = self._transducer.encode(
                data[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
            ids.append(batch_ids)
            counts.append(np.diff(token_offsets))
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(counts))[
                lengths_to_offsets([len(pieces) for pieces in pieces_per_text])
            ],
        )

    def decode(self, ids: Sequence[int]) -> str:
        return "".join(self.decode_stream([ids]))

    def decode_stream(self, id_chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token ids. Unknown ids and invalid UTF-8 are replaced with U+FFFD."""
        decoder = IncrementalUtf8Decoder()
        unknown_id = len(self._tokens) - 1
        for ids in map(np.asarray, id_chunks):
            lookup_ids = np.where(
                (ids >= 0) & (ids < unknown_id), ids, unknown_id
            ).astype(np.int64)
            yield decoder.feed(self._tokens.take(lookup_ids).buffers()[2].to_pybytes())
        yield decoder.close()

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(_NEWER_UNICODE_PATTERN.sub("\ufffd", text))
        return [text[match.start() : match.end()] for match in matches]

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [
                id_to_token.get(rank, "\ufffd".encode())
                for rank in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )


class Tokenizer:
    """DataFrame tokenizer backed by a broadcast vocabulary. Preserves all rows, including duplicates and null ids."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of the full ``text``. Null or empty text gives an empty array.

        If ``round_trip`` is set, also decode the ids into a ``decoded`` column within the same task.
        """
        broadcast_vocabulary = self._vocabulary

        def encode_batches(batches):
            vocabulary = broadcast_vocabulary.value
            for block in iter_text_blocks(batches, BLOCK_BYTES // 4):
                ids, offsets = vocabulary.encode(block["text"].to_pylist())
                decoded = (
                    {
                        "decoded": list(
                            map(vocabulary.decode, np.split(ids, offsets[1:-1]))
                        )
                    }
                    if round_trip
                    else {}
                )
                yield {
                    "doc_id": block["doc_id"],
                    "ids": to_list_array(ids, offsets),
                    **decoded,
                }

        schema = "doc_id long, ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        return map_batches(
            docs.select(col("doc_id").cast("long"), "text"), encode_batches, schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``text`` decoded from ``ids``.

        A null or empty array decodes to an empty string. Null token ids are treated as unknown.
        """
        broadcast_vocabulary = self._vocabulary

        def decode_batches(batches):
            for batch in batches:
                id_arrays = (
                    row.values.fill_null(-1).to_numpy() if row.is_valid else []
                    for row in batch["ids"]
                )
                yield {
                    "doc_id": batch["doc_id"],
                    "text": list(map(broadcast_vocabulary.value.decode, id_arrays)),
                }

        inputs = encoded.select(col("doc_id").cast("long"), "ids")
        return map_batches(inputs, decode_batches, "doc_id long, text string")
