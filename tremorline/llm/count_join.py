"""Distributed n-gram counts and their join with the n-grams of a corpus.

Each n-gram is encoded as a non-negative integer key with its last token in the low bits. Keys that differ only in
that token map to the same shard. To score a corpus, its keys are counted per document, packed, and joined with the
shards. The join is salted: the corpus is split into slices and each shard is replicated per slice, so hot keys are
spread over more tasks as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from tremorline.llm.arrays import (
    group_indices_by_shard,
    pack,
    find_run_starts,
    mix64,
    sum_by_key,
    unpack,
)
from tremorline.llm.document_sums import PACKED_SUMS_SCHEMA, pack_sums, explode_sums
from tremorline.llm.lexicon import TOKEN_BITS
from tremorline.llm.steps import map_batches, checkpoint_step
from tremorline.llm.words import BLOCK_BYTES, iter_text_blocks

# Maps texts to the row index (in ascending order) and key of each n-gram.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Takes a shard's sorted keys and counts, and returns a function estimating probabilities for any keys of that shard.
Estimator = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]]

# Fixed-point unit for summing log probabilities, so that scores do not depend on summation order.
LOG_UNIT = 2.0**-12

_COUNTS_SCHEMA = "shard int, keys binary, counts binary"
_REQUESTS_SCHEMA = (
    f"{_COUNTS_SCHEMA}, holders binary, rows binary, doc_ids binary, block long"
)


@dataclass(frozen=True)
class ShardedCounts:
    """Sharded n-gram counts. ``table`` has one row per shard, containing its sorted keys and their counts."""

    keys_of: KeyExtractor
    shards: int
    task_bytes: int
    table: DataFrame

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        text_bytes: int,
        extract_keys: KeyExtractor,
        num_shards: int,
        task_bytes: int,
    ) -> ShardedCounts:
        """Count the keys in the ``text`` column. Each task covers about ``task_bytes`` of the total ``text_bytes``."""

        def count_keys(batches):
            for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
                keys, counts = np.unique(
                    extract_keys(block["text"])[1], return_counts=True
                )
                shard_groups = group_indices_by_shard(_assign_shards(keys, num_shards))
                yield [
                    {"shard": shard, **_pack_counts(keys[indices], counts[indices])}
                    for shard, indices in shard_groups
                ]

        num_slices = text_bytes // (num_shards * task_bytes) + 1
        partial_counts = _merge_counts(
            map_batches(texts.select("text"), count_keys, _COUNTS_SCHEMA), num_slices
        )
        packed_empty = lit(pack(np.empty(0, np.int64)))
        shard_ids = texts.sparkSession.range(num_shards, numPartitions=1)
        empty_shards = shard_ids.select(
            col("id").cast("int"), packed_empty, packed_empty
        )
        return cls(
            extract_keys,
            num_shards,
            task_bytes,
            checkpoint_step(_merge_counts(partial_counts.union(empty_shards))),
        )

    def totals(
        self, size: int, extract_entries: Callable[[np.ndarray, np.ndarray], tuple]
    ) -> np.ndarray:
        """Aggregate all shards into ``size`` sums. ``extract_entries`` maps keys and counts to (indices, values)."""

        def compute_partial_sums(batches):
            for batch in batches:
                sums = np.zeros(size, np.int64)
                for row in batch.to_pylist():
                    np.add.at(sums, *extract_entries(*_unpack_counts(row)))
                positions = np.flatnonzero(sums)
                shard_groups = group_indices_by_shard(positions % 16)
                yield [
                    {
                        "shard": shard,
                        **_pack_counts(positions[indices], sums[positions[indices]]),
                    }
                    for shard, indices in shard_groups
                ]

        sums = np.zeros(size, np.float32)
        for positions, values in map(
            _unpack_counts,
            _merge_counts(
                map_batches(self.table, compute_partial_sums, _COUNTS_SCHEMA)
            ).collect(),
        ):
            sums[positions] = values
        return sums

    def surprises(
        self, texts: DataFrame, text_bytes: int, estimator: Estimator
    ) -> DataFrame:
        """Return the n-gram count (``keys``) and total surprisal (``surprise``) per ``doc_id`` and block.

        Surprisal is expressed in units of ``LOG_UNIT``.
        """
        extract_keys = self.keys_of
        num_shards = self.shards

        def score_requests(batches):
            for _, group in _group_by_shard_and_slice(batches):
                estimate_probabilities = estimator(*_unpack_counts(next(group)))
                for request in group:
                    (keys, counts), rows = _unpack_counts(request), unpack(
                        request["rows"]
                    )
                    key_surprisal = np.rint(
                        -np.log(estimate_probabilities(keys)) / LOG_UNIT
                    )
                    surprisal = (
                        np.repeat(key_surprisal, unpack(request["holders"])) * counts
                    )
                    sums = np.bincount(rows, counts), np.bincount(rows, surprisal)
                    yield [
                        pack_sums(request["block"], unpack(request["doc_ids"]), *sums)
                    ]

        num_slices = text_bytes // (num_shards * self.task_bytes) + 1
        requests = _with_salt(
            map_batches(
                texts,
                lambda batches: _build_lookup_requests(
                    batches, extract_keys, num_shards
                ),
                _REQUESTS_SCHEMA,
            ),
            num_slices,
        )
        replicated_counts = self.table.withColumn(
            "slice", explode(sequence(lit(0), lit(num_slices - 1)))
        )
        combined = requests.unionByName(
            replicated_counts, allowMissingColumns=True
        ).repartition("shard", "slice")
        counts_first = combined.sortWithinPartitions(
            "shard", "slice", col("rows").isNotNull()
        )
        return explode_sums(
            map_batches(counts_first, score_requests, PACKED_SUMS_SCHEMA),
            "keys",
            "surprise",
        )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor, num_shards: int
) -> Iterator[list[dict]]:
    """Build one lookup request per text block and shard.

    ``holders`` is the document frequency of each key. ``counts`` and ``rows`` store the occurrence count and the
    index into ``doc_ids`` for each (key, document) pair.
    """
    for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
        (rows, keys, counts), doc_ids, requests = (
            _count_row_key_pairs(*extract_keys(block["text"])),
            block["doc_id"].to_numpy(),
            [],
        )
        for shard, indices in group_indices_by_shard(_assign_shards(keys, num_shards)):
            starts = find_run_starts(keys[indices])
            in_shard = np.bincount(rows[indices], minlength=len(block)) > 0
            doc_fields = {
                "holders": pack(np.diff(starts, append=len(indices))),
                "rows": pack(np.cumsum(in_shard)[rows[indices]] - 1),
                "doc_ids": pack(doc_ids[in_shard]),
                "block": doc_ids[0],
            }
            requests.append(
                {
                    "shard": shard,
                    **_pack_counts(keys[indices[starts]], counts[indices]),
                    **doc_fields,
                }
            )
        yield requests


def _count_row_key_pairs(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, key) pairs and their counts, sorted by key."""
    order = np.argsort(keys, kind="stable")
    rows, keys = rows[order], keys[order]
    starts = find_run_starts(keys, rows)
    return rows[starts], keys[starts], np.diff(starts, append=len(keys))


def _merge_counts(counts: DataFrame, num_slices: int = 1) -> DataFrame:
    """Sum counts into one row per shard and slice, merging whenever buffered keys outnumber those already merged."""

    def sum_partials(partials):
        return sum_by_key(*map(np.concatenate, zip(*partials)))

    def merge_partition(batches):
        for (shard, _), rows in _group_by_shard_and_slice(batches):
            partials, num_buffered = [], 0
            for row in rows:
                partials.append(_unpack_counts(row))
                num_buffered += len(partials[-1][0])
                if num_buffered > 2 * len(partials[0][0]):
                    partials = [sum_partials(partials)]
                    num_buffered = 0
            yield [{"shard": shard, **_pack_counts(*sum_partials(partials))}]

    grouped = (
        _with_salt(counts, num_slices)
        .repartition("shard", "slice")
        .sortWithinPartitions("shard", "slice")
    )
    return map_batches(grouped, merge_partition, _COUNTS_SCHEMA)


def _with_salt(df: DataFrame, num_slices: int) -> DataFrame:
    """Add the salt column ``slice``, hashed from the row's content so that task retries partition rows identically."""
    return df.withColumn("slice", pmod(F.hash(*df.columns), lit(num_slices)))


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return mix64(keys >> TOKEN_BITS) % np.uint64(num_shards)


def _group_by_shard_and_slice(batches: Iterator[pa.RecordBatch]):
    return groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("shard", "slice"),
    )


def _pack_counts(sorted_keys: np.ndarray, counts: np.ndarray) -> dict:
    return {"keys": pack(np.diff(sorted_keys, prepend=0)), "counts": pack(counts)}


def _unpack_counts(row) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack(row["keys"])), unpack(row["counts"])
