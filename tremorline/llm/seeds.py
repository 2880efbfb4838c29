"""Match each seed (word n-gram) shared by multiple documents to its first occurrence.

There is about one seed per word, so seeds are shuffled as packed arrays rather than as individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tremorline.llm.arrays import (
    group_indices_by_shard,
    pack,
    find_run_starts,
    mix64,
    spread,
    unpack,
)
from tremorline.llm.steps import map_batches, map_shards, save_narrow, checkpoint_step
from tremorline.llm.words import BLOCK_BYTES, WordSpans, iter_text_blocks, window_hashes
from tremorline.storage.workspace import release

# Approximate amount of input text per shard of seeds.
_SHARD_BYTES = 4 << 20
# Seeds are larger than their source text. At or above this shard count, use two passes to halve the seeds on disk.
_SHARDS_FOR_TWO_PASSES = 32


class SeedMatches(NamedTuple):
    """Shared seeds by document and word position. ``holders`` is a hash of the set of documents containing the seed."""

    doc_id: np.ndarray
    place: np.ndarray
    source_id: np.ndarray
    source_place: np.ndarray
    holders: np.ndarray


def map_matches(
    texts: DataFrame,
    seed_words: int,
    func: Callable[[SeedMatches], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard of seed matches and materialize the narrow rows it yields.

    All matches for a document are in the same shard. A seed's first occurrence is matched to itself.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        total_bytes // _SHARD_BYTES,
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_passes = 2 if total_bytes // _SHARD_BYTES >= _SHARDS_FOR_TWO_PASSES else 1

    def partition_seeds(pass_idx, batches):
        for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
            words = WordSpans.of(block["text"], fold_case=True)
            seeds, counts = window_hashes(words.hashes(), seed_words), np.maximum(
                words.counts - seed_words + 1, 0
            )
            rows, positions = spread(counts)
            seeds, doc_ids = (
                seeds[words.bounds[rows] + positions],
                block["doc_id"].to_numpy(),
            )
            yield [
                {
                    "shard": shard,
                    "columns": [
                        seeds[idx].tobytes(),
                        _pack_deltas(doc_ids[rows[idx]]),
                        pack(positions[idx]),
                    ],
                }
                for shard, idx in group_indices_by_shard(seeds % np.uint64(num_shards))
                if shard % num_passes == pass_idx
            ]

    def match_seeds(_, rows):
        seeds, doc_ids, positions = zip(*(row["columns"] for row in rows))
        doc_ids = np.concatenate([*map(_unpack_deltas, doc_ids)])
        positions = np.concatenate([*map(unpack, positions)])
        matches = _match_first_occurrences(
            np.frombuffer(b"".join(seeds), np.int64), doc_ids, positions
        )
        doc_shards = group_indices_by_shard(
            mix64(matches.doc_id) % np.uint64(num_shards // 2)
        )
        yield [
            {"shard": shard, "columns": [pack(column[idx]) for column in matches]}
            for shard, idx in doc_shards
        ]

    def process_matches(_, rows):
        packed_columns = zip(*(row["columns"] for row in rows))
        matches = SeedMatches(
            *(np.concatenate([*map(unpack, chunks)]) for chunks in packed_columns)
        )
        sort_keys = (
            np.unique(matches.doc_id, return_inverse=True)[1] << 32 | matches.place
        )
        order = np.argsort(sort_keys)
        order = order[find_run_starts(sort_keys[order])]
        return func(SeedMatches(*(column[order] for column in matches)))

    packed_schema = "shard int, columns array<binary>"
    seed_dfs = (
        map_batches(texts, partial(partition_seeds, pass_idx), packed_schema)
        for pass_idx in range(num_passes)
    )
    match_dfs = [
        checkpoint_step(map_shards(seed_df, match_seeds, packed_schema))
        for seed_df in seed_dfs
    ]
    results = save_narrow(
        map_shards(reduce(DataFrame.union, match_dfs), process_matches, schema)
    )
    release(*match_dfs)
    return results


def _match_first_occurrences(
    seeds: np.ndarray, doc_ids: np.ndarray, places: np.ndarray
) -> SeedMatches:
    order = np.argsort(seeds)
    starts = find_run_starts(seeds[order])
    doc_ids = doc_ids[order]
    places = places[order]
    run_lengths = np.diff(starts, append=len(order))
    first_ids = np.minimum.reduceat(doc_ids, starts)
    masked_positions = np.where(
        doc_ids == np.repeat(first_ids, run_lengths), places, np.iinfo(np.int32).max
    )
    doc_set_hashes = (np.add.reduceat(mix64(~doc_ids), starts) >> np.uint64(40)).view(
        np.int64
    )
    shared = np.flatnonzero(
        np.repeat(first_ids < np.maximum.reduceat(doc_ids, starts), run_lengths)
    )
    runs = np.repeat(np.arange(len(starts)), run_lengths)[shared]
    first_positions = np.minimum.reduceat(masked_positions, starts)
    return SeedMatches(
        doc_ids[shared],
        places[shared],
        first_ids[runs],
        first_positions[runs],
        doc_set_hashes[runs],
    )


def _pack_deltas(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=0))


def _unpack_deltas(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
