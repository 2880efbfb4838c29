"""Find passages whose source is not the first document to contain their seeds.

A seed's holders are the documents that contain it. Where two documents start to match, the set of holders changes in
both; such a position is an anchor. An anchor is open if it is followed by shared words that no passage covers. Each
open anchor is aligned against all earlier holders of its seed, until those words are covered or no holders remain.
Holders that match the same seeds at the same positions are deduplicated.

Near-duplicates have an anchor at almost every word, so anchors are stored without their excerpts. Excerpts are extracted
only for anchors involved in a search, and only for as many seeds per pass as fit on disk alongside the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import TYPE_CHECKING

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tremorline.llm.arrays import lengths_to_offsets, find_run_starts, mix64, spread
from tremorline.llm.chaining import (
    MAX_GAP_EDITS,
    align_chain,
    find_collinear_chains,
    run_ends,
)
from tremorline.llm.seeds import SeedMatches
from tremorline.llm.steps import map_batches, save_narrow
from tremorline.llm.words import iter_text_blocks, window_hashes
from tremorline.storage.workspace import release

if TYPE_CHECKING:
    from tremorline.llm.passages import PassageConfig

# A frequent seed's holders are salted into slices of about this size; each open anchor is replicated to every slice.
DOCS_PER_SLICE = 2000
# Lower bound on the excerpt byte budget per pass, which is otherwise the total size of the documents' word hashes.
LEAST_PASS_BYTES = 64 << 20

# A seed is common within a slice if it occurs more than this many times among the slice's holders.
_RARE_SEED_THRESHOLD = 16
_ANCHORS_SCHEMA = "seed long, doc_id long, place int, open binary"


def anchors(matches: SeedMatches, rules: PassageConfig) -> Iterator[tuple[int, dict]]:
    """Yield anchors followed by enough shared seeds, each with a bitmask of the seeds found in an earlier document."""
    positions = np.cumsum(np.diff(matches.doc_id, prepend=0) != 0) << 32 | matches.place
    starts = find_run_starts(positions - np.arange(len(positions)), matches.holders)
    starts = starts[_has_seed_coverage(positions, starts, rules)]
    # Cap gaps at ``rules.reach`` so that the bits of all documents fit in one array.
    slots = np.cumsum(np.minimum(np.diff(positions, prepend=0), rules.reach))
    in_earlier_doc = np.zeros(slots.max(initial=0) + rules.reach, bool)
    in_earlier_doc[slots] = matches.source_id < matches.doc_id
    bitmasks = np.packbits(
        sliding_window_view(in_earlier_doc, rules.reach)[slots[starts]], axis=1
    )
    for doc_id, position, bitmask in zip(
        matches.doc_id[starts].tolist(), matches.place[starts].tolist(), bitmasks
    ):
        yield doc_id, {"place": position, "earlier": bitmask.tobytes()}


def extract_anchor_seeds(docs: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return each anchor's ``seed`` and, if it is ``open``, a bitmask of the following seeds ``passages`` do not cover."""

    def extract_seeds(batches):
        for block in iter_text_blocks(batches, 1 << 18, column="words"):
            texts, position_lists = block["words"].to_pylist(), block["place"]
            words = np.frombuffer(b"".join(texts), np.uint32)
            bounds = lengths_to_offsets([len(text) // 4 for text in texts])
            seeds = _hash_seeds(words, rules)
            is_uncovered = np.ones(len(words) + rules.reach, bool)
            for doc_offset, passages in zip(bounds, block["passages"].to_pylist()):
                for passage in passages or []:
                    is_uncovered[
                        doc_offset + passage["start"] : doc_offset + passage["end"]
                    ] = False
            is_open = np.convolve(is_uncovered, np.ones(rules.seed_words), "valid") > 0

            rows = spread(position_lists.value_lengths().to_numpy())[0]
            positions = position_lists.flatten().to_numpy()
            word_idx = bounds[rows] + positions
            earlier_bits = block["earlier"].flatten().to_numpy(zero_copy_only=False)
            earlier_bits = np.frombuffer(b"".join(earlier_bits), np.uint8).reshape(
                len(word_idx), -1
            )
            open_bits = earlier_bits & np.packbits(
                sliding_window_view(is_open, rules.reach)[word_idx], axis=1
            )
            bitmasks = np.full(len(word_idx), None)
            in_earlier_doc = np.unpackbits(earlier_bits, axis=1, count=1).ravel()
            for i in np.flatnonzero(in_earlier_doc & open_bits.any(axis=1)):
                bitmasks[i] = open_bits[i].tobytes()
            # Anchor a short, consecutively repeated phrase only at its first occurrence.
            is_first = np.ones(len(word_idx), bool)
            for lag in range(1, MAX_GAP_EDITS + 1):
                is_first &= (positions < lag) | (
                    seeds[np.maximum(word_idx - lag, 0)] != seeds[word_idx]
                )
            columns = {
                "seed": seeds[word_idx],
                "doc_id": block["doc_id"].to_numpy()[rows],
                "place": positions,
                "open": bitmasks,
            }
            yield {name: column[is_first] for name, column in columns.items()}

    return map_batches(
        docs.select("doc_id", "words", "passages", "anchors.place", "anchors.earlier"),
        extract_seeds,
        _ANCHORS_SCHEMA,
    )


def align_open_anchors(
    anchor_seeds: DataFrame, words: DataFrame, rules: PassageConfig, schema: str
) -> DataFrame:
    """Materialize the passages through open anchors, given the materialized output of ``extract_anchor_seeds``."""
    latest_open = (
        anchor_seeds.filter("open IS NOT NULL")
        .groupBy("seed")
        .agg(F.max("doc_id").alias("latest"))
    )
    latest_open = save_narrow(latest_open)
    candidates = anchor_seeds.join(latest_open, "seed")
    skewed_seeds = (
        candidates.groupBy("seed")
        .agg(expr(f"count(*) DIV {DOCS_PER_SLICE}").alias("last"))
        .filter("last > 0")
    )
    search_anchors = candidates.filter("open IS NOT NULL OR doc_id < latest").drop(
        "latest"
    )
    search_anchors = save_narrow(
        search_anchors.join(skewed_seeds, "seed", "left").fillna(0, ["last"])
    )

    bytes_per_pass = max(
        words.agg(F.sum(F.length("words"))).first()[0] or 0, LEAST_PASS_BYTES
    )
    num_passes = (
        search_anchors.count() * 4 * (rules.reach + rules.min_words) // bytes_per_pass
        + 1
    )
    buckets = (
        search_anchors.filter(pmod("seed", lit(num_passes)) == i)
        for i in range(num_passes)
    )
    pass_results = [
        save_narrow(
            _search_candidate_sources(
                _extract_excerpts(bucket, words, rules), rules, schema
            )
        )
        for bucket in buckets
    ]
    earliest_source = F.min(
        struct("source_id", "source_start", "source_end", "edits")
    ).alias("source")
    by_span = reduce(DataFrame.union, pass_results).groupBy("doc_id", "start", "end")
    passages = save_narrow(
        by_span.agg(earliest_source).select("doc_id", "start", "end", "source.*")
    )
    release(latest_open, search_anchors, *pass_results)
    return passages


def _extract_excerpts(
    anchor_seeds: DataFrame, words: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Add the ``words`` surrounding each anchor and the ``offset`` at which that excerpt starts."""
    offset = greatest(col("place") - rules.min_words // 2, lit(0))
    length = col("place") + rules.reach + rules.min_words // 2 - offset
    excerpt_cols = {
        "offset": offset,
        "words": substring("words", 4 * offset + 1, 4 * length),
    }
    return anchor_seeds.join(words, "doc_id").withColumns(excerpt_cols)


def _search_candidate_sources(
    excerpts: DataFrame, rules: PassageConfig, schema: str
) -> DataFrame:
    """Align each open anchor against its seed's holders, which are hashed into slices 0 through ``last``."""
    holders = excerpts.groupBy("seed", "last", "words", col("place") - col("offset"))
    holders = holders.agg(F.min(struct("doc_id", "place", "offset")).alias("at"))
    holders = holders.select(
        "seed", "words", "at.*", pmod(xxhash64("words"), col("last") + 1).alias("slice")
    )
    targets = excerpts.filter("open IS NOT NULL").withColumn(
        "slice", explode(sequence(lit(0), "last"))
    )

    def search_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("seed", "slice")):
            source_index = None
            for is_target, members in groupby(
                group, lambda row: row["open"] is not None
            ):
                if not is_target:
                    source_index = _SourceIndex(
                        sorted(members, key=itemgetter("doc_id", "place")), rules
                    )
                elif source_index:
                    yield [
                        passage
                        for target in members
                        for passage in source_index.passages(target)
                    ]

    combined = (
        targets.unionByName(holders, allowMissingColumns=True)
        .drop("last")
        .repartition("seed", "slice")
    )
    holders_first = combined.sortWithinPartitions(
        "seed", "slice", col("open").isNotNull()
    )
    return map_batches(
        holders_first, lambda batches: filter(None, search_partition(batches)), schema
    )


class _SourceIndex:
    """Inverted index over the excerpts of one seed's holders, ordered by id and keyed by the seeds that follow it."""

    def __init__(self, holders: list[dict], rules: PassageConfig):
        self.holders = holders
        self.rules = rules
        self.ids = np.array([row["doc_id"] for row in holders])
        suffixes = [_words(row)[row["place"] - row["offset"] :] for row in holders]
        lengths = np.array([len(suffix) for suffix in suffixes])
        rows, positions = spread(lengths)
        valid_starts = np.flatnonzero(positions + rules.seed_words <= lengths[rows])
        self.seeds, seed_ids = np.unique(
            _hash_seeds(np.concatenate(suffixes), rules)[valid_starts],
            return_inverse=True,
        )
        rows = rows[valid_starts]
        self.keys = seed_ids << 32 | positions[valid_starts]
        self.key_bounds = lengths_to_offsets(np.bincount(rows, minlength=len(holders)))
        self.rows = rows[np.argsort(seed_ids, kind="stable")]
        self.row_bounds = lengths_to_offsets(np.bincount(seed_ids))
        self.first_ids, self.rare = (
            self.ids[self.rows[self.row_bounds[:-1]]],
            np.diff(self.row_bounds) <= _RARE_SEED_THRESHOLD,
        )
        # Holders with the same common seeds at the same positions share a signature, which defines their kind.
        signatures = np.add.reduceat(
            mix64(~self.keys) * ~self.rare[seed_ids], self.key_bounds[:-1]
        )
        self.by_kind = np.argsort(signatures)
        self.kind_starts = find_run_starts(signatures[self.by_kind])

    def passages(self, target: dict) -> Iterator[dict]:
        rules = self.rules
        target_words = _words(target)
        anchor_pos = target["place"] - target["offset"]
        open_mask = _unpack_bitmask(target["open"], rules)
        for holder, xs, ys in self._candidates(
            _hash_seeds(target_words[anchor_pos:], rules)[: rules.reach],
            target["doc_id"],
            open_mask,
        ):
            if not open_mask[xs].any():
                continue
            chain_idx = next(find_collinear_chains(xs, ys, rules.seed_words))
            endpoints = chain_idx[run_ends(xs[chain_idx], ys[chain_idx])]
            dx, dy = target["offset"], holder["offset"]
            chain = list(
                zip(
                    (xs[endpoints] + anchor_pos).tolist(),
                    (ys[endpoints] + holder["place"] - dy).tolist(),
                )
            )
            alignments = align_chain(
                target_words.tolist(),
                _words(holder).tolist(),
                chain,
                rules.min_words,
                rules.max_edit_share,
            )
            for (x, y), (end_x, end_y), edits in alignments:
                open_in_span = open_mask[
                    max(x - anchor_pos, 0) : end_x - anchor_pos - rules.seed_words + 1
                ]
                if open_in_span.any():
                    open_in_span[:] = False
                    source = {
                        "source_id": holder["doc_id"],
                        "source_start": y + dy,
                        "source_end": end_y + dy,
                    }
                    yield {
                        "doc_id": target["doc_id"],
                        "start": x + dx,
                        "end": end_x + dx,
                        **source,
                        "edits": edits,
                    }
            if not open_mask.any():
                return

    def _representatives(self, seed_ids: np.ndarray, doc_id: int) -> np.ndarray:
        """Return the earlier holders with a rare seed from ``seed_ids``, plus the first remaining one per signature."""
        has_rare_seed = np.zeros(len(self.ids), bool)
        has_rare_seed[
            self.rows[_expand_groups(self.row_bounds, seed_ids[self.rare[seed_ids]])[1]]
        ] = True
        first_per_signature = np.minimum.reduceat(
            np.where(has_rare_seed[self.by_kind], len(self.ids), self.by_kind),
            self.kind_starts,
        )
        rows = np.append(np.flatnonzero(has_rare_seed), first_per_signature)
        return rows[rows < np.searchsorted(self.ids, doc_id)]

    def _candidates(
        self, seeds: np.ndarray, doc_id: int, open_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the earlier holders that match an open seed and enough other seeds, with their match positions."""
        seed_ids = np.minimum(np.searchsorted(self.seeds, seeds), len(self.seeds) - 1)
        hits = np.flatnonzero(
            (self.seeds[seed_ids] == seeds) & (self.first_ids[seed_ids] < doc_id)
        )
        if (
            not len(hits)
            or hits[-1] < self.rules.least_anchor_spread
            or not open_mask[hits].any()
        ):
            return
        rows, key_idx = _expand_groups(
            self.key_bounds, self._representatives(seed_ids[hits], doc_id)
        )
        source_keys = self.keys[key_idx]
        target_keys = np.sort(seed_ids[hits] << 32 | hits)
        max_shift = self.rules.reach - self.rules.min_words
        low, high = np.searchsorted(
            target_keys, (source_keys - max_shift, source_keys + max_shift + 1)
        )
        source_idx, offsets = spread(high - low)
        rows = rows[source_idx]
        xs = target_keys[low[source_idx] + offsets] % (1 << 32)
        ys = source_keys[source_idx] % (1 << 32)
        is_candidate = np.ones(len(self.ids), bool)
        for condition in (open_mask[xs], xs >= self.rules.least_anchor_spread):
            is_candidate &= (
                np.bincount(rows[condition], minlength=len(is_candidate)) > 0
            )
        if not is_candidate.any():
            return
        match_mask = is_candidate[rows]
        positions = rows[match_mask] << 32 | xs[match_mask]
        xs = xs[match_mask]
        ys = ys[match_mask]
        # If a holder repeats a seed, keep the occurrence closest to the anchor's diagonal.
        order = np.lexsort((np.abs(xs - ys), positions))
        order = order[find_run_starts(positions[order])]
        positions = positions[order]
        xs = xs[order]
        ys = ys[order]
        starts = find_run_starts(positions >> 32)
        stops = np.append(starts[1:], len(xs))
        pattern_hashes = np.add.reduceat(mix64(xs << 32 | ys), starts)
        eligible = np.flatnonzero(_has_seed_coverage(positions, starts, self.rules))
        for i in np.sort(
            eligible[np.unique(pattern_hashes[eligible], return_index=True)[1]]
        ):
            match_range = slice(starts[i], stops[i])
            yield self.holders[positions[match_range.start] >> 32], xs[match_range], ys[
                match_range
            ]


def _expand_groups(
    bounds: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group and index of every element in ``groups``, which are delimited by consecutive ``bounds``."""
    group_idx, offsets = spread(bounds[groups + 1] - bounds[groups])
    return groups[group_idx], bounds[groups][group_idx] + offsets


def _has_seed_coverage(
    positions: np.ndarray, starts: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Check whether the seeds within ``reach`` of each start span enough words and cover half of ``min_words``."""
    cum_coverage = np.cumsum(
        np.minimum(np.diff(positions, prepend=0), rules.seed_words)
    )
    last_idx = np.searchsorted(positions, positions[starts] + rules.reach) - 1
    covered_words = cum_coverage[last_idx] - cum_coverage[starts] + rules.seed_words
    return (positions[last_idx] - positions[starts] >= rules.least_anchor_spread) & (
        2 * covered_words >= rules.min_words
    )


def _hash_seeds(words: np.ndarray, rules: PassageConfig) -> np.ndarray:
    return window_hashes(words.astype(np.uint64), rules.seed_words).view(np.int64)


def _words(row: dict) -> np.ndarray:
    return np.frombuffer(row["words"], np.uint32)


def _unpack_bitmask(packed: bytes, rules: PassageConfig) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=rules.reach).view(bool)
