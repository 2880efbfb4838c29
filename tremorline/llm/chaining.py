"""Collinear chaining of seed matches between two texts, and word-level alignment of the resulting chains."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.06
# Chains are split at gaps longer than MAX_GAP_WORDS, and alignments at gaps needing more than MAX_GAP_EDITS edits.
MAX_GAP_WORDS = 64
MAX_GAP_EDITS = 16
# X-drop extension scores +1 per word and -EDIT_COST per edit. It stops once the score falls more than
# X_DROP_THRESHOLD below the best score so far.
EDIT_COST = 3
X_DROP_THRESHOLD = 10

# A seed match as (text position, source position).
Match = tuple[int, int]


class MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries. Updates can only increase values."""

    def __init__(self, size: int, min_value):
        self._tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def before(self, index: int):
        """Return the maximum over the prefix ``[0, index)``."""
        prefix_max = self._tree[0]
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index -= index & -index
        return prefix_max


def find_collinear_chains(
    positions: np.ndarray, source_positions: np.ndarray, seed_words: int
) -> Iterator[np.ndarray]:
    """Partition position-sorted matches into the highest-scoring collinear chains and yield each chain's indices.

    Nearby matches on the same diagonal are merged into a run. Because the gap penalty is linear, a run's best
    predecessor can be found with a prefix-maximum query over source positions.
    """
    breaks = (np.diff(positions - source_positions) != 0) | (
        np.diff(positions) > MAX_GAP_WORDS // 2
    )
    run_offsets = np.concatenate(([0], np.flatnonzero(breaks) + 1, [len(positions)]))
    starts, ends = (
        list(zip(positions[indices].tolist(), source_positions[indices].tolist()))
        for indices in (run_offsets[:-1], run_offsets[1:] - 1)
    )
    sorted_source_ends = sorted(y for _, y in ends)
    tree = MaxFenwickTree(len(ends), (-math.inf, -1))
    scores = []
    parents = []
    for run, ((x, y), (last_x, last_y)) in enumerate(zip(starts, ends)):
        prefix_max, parent = tree.before(bisect_left(sorted_source_ends, y))
        parent_score = prefix_max - GAP_COST * (x + y)
        extends_chain = (
            parent_score > 0
            and max(x - ends[parent][0], y - ends[parent][1]) <= MAX_GAP_WORDS
        )
        scores.append(last_x - x + seed_words + max(parent_score, 0))
        parents.append(parent if extends_chain else -1)
        tree.raise_to(
            bisect_left(sorted_source_ends, last_y),
            (scores[run] + GAP_COST * (last_x + last_y), run),
        )

    visited = {-1}
    for run in sorted(range(len(scores)), key=scores.__getitem__, reverse=True):
        match_indices = []
        while run not in visited:
            visited.add(run)
            match_indices.append(np.arange(run_offsets[run], run_offsets[run + 1]))
            run = parents[run]
        if match_indices:
            yield np.concatenate(match_indices[::-1])


def run_ends(positions: np.ndarray, source_positions: np.ndarray) -> np.ndarray:
    """Return a mask of the matches that start or end a contiguous run. Interior matches are redundant for alignment."""
    is_boundary = np.concatenate(
        ([True], (np.diff(positions) != 1) | (np.diff(source_positions) != 1), [True])
    )
    return is_boundary[:-1] | is_boundary[1:]


def align_chain(
    text: list[int],
    source: list[int],
    chain: Sequence[Match],
    min_words: int,
    max_edit_ratio: float,
) -> Iterator[tuple[Match, Match, int]]:
    """Yield (start, exclusive end, word edits) for each alignment that satisfies ``min_words`` and ``max_edit_ratio``.

    Alignments follow the chain and are extended in both directions. An alignment with too many edits is split at
    its highest-cost gap, since a shorter segment may still qualify.
    """
    gap_edits = [
        edit_distance(text[x:next_x], source[y:next_y], MAX_GAP_EDITS)
        for (x, y), (next_x, next_y) in pairwise(chain)
    ]
    segments = list(
        pairwise(
            [
                0,
                *(gap + 1 for gap, edits in enumerate(gap_edits) if edits is None),
                len(chain),
            ]
        )
    )
    while segments:
        start, stop = segments.pop()
        (x, y), (last_x, last_y) = chain[start], chain[stop - 1]
        left_x, left_y, left_edits = _extend_alignment(text[:x][::-1], source[:y][::-1])
        right_x, right_y, right_edits = _extend_alignment(
            text[last_x:], source[last_y:]
        )
        num_words, edits = (
            left_x + last_x - x + right_x,
            left_edits + sum(gap_edits[start : stop - 1]) + right_edits,
        )
        if num_words >= min_words and edits <= max_edit_ratio * num_words:
            yield (x - left_x, y - left_y), (last_x + right_x, last_y + right_y), edits
        elif num_words >= min_words and stop - start > 1:
            split_index = max(range(start, stop - 1), key=gap_edits.__getitem__) + 1
            segments += [(start, split_index), (split_index, stop)]


def edit_distance(a: list[int], b: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance between ``a`` and ``b``, or None if it exceeds ``max_edits``."""
    if a == b:
        return 0
    wavefronts = zip(range(max_edits + 1), _wavefronts(a, b))
    return next(
        (
            edits
            for edits, wavefront in wavefronts
            if wavefront.get(len(a) - len(b)) == len(a)
        ),
        None,
    )


def _extend_alignment(a: list[int], b: list[int]) -> tuple[int, int, int]:
    """Return both prefix lengths and the edit count of the best-scoring prefix alignment of ``a`` and ``b``."""
    if len(a) <= 2 * MAX_GAP_WORDS:
        # Fast path: edits only improve the score if EDIT_COST consecutive matches follow, which is rare in short input.
        prefix_len = next(
            (position for position, (x, y) in enumerate(zip(a, b)) if x != y),
            min(len(a), len(b)),
        )
        ngrams_a, ngrams_b = (
            zip(*(words[prefix_len + offset :] for offset in range(EDIT_COST)))
            for words in (a, b)
        )
        if set(ngrams_a).isdisjoint(ngrams_b):
            return prefix_len, prefix_len, 0
    best, best_score = (0, 0, 0), 0
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        num_words, i, j = max(
            (min(i, i - diagonal), i, i - diagonal) for diagonal, i in wavefront.items()
        )
        score = num_words - EDIT_COST * edits
        if score > best_score:
            best, best_score = (i, j, edits), score
        if (
            score < best_score - X_DROP_THRESHOLD
            or min(len(a), len(b)) - EDIT_COST * (edits + 1) <= best_score
        ):
            break
    return best


def _wavefronts(a: list[int], b: list[int]) -> Iterator[dict[int, int]]:
    """Yield one wavefront per edit count from 0, mapping each diagonal i - j to the furthest index i in ``a``."""
    wavefront, len_a, len_b = {0: 0}, len(a), len(b)
    while wavefront:
        next_wavefront = {}
        for diagonal, i in wavefront.items():
            while i < len_a and i - diagonal < len_b and a[i] == b[i - diagonal]:
                i += 1
            wavefront[diagonal] = i
            for next_diagonal, next_i in (
                (diagonal, i + 1),
                (diagonal + 1, i + 1),
                (diagonal - 1, i),
            ):
                if (
                    next_wavefront.get(next_diagonal, -1) < next_i <= len_a
                    and next_i - next_diagonal <= len_b
                ):
                    next_wavefront[next_diagonal] = next_i
        yield wavefront
        wavefront = next_wavefront
