"""Byte-pair encoding (BPE) as a lazily determinized finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields the
same two tokens. A nondeterministic transducer can therefore propose token boundaries and validate one pair at each.
A deterministic state is the set of active candidate tokenizations, each with its pending tokens. Tokens are emitted
once all candidates agree on them, after a lookahead that depends on the vocabulary rather than the text.
"""

from __future__ import annotations

import marshal
import math
from array import array
from collections.abc import Mapping
from os.path import commonprefix

import numpy as np

from tremorline.llm.arrays import lengths_to_offsets, spread

# A candidate tokenization: completed tokens not yet emitted, and the prefix of the next token read so far.
Guess = tuple[tuple[bytes, ...], bytes]

_BYTES = [bytes([value]) for value in range(256)]
_MIN_VECTORIZED_BATCH = 32

# Transitions are cached in a fixed-size hash table. Each entry packs a key (high bits) and a transition id (low bits).
_TABLE_SLOTS, _PROBES = 1_000_003, 16
_NUMBER_BITS = 28
_NUMBER_MASK = (1 << _NUMBER_BITS) - 1


class MergeTransducer:
    """A BPE encoder that merges the adjacent pair with the lowest rank in ``ranks`` first, leftmost on a tie.

    Transitions are built lazily and cached. Once the cache exceeds ``max_transitions``, it is cleared and rebuilt on
    demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 500_000):
        if not all(byte in ranks for byte in _BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._histories = {}
        self._reset()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty pieces ``data[bounds[i]:bounds[i + 1]]``, returning token ids and per-piece offsets.

        A piece that is itself a token is never split.
        """
        if len(self._targets) > self._max_transitions:
            self._reset()
        path = self._walk(data, bounds)
        starts, emit_counts, pending_counts = (
            np.frombuffer(self._outputs, np.int32).reshape(-1, 3).T
        )
        counts = emit_counts[path]
        last_byte_idx = bounds[1:] - 1
        counts[last_byte_idx] += pending_counts[path[last_byte_idx]]
        byte_idx, offsets = spread(counts)
        return (
            np.frombuffer(self._ids, np.int32)[starts[path[byte_idx]] + offsets],
            lengths_to_offsets(counts)[bounds],
        )

    def _walk(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the transition id for each byte. Vectorized across pieces until only a few long ones remain."""
        path = np.empty(len(data), np.int32)
        positions = bounds[:-1]
        ends = bounds[1:]
        states = np.zeros(len(bounds) - 1, np.int64)
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            path[positions] = transitions = self._look_up(states << 8 | data[positions])
            active_idx = np.flatnonzero(positions + 1 < ends)
            positions = positions[active_idx] + 1
            ends = ends[active_idx]
            states = np.frombuffer(self._targets, np.int64)[transitions[active_idx]]
        for start, end, state in zip(
            positions.tolist(), ends.tolist(), states.tolist()
        ):
            for position, byte in enumerate(data[start:end].tobytes(), start):
                path[position] = transition = self._transition(state << 8 | byte)
                state = self._targets[transition]
        return path

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions. Frequent ones are built early, so they usually hit on the first probe."""
        entries = np.frombuffer(self._table, np.int64)[keys % _TABLE_SLOTS]
        miss_idx = np.flatnonzero(entries >> _NUMBER_BITS != keys)
        missed_keys, inverse = np.unique(keys[miss_idx], return_inverse=True)
        entries[miss_idx] = np.fromiter(
            map(self._transition, missed_keys.tolist()), np.int64
        )[inverse]
        return entries & _NUMBER_MASK

    def _transition(self, key: int) -> int:
        """Get or create the transition id for ``state << 8 | byte``. If all probed slots are full, evict the last."""
        for slot in range(key % _TABLE_SLOTS, key % _TABLE_SLOTS + _PROBES):
            entry = self._table[slot]
            if entry >> _NUMBER_BITS == key:
                return entry & _NUMBER_MASK
            if entry < 0:
                break
        transition_id = len(self._targets)
        self._table[slot] = key << _NUMBER_BITS | transition_id
        self._build_transition(key >> 8, _BYTES[key & 255])
        return transition_id

    def _build_transition(self, state: int, byte: bytes) -> None:
        nothing_emitted, candidates = marshal.loads(self._states[state])
        candidates = self._advance(candidates, byte)
        final_tokens, emit_count = candidates[-1][0], len(
            commonprefix([tokens for tokens, _ in candidates])
        )
        if nothing_emitted and b"".join(final_tokens) in self._ranks:
            final_tokens, emit_count = [b"".join(final_tokens)], 0
        candidates = tuple(
            (tokens[emit_count:], prefix) for tokens, prefix in candidates
        )
        self._targets.append(
            self._state(nothing_emitted and not emit_count, candidates)
        )
        self._outputs.extend(
            (len(self._ids), emit_count, len(final_tokens) - emit_count)
        )
        self._ids.extend(map(self._ranks.__getitem__, final_tokens))

    def _advance(self, candidates: tuple[Guess, ...], byte: bytes) -> list[Guess]:
        """Advance the candidates by one byte. Exactly one completes a token at this byte, and it is returned last."""
        active, completed = [], None
        for tokens, prefix in candidates:
            prefix += byte
            if prefix in self._unfinished:
                active.append((tokens, prefix))
            if (
                completed is None
                and prefix in self._ranks
                and (history := self._history(prefix))
            ):
                if not tokens or self._stay_apart(self._histories[tokens[-1]], history):
                    completed = (*tokens, prefix)
        return [*active, (completed, b"")]

    def _history(self, token: bytes) -> list[tuple[bytes, bytes, float]]:
        """Return the token's merge history: the first part, last part and next merge rank at each stage.

        The history is empty if merging the token's bytes never produces the token.
        """
        if token not in self._histories:
            parts = [_BYTES[value] for value in token]
            stages = []
            while True:
                pairs = (
                    (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                    for i in range(len(parts) - 1)
                )
                rank, merge_idx = min(pairs, default=(math.inf, 0))
                stages.append((parts[0], parts[-1], rank))
                if rank == math.inf:
                    break
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
            self._histories[token] = stages if len(parts) == 1 else []
        return self._histories[token]

    def _stay_apart(self, left: list, right: list) -> bool:
        """Replay two adjacent tokens' merge histories in rank order; return True if no merge crosses their boundary."""
        i = j = 0
        while True:
            (_, left_part, left_rank), (right_part, _, right_rank) = left[i], right[j]
            boundary_rank = self._ranks.get(left_part + right_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank < math.inf:
                i += 1
            else:
                return True

    def _state(self, nothing_emitted: bool, candidates: tuple[Guess, ...]) -> int:
        # Serialized states use a fifth of the memory. Marshal version 2 produces identical bytes for equal values.
        state = marshal.dumps((nothing_emitted, candidates), 2)
        state_id = self._state_numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _reset(self) -> None:
        self._states, self._state_numbers = [], {}
        self._table = array("q", [-1]) * (_TABLE_SLOTS + _PROBES)
        # Each transition has a target state and an output triple: its offset into the token ids, the number of tokens
        # to emit immediately, and the number of pending tokens to flush if the piece ends here.
        self._targets, self._outputs, self._ids = array("q"), array("i"), array("i")
        self._state(True, (((), b""),))
