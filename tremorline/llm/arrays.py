"""NumPy helpers for ragged arrays, hashing and compact shuffle payloads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group lengths into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(lengths)[group_ids]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: index 0 and every index at which any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values per key. Presorted runs are merged, not re-sorted."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray, default
) -> np.ndarray:
    """Look up the value of each key by binary search, using ``default`` for missing keys."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), default, values.dtype)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, values[indices], default)


def factorize_by_frequency(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values by descending frequency, and each input value's index into them."""
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty_like(counts)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[inverse]


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices of its elements in ascending order."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    for indices in np.split(order, find_run_starts(shard_ids[order]))[1:]:
        yield int(shard_ids[indices[0]]), indices


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pack(values: np.ndarray) -> bytes:
    """Encode integers as deltas from their minimum (frame of reference), stored as zstd-compressed byte planes."""
    values = values.astype("<i8")
    min_value = int(values.min()) if len(values) else 0
    deltas = (values - min_value).view("<u8")
    byte_width = max(1, (int(deltas.max(initial=0)).bit_length() + 7) // 8)
    planes = deltas.view(np.uint8).reshape(-1, 8)
    # Flush each plane as a separate block so that it gets its own entropy coding.
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(values)
    )
    blocks = [
        compressor.compress(planes[:, plane].tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in range(byte_width)
    ]
    return b"".join(
        [
            bytes([byte_width]),
            min_value.to_bytes(8, "little", signed=True),
            *blocks,
            compressor.flush(),
        ]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[9:]), np.uint8).reshape(
        packed[0], -1
    )
    deltas = np.zeros((planes.shape[1], 8), np.uint8)
    for index, plane in enumerate(planes):
        deltas[:, index] = plane
    return deltas.view("<i8").ravel() + int.from_bytes(
        packed[1:9], "little", signed=True
    )
