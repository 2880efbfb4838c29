"""A packed, immutable counting quotient filter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from tremorline.llm.arrays import pack, find_run_starts, sum_by_key, unpack

FILTER_SCHEMA = "bits int, remainder_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each ``bits`` bits wide (at most 63).

    A fingerprint's high bits (the quotient) set one bit in ``occupied``. Its low bits are stored in that quotient's
    sorted run in ``remainders``: the run of the n-th occupied quotient ends at the n-th set bit of ``run_ends``.
    Fingerprints can be reconstructed in order, so filters of any size can be merged losslessly.
    """

    bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a filter from fingerprints and their counts, with about one quotient per distinct fingerprint."""
        fingerprints, counts = sum_by_key(fingerprints, counts)
        remainder_bits = max(bits - max(len(fingerprints), 1).bit_length(), 0)
        quotients = fingerprints >> remainder_bits
        occupied = np.zeros(1 << bits - remainder_bits, bool)
        occupied[quotients] = True
        run_ends = np.zeros(len(quotients), bool)
        run_ends[find_run_starts(quotients) - 1] = True
        return cls(
            bits,
            remainder_bits,
            occupied,
            run_ends,
            fingerprints & (1 << remainder_bits) - 1,
            counts,
        )

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge the filters' sorted runs into a single filter, summing the counts."""
        filters = list(filters)
        fingerprints = np.concatenate([qf.fingerprints() for qf in filters])
        return cls.of(
            fingerprints, np.concatenate([qf.counts for qf in filters]), filters[0].bits
        )

    def fingerprints(self) -> np.ndarray:
        """Return the distinct fingerprints in ascending order, aligned with ``counts``."""
        run_lengths = np.diff(np.flatnonzero(self.run_ends), prepend=-1)
        return (
            np.repeat(np.flatnonzero(self.occupied), run_lengths) << self.remainder_bits
            | self.remainders
        )

    def to_row(self) -> dict:
        return {
            "bits": self.bits,
            "remainder_bits": self.remainder_bits,
            "occupied": np.packbits(self.occupied).tobytes(),
            "run_ends": np.packbits(self.run_ends).tobytes(),
            "remainders": pack(self.remainders),
            "counts": pack(self.counts),
        }

    @classmethod
    def from_row(cls, row: Mapping) -> QuotientFilter:
        bitmaps = (
            np.unpackbits(np.frombuffer(row[name], np.uint8)).view(bool)
            for name in ("occupied", "run_ends")
        )
        return cls(
            row["bits"],
            row["remainder_bits"],
            *bitmaps,
            unpack(row["remainders"]),
            unpack(row["counts"]),
        )
