"""Salted many-to-one joins for skewed join keys.

Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. That
does not apply when the lookup side has just been aggregated by the join key, so those joins are salted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tremorline.storage.workspace import materialize

ROWS_PER_TASK = 1_000_000


class SaltedRows:
    """A DataFrame prepared for repeated salted joins, with salt buckets proportional to each hot key's row count."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_by: str,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        """Find hot keys. The ``salt_by`` column must vary within a key; hashing it keeps task retries deterministic."""
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = salt_by
        salt_counts = rows.groupBy(*keys).agg(
            ceil(count("*") / rows_per_task).alias("salts")
        )
        hot_keys = materialize(salt_counts.filter(col("salts") > 1))
        self._hot_keys = None if hot_keys.isEmpty() else hot_keys

    def join(self, lookup: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join with ``lookup`` on the keys, using a left join if ``keep_unmatched`` and an inner join otherwise."""
        how = "left" if keep_unmatched else "inner"
        if self._hot_keys is None:
            return self._rows.join(lookup, self._keys, how)
        salt_count = coalesce("salts", lit(1))
        salted_rows = self._salted(
            self._rows, pmod(xxhash64(self._spread_by), salt_count)
        )
        replicated_lookup = self._salted(
            lookup, explode(sequence(lit(0), salt_count - 1))
        )
        return salted_rows.join(replicated_lookup, [*self._keys, "salt"], how).drop(
            "salt"
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._hot_keys, self._keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )
