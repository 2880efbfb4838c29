"""A table with one row per key, for state that is upserted a few keys at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tremorline.storage.warehouse import Table, distinct_values
from tremorline.storage.workspace import cached

ROWS_PER_BUCKET = 50_000


class HashBucketedTable:
    """A table that is hash-partitioned by key, with a bucket count that grows with the data.

    The spec must be partitioned by an integer ``bucket`` column and sorted by the key. The bucket count n is a power
    of two and bucket IDs range from n to 2n - 1, so n can be inferred from the highest partition value.
    """

    def __init__(self, table: Table):
        self._table, (self._key,) = table, table.spec.sort_by
        self._buckets = (
            1 << max(map(int, table.partitions()), default=1).bit_length() - 1
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the rows for the given keys, reading only their buckets."""
        keys = keys.select(self._key)
        return (
            self._table.read(self._buckets_of(keys))
            .drop("bucket")
            .join(keys, self._key, "left_semi")
        )

    def put(self, rows: DataFrame) -> None:
        """Upsert rows by key. Only affected buckets are rewritten, unless an overflow triggers a full rehash."""
        with cached(rows):
            affected_buckets = self._buckets_of(rows)
            if not affected_buckets:
                return
            merged = self._with(rows, affected_buckets)
            overflow_factor = (merged.count() - 1) // (
                len(affected_buckets) * ROWS_PER_BUCKET
            )
            if overflow_factor:
                affected_buckets = range(self._buckets, 2 * self._buckets)
                merged = self._with(rows, affected_buckets)
                self._buckets <<= overflow_factor.bit_length()
            self._table.rewrite(
                merged.withColumn("bucket", self._bucket()), affected_buckets
            )

    def _with(self, rows: DataFrame, buckets) -> DataFrame:
        unchanged_rows = (
            self._table.read(buckets)
            .drop("bucket")
            .join(rows.select(self._key), self._key, "left_anti")
        )
        return unchanged_rows.unionByName(rows)

    def _bucket(self) -> Column:
        return self._buckets + pmod(F.hash(self._key), self._buckets)

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return distinct_values(rows.select(self._bucket().alias("bucket")), "bucket")
