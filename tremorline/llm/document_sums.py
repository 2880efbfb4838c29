"""Aggregation of per-shard partial sums into per-document totals.

A document can hit every shard of the model, up to one per word, so one row per partial sum would exceed the size of
the corpus. Instead, each block's sums are shuffled as packed arrays and exploded into rows only after aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tremorline.llm.arrays import pack, sum_by_key, unpack
from tremorline.llm.steps import map_shards

PACKED_SUMS_SCHEMA = "shard long, columns array<binary>"


def pack_sums(block_id: int, doc_ids: np.ndarray, *sums: np.ndarray) -> dict:
    """Pack integer sums for ``doc_ids`` into a ``PACKED_SUMS_SCHEMA`` row. ``block_id`` is a doc id from the block."""
    return {
        "shard": block_id,
        "columns": [pack(np.diff(doc_ids, prepend=0)), *map(pack, sums)],
    }


def merge_sums(partial_sums: DataFrame) -> DataFrame:
    """Aggregate ``PACKED_SUMS_SCHEMA`` rows into one row per block."""
    return map_shards(
        partial_sums,
        lambda block_id, rows: [[pack_sums(block_id, *_sum_packed_rows(rows))]],
        PACKED_SUMS_SCHEMA,
    )


def explode_sums(partial_sums: DataFrame, *sum_columns: str) -> DataFrame:
    """Aggregate and unpack sums into one row per ``doc_id`` and block, with the totals in ``sum_columns``."""
    columns = ("doc_id", *sum_columns)
    schema = ", ".join(f"{column} long" for column in columns)
    return map_shards(
        partial_sums,
        lambda _, rows: [dict(zip(columns, _sum_packed_rows(rows)))],
        schema,
    )


def _sum_packed_rows(rows: Iterable[dict]) -> list[np.ndarray]:
    partials = (
        [np.cumsum(id_deltas), *sums]
        for id_deltas, *sums in (map(unpack, row["columns"]) for row in rows)
    )
    doc_ids, *sums = map(np.concatenate, zip(*partials))
    doc_ids, totals = sum_by_key(doc_ids, np.column_stack(sums))
    return [doc_ids, *totals.T]
