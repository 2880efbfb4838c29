"""Exact deduplication using counting quotient filters.

Each partition builds one filter per fingerprint range, and the filters are then merged by range. A text takes one
slot per partition regardless of how many duplicates it has. Only documents whose fingerprint occurs more than once
have their text shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    conv,
    count,
    length,
    lit,
    min_by,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from tremorline.llm.arrays import group_indices_by_shard
from tremorline.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from tremorline.llm.steps import (
    select_texts_with_id,
    join_by_id,
    map_batches,
    save_narrow,
    checkpoint_step,
)
from tremorline.llm.words import WHITESPACE
from tremorline.storage.workspace import release

MAX_FINGERPRINT_BITS = 60


def find_duplicate_groups(
    docs: DataFrame,
    ignored_chars: str = WHITESPACE,
    fingerprint_bits: int = MAX_FINGERPRINT_BITS,
    filter_slots: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document.

    Texts are compared and hashed after removing ``ignored_chars``. Each group keeps the document with the longest
    original text, breaking ties by smallest id. ``fingerprint_bits`` and ``filter_slots`` (the size of each filter)
    only affect performance.

    Null text is treated as empty. Duplicate rows count towards ``group_size`` but are reported once. Rows with a
    null id are dropped, and empty input produces an empty result.
    """
    if not 0 < fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(
            f"fingerprint_bits must be between 1 and {MAX_FINGERPRINT_BITS}"
        )
    texts = select_texts_with_id(docs)
    normalized_text = _remove_characters(col("text"), ignored_chars)
    digests = save_narrow(
        texts.select("doc_id", sha2(normalized_text, 256).alias("text_sha256"))
    )
    leading_bits = conv(
        substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    digests = digests.withColumn(
        "fingerprint", shiftright(leading_bits, MAX_FINGERPRINT_BITS - fingerprint_bits)
    )

    duplicate_fingerprints = save_narrow(
        _find_duplicate_fingerprints(
            digests.select("fingerprint"), fingerprint_bits, filter_slots
        )
    )
    candidate_ids = save_narrow(
        digests.join(duplicate_fingerprints, "fingerprint", "left_semi").select(
            "doc_id"
        )
    )
    candidates = join_by_id(texts, candidate_ids, "left_semi")
    verified = _group_by_content(
        candidates.select(
            "doc_id", length("text").alias("length"), normalized_text.alias("content")
        )
    )
    singletons = digests.join(candidate_ids, "doc_id", "left_anti").select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        "text_sha256",
    )
    is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
    return singletons.unionByName(verified).select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITESPACE
) -> DataFrame:
    """Keep the canonical row of each group from ``find_duplicate_groups``, preserving all columns."""
    canonical_ids = save_narrow(
        find_duplicate_groups(docs, ignored_chars)
        .filter("kept")
        .select("doc_id", "group_size")
    )
    singletons = join_by_id(docs, canonical_ids.filter("group_size = 1"), "left_semi")
    # The canonical row of a larger group may itself appear more than once in the input.
    deduplicated = join_by_id(
        docs, canonical_ids.filter("group_size > 1"), "left_semi"
    ).dropDuplicates(["doc_id"])
    return singletons.union(deduplicated)


def _remove_characters(text: Column, characters: str) -> Column:
    # One literal replace per character is several times faster than a single regular expression.
    for character in characters:
        text = replace(text, lit(character))
    return text


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, fingerprint_bits: int, filter_slots: int
) -> DataFrame:
    """Return fingerprints that occur more than once, using quotient filters sharded by the high bits."""
    num_ranges = max(
        fingerprints.count() // filter_slots,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    num_low_bits = max(fingerprint_bits - num_ranges.bit_length(), 0)

    def build_filters(batches):
        for values in _batch_fingerprints(batches, filter_slots):
            low_bits, counts = values & (1 << num_low_bits) - 1, np.ones(
                len(values), np.int64
            )
            yield [
                {
                    "shard": shard,
                    **QuotientFilter.of(
                        low_bits[indices], counts[indices], num_low_bits
                    ).to_row(),
                }
                for shard, indices in group_indices_by_shard(values >> num_low_bits)
            ]

    def merge_filters(filters):
        merged = QuotientFilter.merge(map(QuotientFilter.from_row, filters.to_pylist()))
        high_bits = filters["shard"][0].as_py() << num_low_bits
        return pa.table(
            {"fingerprint": high_bits | merged.fingerprints()[merged.counts > 1]}
        )

    partial_filters = map_batches(
        fingerprints, build_filters, f"shard long, {FILTER_SCHEMA}"
    )
    return partial_filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long"
    )


def _batch_fingerprints(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in arrays of about ``batch_size`` elements."""
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= batch_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _group_by_content(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact content. Both join sides are checkpointed so Spark can split skewed partitions."""
    candidates = checkpoint_step(candidates)
    canonical_id = min_by("doc_id", struct(-col("length"), "doc_id"))
    groups = checkpoint_step(
        candidates.groupBy("content").agg(
            canonical_id.alias("keep_id"), count("*").alias("group_size")
        )
    )
    members = candidates.join(groups, "content")
    digest = sha2("content", 256).alias("text_sha256")
    verified = save_narrow(
        members.select("doc_id", "keep_id", "group_size", digest).distinct()
    )
    release(candidates, groups)
    return verified
