"""An exact, size-aware self-join of documents by the Jaccard similarity of their word shingles.

Candidates are generated by prefix filtering, with shingles ordered by ascending frequency. Two similar sets share at
least one prefix shingle, and at least two if the prefix is extended by one. Small sets are therefore joined on
two-element subsets of the extended prefix, and large sets through an inverted index of single shingles. The size
boundary between the two strategies is chosen by estimated cost.

A *posting* has a ``signature`` (a shingle or a subset), the ``id`` and ``size`` of a set, and ``rest``: an upper bound
on the set's overlap with another set, given that this signature is the first they have in common.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tremorline.llm.arrays import to_list_array, find_run_starts, spread
from tremorline.llm.steps import (
    select_texts_with_id,
    join_by_id,
    map_batches,
    save_narrow,
    checkpoint_step,
)
from tremorline.llm.words import WordSpans, iter_text_blocks, window_hashes
from tremorline.operators.graphs import add_reverse_edges, connected_components
from tremorline.storage.workspace import release

# Approximate cost of shuffling and storing one subset row, measured in posting list comparisons.
SUBSET_COST = 8


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join. Documents with identical shingle sets are represented by their smallest id.

    ``sizes`` holds ``doc_id`` and ``n_shingles`` for every document. ``members`` maps each candidate's ``doc_id`` to
    its representative ``id``. Sets with at most ``boundary`` shingles are treated as small.
    """

    percent: int
    boundary: int
    sizes: DataFrame
    members: DataFrame
    sets: DataFrame
    postings: DataFrame

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives as ``source``, ``target`` and ``similarity``."""
        smaller = self.postings.filter(self._fits_larger())
        return self._verify(
            _to_join_side(smaller, "a", "signature").join(
                _to_join_side(self.postings, "b", "signature"), "signature"
            )
        )

    def link_counts(self) -> DataFrame:
        """Return every ``doc_id`` with ``n_links``, the number of other documents similar to it.

        Documents with identical sets are counted without enumerating pairs. Unlike ``classes``, this verifies all
        remaining links.
        """
        member_counts = save_narrow(
            self.members.groupBy("id").agg(count("*").alias("copies"))
        )
        neighbors = add_reverse_edges(self.links()).join(
            member_counts.withColumnRenamed("id", "target"), "target"
        )
        match_counts = member_counts.union(neighbors.select("source", "copies"))
        totals = save_narrow(
            match_counts.groupBy("id").agg((F.sum("copies") - 1).alias("n_links"))
        )
        release(member_counts)
        docs_with_counts = self.sizes.join(
            self.members.join(totals, "id"), "doc_id", "left"
        )
        return docs_with_counts.select("doc_id", zeroifnull("n_links").alias("n_links"))

    def classes(self) -> DataFrame:
        """Return every ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Each posting list is first compared only with its pivot (its most central set), which connects a cluster of
        near duplicates in linear time. The lists are then scanned for pairs that are still in different components.
        """
        pivot = max_by(
            struct("id", "size", "rest"),
            struct(_scaled_max_partner_size(self.percent), bitwise_not("id")),
        )
        eligible_postings = self.postings.filter(self._fits_larger())
        pivots = save_narrow(
            eligible_postings.groupBy("signature").agg(pivot.alias("a"))
        )
        pivot_pairs = save_narrow(
            _to_join_side(self.postings, "b", "signature").join(pivots, "signature")
        )
        components = connected_components(self._verify(pivot_pairs), save_narrow)

        missing_edges = save_narrow(
            self._verify(self._unconnected(pivot_pairs, components)).drop("similarity")
        )
        if not missing_edges.isEmpty():
            components = connected_components(
                missing_edges.union(components), save_narrow
            )
        min_ids = save_narrow(
            components.groupBy("component").agg(F.min("node").alias("smallest"))
        )
        labels = save_narrow(
            components.join(min_ids, "component").select(
                col("node").alias("id"), "smallest"
            )
        )
        release(pivots, pivot_pairs, missing_edges, min_ids)
        labelled = self.sizes.join(
            self.members.join(labels, "id", "left"), "doc_id", "left"
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            coalesce("smallest", "id", "doc_id").alias("component_id"),
        )

    def _unconnected(self, pivot_pairs: DataFrame, components: DataFrame) -> DataFrame:
        """Return each posting list's cross-component pairs. Pairs within the pivot's component are never generated."""
        for side in ("a", "b"):
            side_components = components.toDF(f"{side}_node", f"{side}_component")
            pivot_pairs = pivot_pairs.join(
                side_components, col(f"{side}.id") == col(f"{side}_node"), "left"
            )
        component = coalesce("b_component", "b.id")
        outside_pivot_component = component != coalesce("a_component", "a.id")
        postings = pivot_pairs.select(
            "signature",
            "b.*",
            component.alias("component"),
            outside_pivot_component.alias("outside"),
        )

        smaller = postings.filter(self._fits_larger()).withColumn(
            "meets_all", col("outside")
        )
        join_flags = when(col("outside"), lit([True, False])).otherwise(lit([True]))
        larger = postings.withColumn("meets_all", explode(join_flags))
        join_keys = ["signature", "meets_all"]
        # The overlap filter depends only on (size, rest), so prune long lists by their few distinct combinations first.
        buckets = _to_join_side(
            larger.select(*join_keys, "size", "rest").distinct(), "b", *join_keys
        )
        candidates = (
            _to_join_side(smaller, "a", *join_keys)
            .join(buckets, join_keys)
            .filter(self._may_link())
            .withColumnRenamed("b", "kind")
        )
        bucket_members = _to_join_side(larger, "b", *join_keys).withColumn(
            "kind", struct("b.size", "b.rest")
        )
        return candidates.join(bucket_members, [*join_keys, "kind"]).filter(
            "a.component != b.component"
        )

    def _fits_larger(self) -> Column:
        """Check whether a posting can be its set's first common signature with a match of equal or larger size."""
        return _scaled_max_partner_size(self.percent) >= self.percent * col("size")

    def _may_link(self) -> Column:
        return least("a.rest", "b.rest") * (100 + self.percent) >= self.percent * (
            col("a.size") + col("b.size")
        )

    def _verify(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the set pairs that meet the Jaccard threshold, given postings ``a`` and ``b`` sharing a signature."""
        candidates = posting_pairs.filter(self._may_link()).filter("a.id != b.id")
        pairs = candidates.select(
            least("a.id", "b.id").alias("source"),
            greatest("a.id", "b.id").alias("target"),
        )
        pairs_with_sets = pairs.distinct()
        for endpoint in ("source", "target"):
            pairs_with_sets = pairs_with_sets.join(
                self.sets.toDF(endpoint, f"{endpoint}_set"), endpoint
            )
        overlap = F.size(array_intersect("source_set", "target_set")).cast("long")
        total_size = F.size("source_set").cast("long") + F.size("target_set")
        similar_pairs = pairs_with_sets.filter(
            overlap * (100 + self.percent) >= self.percent * total_size
        )
        return similar_pairs.select(
            "source", "target", (overlap / (total_size - overlap)).alias("similarity")
        )


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> JaccardJoin:
    """Prepare a self-join that links documents with a Jaccard similarity of at least ``percent`` / 100.

    Shingles are distinct n-grams of ``width`` words, ASCII-lowercased and hashed to 64 bits. A shorter text produces
    one shingle. Null and blank texts have an empty set and never match. Duplicate rows count once, and rows with a
    null id are dropped. Overriding ``boundary`` affects performance but not the result.
    """
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive, and percent above 50 and at most 100")
    texts = select_texts_with_id(docs)
    sizes = _flag_candidates(texts, width, percent)
    candidates = join_by_id(
        texts, sizes.filter("may_link").select("doc_id"), "left_semi"
    )
    members, sets = _deduplicate_sets(candidates, width)
    prefixes = _build_prefix_postings(sets, percent)
    boundary = (
        _choose_size_boundary(prefixes, percent) if boundary is None else boundary
    )
    # Small sets are also added to the inverted index if they could match a large set.
    shingle_postings = prefixes.filter(
        f"size * 100 > {percent * boundary} AND rest * 100 >= size * {percent}"
    ).drop("holders")
    postings = shingle_postings.unionByName(
        _build_subset_postings(prefixes.filter(col("size") <= boundary))
    )
    return JaccardJoin(
        percent, boundary, sizes.drop("may_link"), members, sets, postings
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest id in each connected component of ``jaccard_join``, preserving all columns."""
    components = jaccard_join(docs, width, percent).classes()
    return join_by_id(
        docs,
        save_narrow(components.filter("doc_id != component_id").select("doc_id")),
        "left_anti",
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = WordSpans.of(texts, fold_case=True)
    counts = words.counts
    # Zero-pad each text so that one with fewer than ``width`` words still produces a shingle.
    starts = words.bounds + np.arange(len(counts) + 1) * (width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    text_indices, positions = spread(counts)
    padded[starts[text_indices] + positions] = words.hashes()
    windows = window_hashes(padded, width)
    lengths = np.maximum(counts - width + 1, counts > 0)
    hashes = np.concatenate(
        [
            np.sort(windows[start : start + length])
            for start, length in zip(starts, lengths)
        ]
    )
    text_indices = np.repeat(np.arange(len(counts)), lengths)
    unique_indices = find_run_starts(text_indices, hashes)
    return hashes[unique_indices].view(np.int64), np.searchsorted(
        text_indices[unique_indices], np.arange(len(counts) + 1)
    )


def _flag_candidates(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``may_link``, which is false for sets that provably have no match.

    A set cannot match if its entire prefix consists of shingles unique to that document. Sampling a hash range twice
    as wide as the prefix finds enough unique shingles to prune most documents; the rest proceed to the join.
    """

    def sample_shingles(batches):
        for block in iter_text_blocks(batches):
            shingles, offsets = shingle_sets(block["text"], width)
            sample_indices = np.flatnonzero(shingles % 100 <= 2 * (100 - percent))
            sampled_shingles = to_list_array(
                shingles[sample_indices], np.searchsorted(sample_indices, offsets)
            )
            yield {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "witnesses": sampled_shingles,
            }

    samples = checkpoint_step(
        map_batches(
            texts,
            sample_shingles,
            "doc_id long, n_shingles long, witnesses array<long>",
        )
    )
    by_shingle = samples.select(
        "doc_id", explode("witnesses").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("private")
    ).filter("private = 1")
    combined = samples.drop("witnesses").unionByName(
        unique_shingles.drop("shingle"), allowMissingColumns=True
    )
    size = F.max("n_shingles")
    is_candidate = (size > 0) & (count("private") * 100 <= (100 - percent) * size)
    sizes = save_narrow(
        combined.groupBy("doc_id").agg(
            size.alias("n_shingles"), is_candidate.alias("may_link")
        )
    )
    release(samples)
    return sizes


def _deduplicate_sets(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to representative ``id`` mapping, and the distinct sets as ``id`` and ``shingles``."""

    def build_sets(batches):
        for block in iter_text_blocks(batches):
            shingles, offsets = shingle_sets(block["text"], width)
            digests = [
                sha256(shingle_set.tobytes()).digest()
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            yield {
                "doc_id": block["doc_id"],
                "digest": digests,
                "shingles": to_list_array(shingles, offsets),
            }

    doc_sets = checkpoint_step(
        map_batches(
            texts, build_sets, "doc_id long, digest binary, shingles array<long>"
        )
    )
    sets = checkpoint_step(
        doc_sets.groupBy("digest").agg(
            F.min("doc_id").alias("id"), first("shingles").alias("shingles")
        )
    )
    members = save_narrow(
        doc_sets.join(sets, "digest").select("doc_id", "id").dropDuplicates(["doc_id"])
    )
    release(doc_sets)
    return members, sets.select("id", "shingles")


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for each set's prefix extended by one shingle, excluding shingles unique to that set."""
    elements = sets.select(
        "id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    elements = elements.select("id", "size", explode("shingles").alias("signature"))
    shared_shingles = save_narrow(
        elements.groupBy("signature")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_desc_window = Window.partitionBy("id").orderBy(
        desc("holders"), "signature"
    )
    ranked = elements.join(shared_shingles, "signature").withColumn(
        "rest", row_number().over(frequency_desc_window).cast("long")
    )
    prefixes = save_narrow(
        ranked.filter((col("rest") + 1) * 100 >= percent * col("size"))
    )
    release(shared_shingles)
    return prefixes


def _choose_size_boundary(prefixes: DataFrame, percent: int) -> int:
    """Choose the size boundary that maximizes the savings of enumerating subsets over scanning posting lists.

    Only sizes whose subsets cannot outnumber their shingles are considered, so the postings stay linear in the input.
    """
    max_prefix_len = col("size") - ceil(col("size") * percent / 100) + 2
    eligible_prefixes = prefixes.filter(
        max_prefix_len * (max_prefix_len - 1) / 2 <= col("size")
    )
    num_subsets = count("*") * (count("*") - 1) / 2
    savings_per_set = eligible_prefixes.groupBy("id", "size").agg(
        (F.sum("holders") - SUBSET_COST * num_subsets).alias("saving")
    )
    sizes, savings = zip(
        (0, 0.0), *sorted(savings_per_set.groupBy("size").sum("saving").collect())
    )
    return sizes[np.cumsum(savings).argmax()]


def _build_subset_postings(prefixes: DataFrame) -> DataFrame:
    """Build postings for all two-element subsets of each prefix."""
    sorted_prefix = sort_array(collect_list(struct("rest", "signature")), asc=False)
    sets = prefixes.groupBy("id", "size").agg(sorted_prefix.alias("prefix"))
    pairs = sets.select("*", posexplode("prefix").alias("place", "second"))
    pairs = pairs.select(
        "id",
        "size",
        "second",
        explode(F.slice("prefix", 1, col("place"))).alias("first"),
    )
    signature = xxhash64("first.signature", "second.signature")
    return pairs.select(
        signature.alias("signature"),
        "id",
        "size",
        (col("second.rest") + 1).alias("rest"),
    )


def _scaled_max_partner_size(percent: int) -> Column:
    """Return the size of the largest set a posting could match, multiplied by ``percent``."""
    return col("rest") * (100 + percent) - percent * col("size")


def _to_join_side(postings: DataFrame, alias: str, *join_keys: str) -> DataFrame:
    return postings.select(
        *join_keys,
        struct(
            *(column for column in postings.columns if column not in join_keys)
        ).alias(alias),
    )
