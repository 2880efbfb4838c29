"""Mix sources into a single training order whose proportions change over the course of training.

A source's weight is a piecewise linear function of training progress. Its integral sets the source's share of the
budget and its cumulative demand for words. The source's documents form a shuffled stream, repeated if necessary, and
each is scheduled at the point in training where the cumulative demand reaches it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tremorline.llm.steps import map_batches, save_narrow
from tremorline.llm.words import WordSpans, iter_text_blocks

# Every source has a schedule, so sources are configuration; a column with more distinct values is rejected.
MAX_SOURCES = 500_000

# Maps the sorted sources to their weights at evenly spaced points from the start to the end of training.
Schedules = Callable[[list[str | None]], Sequence[Sequence[float]]]


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        shares = np.where(
            is_capped,
            caps,
            (budget - caps[is_capped].sum()) * weights / (uncapped_weight or 1),
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``streams`` has one row per document. ``draws`` has one row each time a document is sampled: ``doc_id``, ``epoch``,
    the number of ``words`` sampled, the training ``progress`` from 0 to 1, and the word ``position`` in the full mix.
    """

    streams: DataFrame
    draws: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``copies`` and ``positions``."""
        draws_per_doc = self.draws.groupBy("doc_id").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        positions = coalesce("positions", array())
        return self.streams.join(draws_per_doc, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            F.size(positions).alias("copies"),
            positions.alias("positions"),
        )

    def training_order(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of ``docs``, once per draw, range-partitioned and sorted into training order."""
        unique_docs = (
            docs.select("doc_id", struct("*").alias("row"))
            .repartition("doc_id")
            .dropDuplicates(["doc_id"])
        )
        sampled_docs = unique_docs.join(
            self.draws.select("doc_id", "epoch", "position"), "doc_id"
        )
        sort_keys = ("position", "doc_id", "epoch")
        return (
            sampled_docs.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    schedules: Schedules,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = False,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count from ``doc_id``, ``text`` and ``source``.

    No source is read more than ``max_epochs`` times. Its last draw is truncated to meet its word target exactly; with
    ``whole_documents`` that draw is kept in full if at least half is needed, and dropped otherwise. The plan depends
    on the seed and the rows, but not on row order.

    ``schedules`` receives the sources sorted by code point, with null last as a separate source. Null and empty texts
    have size 0 and are never sampled. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    doc_sizes = save_narrow(_compute_doc_sizes(docs))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = source_totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    source_sizes = sources["source_size"].to_numpy().astype(float)
    weights = (
        np.array(schedules(sources["source"].to_pylist()), float)
        if len(sources)
        else np.zeros((0, 2))
    )
    if (
        weights.ndim != 2
        or len(weights) != len(sources)
        or weights.shape[1] < 2
        or not (weights >= 0).all()
    ):
        raise ValueError(
            "every source needs the same number of non-negative weights, at least two"
        )

    areas = _cumulative_integral(weights)[:, -1]
    targets = allocate_capped_shares(
        areas, max_epochs * source_sizes, budget_share * source_sizes.sum()
    )
    rates = weights * (targets / np.where(areas > 0, areas, 1))[:, None]
    sources = sources.append_column("target", pa.array(targets, pa.float64()))
    for name, curve in (("rates", rates), ("demand", _cumulative_integral(rates))):
        sources = sources.append_column(
            name, pa.array(curve.tolist(), pa.list_(pa.float64()))
        )
    source_plans = broadcast(
        docs.sparkSession.createDataFrame(sources).withColumnRenamed(
            "source", "planned"
        )
    )
    streams = save_narrow(
        _with_offsets(
            doc_sizes.join(source_plans, col("source").eqNullSafe(col("planned"))), seed
        )
    )
    return MixPlan(
        streams, _build_draws(streams, rates.sum(axis=0), max_epochs, whole_documents)
    )


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    def count_words(batches):
        for block in iter_text_blocks(batches):
            yield {
                "doc_id": block["doc_id"],
                "source": block["source"],
                "size": WordSpans.of(block["text"]).counts,
            }

    valid_docs = docs.select(col("doc_id").cast("long"), "source", "text").filter(
        col("doc_id").isNotNull()
    )
    word_counts = map_batches(
        valid_docs, count_words, "doc_id long, source string, size long"
    )
    return word_counts.groupBy("doc_id").agg(
        F.max("source").alias("source"), F.max("size").alias("size")
    )


def _cumulative_integral(rates: np.ndarray) -> np.ndarray:
    """Integrate piecewise linear curves on [0, 1] from 0 to each of their points, using the trapezoidal rule."""
    areas = (rates[..., 1:] + rates[..., :-1]) / 2 / (rates.shape[-1] - 1)
    return np.concatenate(
        [np.zeros_like(rates[..., :1]), np.cumsum(areas, axis=-1)], axis=-1
    )


def _with_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source's stream.

    A source of n documents is hashed into sqrt(n) buckets, so no window partition has more than about sqrt(n) rows.
    """
    shuffle_key = xxhash64("doc_id", lit(seed))
    bucket = struct(
        "source", pmod(shuffle_key, ceil(sqrt("documents"))).alias("number")
    )
    docs = docs.withColumn("stretch", bucket)

    def sum_preceding_sizes(partition_col: str, *order_cols: Column | str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    bucket_sizes = docs.groupBy("stretch").agg(F.sum("size").alias("size"))
    bucket_starts = bucket_sizes.select(
        "stretch",
        sum_preceding_sizes("stretch.source", "stretch.number").alias("start"),
    )
    offset = col("start") + sum_preceding_sizes("stretch", shuffle_key, "doc_id")
    return docs.join(bucket_starts, "stretch").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rates",
        "demand",
        offset.alias("offset"),
    )


def _build_draws(
    streams: DataFrame, total_rates: np.ndarray, max_epochs: int, whole_documents: bool
) -> DataFrame:
    size = col("size")
    num_segments = len(total_rates) - 1
    start = col("epoch") * col("source_size") + col("offset")
    words_needed = least(size, F.round("target").cast("long") - start)
    words_sampled = (
        when(2 * words_needed >= size, size) if whole_documents else words_needed
    )
    draws = (
        streams.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumns(
            {
                "words": words_sampled,
                "reached": least(start + words_needed / 2, "target"),
            }
        )
        .filter(col("words") > 0)
        .withColumn(
            "segment",
            F.size(F.filter("demand", lambda demand: demand < col("reached"))) - 1,
        )
    )

    def get_segment_endpoints(curve: Column) -> tuple[Column, Column]:
        return get(curve, col("segment")), get(
            curve, least(col("segment") + 1, lit(num_segments))
        )

    # Demand is quadratic in time within a segment. This form of the quadratic formula also handles a constant rate.
    start_rate, end_rate = get_segment_endpoints(col("rates"))
    segment_demand = (col("reached") - get("demand", col("segment"))) * num_segments
    sqrt_discriminant = sqrt(
        greatest(
            start_rate * start_rate + 2 * (end_rate - start_rate) * segment_demand,
            lit(0.0),
        )
    )
    draws = draws.withColumn(
        "part",
        coalesce(
            try_divide(2 * segment_demand, start_rate + sqrt_discriminant), lit(0.0)
        ),
    )

    fraction = col("part")
    start_rate, end_rate = get_segment_endpoints(lit(total_rates.tolist()))
    segment_offset = get(
        lit(_cumulative_integral(total_rates).tolist()), col("segment")
    )
    position = (
        segment_offset
        + (start_rate + (end_rate - start_rate) * fraction / 2)
        * fraction
        / num_segments
    )
    progress = (col("segment") + fraction) / num_segments
    return draws.select(
        "doc_id",
        "source",
        "epoch",
        "words",
        progress.alias("progress"),
        position.alias("position"),
    )
