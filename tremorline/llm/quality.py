"""Perplexity-based document quality filtering with a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    lit,
    log,
    percentile,
    sqrt,
    try_divide,
)

from tremorline.llm.kneser_ney import train_trigram_model
from tremorline.llm.steps import select_texts_with_id, join_by_id, save_narrow
from tremorline.storage.workspace import release

# To allow for sampling noise, the log perplexity of n words may exceed the limit by this many nats divided by sqrt(n).
SAMPLING_NOISE_MARGINS = {"perplexity": 24.0, "form_perplexity": 6.0}
# Resolution of the log-perplexity histogram used to compute quantiles.
_BINS_PER_NAT = 50


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.5,
    tolerance: float = 4.0,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept`` for each document.

    The model is trained on the documents in ``trusted_ids``. Each language's base threshold is ``tolerance`` times
    the ``quantile`` of the distinct perplexities of its remaining documents; training documents are excluded because
    their perplexity is biased low. As a result, nothing is dropped from a clean corpus, and duplicates do not skew
    the threshold. A document's ``threshold`` is the base threshold adjusted by a length-dependent margin.

    The output also includes ``form_perplexity`` and ``form_threshold``, which represent rare words by their shape.
    Form perplexity detects junk made of common words, while regular perplexity detects gibberish. A document is kept
    unless it exceeds either threshold.

    Null and blank texts have no perplexity and are rejected. A null language is treated as a separate language, and
    a language with only trusted documents has no threshold. Rows are deduplicated, and null ids are dropped.
    """
    trusted_ids = save_narrow(trusted_ids.select("doc_id").distinct())
    model = train_trigram_model(
        join_by_id(select_texts_with_id(docs), trusted_ids, "left_semi")
    )
    languages = (
        docs.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("lang").alias("lang"))
    )
    scored = save_narrow(
        languages.join(model.perplexities(docs), "doc_id", "left").fillna(
            0, ["n_words"]
        )
    )
    baselines = save_narrow(
        _perplexity_quantiles(scored.join(trusted_ids, "doc_id", "left_anti"), quantile)
    )
    release(trusted_ids)
    model.release()

    def compute_threshold(metric: str) -> Column:
        margin = try_divide(lit(SAMPLING_NOISE_MARGINS[metric]), sqrt("n_words"))
        return tolerance * col(f"typical_{metric}") * exp(margin)

    def is_within_threshold(metric: str) -> Column:
        return coalesce(
            col(metric) <= compute_threshold(metric), col(metric).isNotNull()
        )

    return scored.join(
        baselines, col("lang").eqNullSafe(col("language")), "left"
    ).select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        compute_threshold("perplexity").alias("threshold"),
        (
            is_within_threshold("perplexity") & is_within_threshold("form_perplexity")
        ).alias("kept"),
        "form_perplexity",
        compute_threshold("form_perplexity").alias("form_threshold"),
    )


def drop_low_quality_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Drop the rows rejected by ``score_quality``, preserving all input columns."""
    rejected_ids = score_quality(docs, trusted_ids).filter("NOT kept").select("doc_id")
    return join_by_id(docs, save_narrow(rejected_ids), "left_anti")


def _perplexity_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the quantile of both perplexity metrics per ``language``. Partial aggregates hold only bin counts."""

    def compute_quantile(metric: str) -> Column:
        quantile_bin = percentile(ceil(log(metric) * _BINS_PER_NAT), quantile)
        return exp(quantile_bin / _BINS_PER_NAT).alias(f"typical_{metric}")

    distinct_scores = scored.select(
        col("lang").alias("language"), *SAMPLING_NOISE_MARGINS
    ).distinct()
    return distinct_scores.groupBy("language").agg(
        *map(compute_quantile, SAMPLING_NOISE_MARGINS)
    )
