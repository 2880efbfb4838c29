"""Toxicity scoring with character n-gram features, which are robust to misspellings.

Feature extraction and counting run in Spark. Only the features of a bounded sample are collected to the driver for
training.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from tremorline.llm.arrays import to_list_array
from tremorline.llm.steps import (
    select_texts_with_id,
    map_batches,
    save_narrow,
    checkpoint_step,
)
from tremorline.llm.subwords import (
    PADDING_WORDS,
    SubwordBags,
    SubwordClassifier,
    count_subwords,
    extract_subwords,
)
from tremorline.llm.words import iter_text_blocks
from tremorline.storage.workspace import release

# Critical value of the G-test at p = 0.01.
SIGNIFICANCE_THRESHOLD = 6.63
# A subword that occasionally appears in clean texts can still be predictive if toxic texts reach this rate per word.
FREQUENT_SHARE = 0.006


def train_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 4000
) -> SubwordClassifier:
    """Train on the ``text`` of at most ``examples_per_class`` documents per ``labels.toxic`` class (0 or 1).

    Documents are sampled by a hash of ``doc_id``, and the biases are then corrected to the class priors of the full
    label set. Embeddings are learned for all n-grams that are significantly more common in toxic texts.

    Null labels and null ids are ignored, and examples are deduplicated. If either class has no examples, every text
    gets the same score.
    """
    texts = select_texts_with_id(docs)
    labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    labels = save_narrow(labels.join(texts, "doc_id", "left_semi"))
    hash_order = (xxhash64("doc_id"), "doc_id")
    samples = [
        labels.filter(col("toxic") == label)
        .orderBy(*hash_order)
        .limit(examples_per_class)
        for label in (0, 1)
    ]
    examples = texts.join(broadcast(samples[0].union(samples[1])), "doc_id")
    examples = examples.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )
    examples = checkpoint_step(
        examples.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )

    label_counts = _class_sizes(labels)
    sample_counts = _class_sizes(examples)
    dictionary = _select_significant_subwords(examples, sample_counts)
    model = SubwordClassifier.fit(dictionary, *_collect_bags(examples, dictionary))
    model.biases[:] += np.log((label_counts + 1) / (sample_counts + 1))
    release(labels, examples)
    return model


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full ``text`` is toxic, for every row.

    Requires no shuffle. Null and empty texts get the same score as a text with no dictionary subwords.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches):
        for block in iter_text_blocks(batches):
            bags = SubwordBags.of(block["text"], broadcast_model.value.dictionary)
            yield {
                "doc_id": block["doc_id"],
                "score": broadcast_model.value.probabilities(bags)[:, 1],
            }

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"),
        score_batches,
        "doc_id long, score double",
    )


def _class_sizes(df: DataFrame) -> np.ndarray:
    sizes = Counter(dict(df.groupBy("toxic").count().collect()))
    return np.array([sizes[0], sizes[1]])


def _select_significant_subwords(
    examples: DataFrame, class_sizes: np.ndarray
) -> np.ndarray:
    """Return sorted hashes of subwords whose presence or high frequency is significantly associated with toxicity."""

    def count_doc_freqs(batches):
        for block in iter_text_blocks(batches):
            word_rows, word_ids, parent_ids, hashes = extract_subwords(block["text"])
            vocab, subword_ids = np.unique(hashes, return_inverse=True)
            rows, subwords, counts = count_subwords(
                word_rows, word_ids, parent_ids, subword_ids
            )
            bins = 2 * subwords + block["toxic"].to_numpy()[rows]
            is_frequent = counts >= FREQUENT_SHARE * (
                np.bincount(word_rows)[rows] + PADDING_WORDS
            )
            doc_freqs = [
                np.bincount(idx, minlength=2 * len(vocab)).reshape(-1, 2)
                for idx in (bins, bins[is_frequent])
            ]
            yield {"subword": vocab, **dict(zip(count_cols, np.hstack(doc_freqs).T))}

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        terms = (
            count * log(try_divide(count, count_a + count_b))
            for count in (count_a, count_b)
        )
        return sum(coalesce(term, lit(0.0)) for term in terms)

    def g_statistic(clean: Column, toxic: Column) -> Column:
        total_clean, total_toxic = map(lit, class_sizes.tolist())
        alt_ll = log_likelihood(clean, toxic) + log_likelihood(
            total_clean - clean, total_toxic - toxic
        )
        return when(
            toxic * total_clean > clean * total_toxic,
            2 * (alt_ll - log_likelihood(total_clean, total_toxic)),
        )

    count_cols = ("clean", "toxic", "clean_often", "toxic_often")
    counts = map_batches(
        examples,
        count_doc_freqs,
        ", ".join(f"{name} long" for name in ("subword", *count_cols)),
    )
    sums = [F.sum(name) for name in count_cols]
    max_g_statistic = greatest(g_statistic(*sums[:2]), g_statistic(*sums[2:]))
    scored = counts.groupBy("subword").agg(max_g_statistic.alias("evidence"))
    return np.sort(
        scored.filter(col("evidence") >= SIGNIFICANCE_THRESHOLD)
        .select("subword")
        .toArrow()["subword"]
        .to_numpy()
    )


def _collect_bags(
    examples: DataFrame, dictionary: np.ndarray
) -> tuple[SubwordBags, np.ndarray]:
    def pack_bags(batches):
        for block in iter_text_blocks(batches):
            bags = SubwordBags.of(block["text"], dictionary)
            offsets = np.searchsorted(bags.rows, np.arange(bags.size + 1))
            subwords = bags.subwords.astype(np.int32)
            freqs = bags.shares.astype(np.float32)
            list_columns = {
                "subwords": to_list_array(subwords, offsets),
                "shares": to_list_array(freqs, offsets),
            }
            yield {"doc_id": block["doc_id"], "toxic": block["toxic"], **list_columns}

    packed = map_batches(
        examples,
        pack_bags,
        "doc_id long, toxic int, subwords array<int>, shares array<float>",
    )
    table = packed.toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    rows = pc.list_parent_indices(table["subwords"]).to_numpy()
    subwords, freqs = (
        pc.list_flatten(table[name]).to_numpy() for name in ("subwords", "shares")
    )
    return (
        SubwordBags(len(table), rows, subwords.astype(np.int64), freqs.astype(float)),
        table["toxic"].to_numpy(),
    )
