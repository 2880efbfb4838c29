"""Queries that run the corpus operators with production settings on the full tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from tremorline.llm import (
    boilerplate,
    byte_pairs,
    exact_dedup,
    jaccard_join,
    mixing,
    passages,
    quality,
    secret_scan,
    toxicity,
    vector_search,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> byte_pairs.Tokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_pairs.Tokenizer(spark, byte_pairs.read_ranks(path))


def widening_weights(sources: list[str | None]) -> list[tuple[float, float]]:
    """Return a curriculum whose source weights start uniform and average to 1, 2, 3, 1, 2, 3 and so on."""
    return [(2.0, 2.0 * (i % 3)) for i in range(len(sources))]


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_table(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_multilingual_tokenizer(spark, tokenizer_dir)
    return tokenizer.encode(
        read_table(spark, folder, "documents"), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words each document contributes to a corpus-sized weighted mix, ordered by first use."""
    mix = mixing.plan_mix(
        read_table(spark, folder, "documents"),
        widening_weights,
        budget_share=1.0,
        max_epochs=3,
    )
    report = (
        mix.per_document()
        .withColumn("first_position", get("positions", 0))
        .drop("positions")
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest for the three base secret kinds, plus the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 85% Jaccard similarity on four-word shingles."""
    return jaccard_join.jaccard_join(
        read_table(spark, folder, "documents"), width=4, percent=85
    ).classes()


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten neighbours by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return vector_search.build_index(embeddings, scale=1024).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a quarter of the ids are held out from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.3).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's visible text and remove boilerplate lines repeated across its site."""
    return boilerplate.drop_boilerplate(
        boilerplate.extract_page_texts(read_table(spark, folder, "pages"))
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_duplicate_groups(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their sources."""
    return passages.drop_repeated_passages(read_table(spark, folder, "documents"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's perplexity with a model of the trusted texts and apply its language's threshold."""
    return quality.score_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


QUERIES = (
    token_round_trip,
    source_mix,
    secret_spans,
    near_duplicate_classes,
    top_inner_products,
    toxicity_scores,
    pages_without_boilerplate,
    exact_duplicates,
    texts_without_repeats,
    perplexity_verdicts,
)
