"""Convert raw documents to token ids: quality filtering, exact and near deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. The first stage drops null and blank texts; the second drops duplicate rows and rows with a null
id. Columns outside the document schema are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tremorline.llm import exact_dedup, jaccard_join, mixing, quality
from tremorline.llm.queries import (
    load_multilingual_tokenizer,
    read_table,
    read_trusted_ids,
    widening_weights,
)
from tremorline.llm.steps import checkpoint_step
from tremorline.storage.workspace import recorded_steps, release

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose perplexity is too high for their language."""
    return quality.drop_low_quality_documents(
        docs.select(*DOCUMENT_COLUMNS), read_trusted_ids(spark, sf_dir)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by Jaccard similarity >= 80% on five-word shingles."""
    return jaccard_join.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), width=5, percent=80
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to meet each source's target, and sort them into training order."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.plan_mix(docs, widening_weights, whole_documents=True).training_order(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the token ``ids`` and the SHA-256 of the decoded text for each row."""
    encoded_df = load_multilingual_tokenizer(spark).encode(docs, round_trip=True)
    n_tokens = size("ids").cast("long")
    digest = sha2("decoded", 256)
    return encoded_df.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", digest.alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Every stage except the last is checkpointed to the shared directory. Its input and intermediate checkpoints are
    then deleted, so the directory never holds more data than a single stage needs.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES[:-1]:
        with recorded_steps() as stage_checkpoints:
            output_df = stage(spark, docs, sf_dir)
        docs = checkpoint_step(output_df)
        release(*previous_checkpoints, *stage_checkpoints)
        previous_checkpoints = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)
