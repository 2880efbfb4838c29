"""Small test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "ids size source_size target position epoch row id kept keep_id group_size content score toxic matches spans "
    "words passages perplexity n_shingles component_id count host rank vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00\x1c\x85\xa0 ",
    "İß ǅ K 中文 😀 é",
    "x" * 70_000,
]


def documents(spark, texts, sources=None, langs=None) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0, up to three partitions and the conflicting columns."""
    sources, langs = sources or ["web"] * len(texts), langs or ["en"] * len(texts)
    rows = [
        (doc_id, *row, None) for doc_id, row in enumerate(zip(texts, langs, sources))
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def with_duplicate_and_null_id_rows(
    docs: DataFrame, duplicate_id: int, id_column: str = "doc_id"
) -> DataFrame:
    """Append two copies of the row with ``duplicate_id``: one exact duplicate and one with a null id."""
    duplicate_df = docs.filter(col(id_column) == duplicate_id).coalesce(1)
    return docs.union(duplicate_df).union(
        duplicate_df.withColumn(id_column, lit(None).cast("long"))
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len(rows) == len({row[id_column] for row in rows})
    return {row[id_column]: row for row in rows}


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghéñ", k=rng.randint(2, 11))) for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1 if words else 0))
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
