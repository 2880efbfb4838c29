"""Removal of boilerplate lines repeated across a site's pages, such as menus, footers, notices and advertisements."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tremorline.llm.steps import prepare_workers, save_narrow, checkpoint_step
from tremorline.llm.words import WHITESPACE

# HTML elements that start a new line.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table td th title tr ul".split()
)

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z)|/?([a-z][a-z0-9-]*+)[^<>]*+>|[!?][^<>]*+>)",
    re.DOTALL | re.IGNORECASE,
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def extract_visible_text(page_html: str) -> str:
    """Extract the visible, non-blank lines of an HTML page, excluding comments, scripts and styles."""
    text = _MARKUP_PATTERN.sub(
        lambda match: "\n" if match[2] and match[2].lower() in BLOCK_ELEMENTS else "",
        page_html,
    )
    # Numeric character references that are too long to convert are treated as invalid code points.
    text = html.unescape(re.sub(r"&#[0-9]{20,};?", "\ufffd", text))
    return "\n".join(
        filter(None, (line.strip(WHITESPACE) for line in text.split("\n")))
    )


def extract_page_texts(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, the lowercase ``host`` of ``url`` (null if absent) and the visible ``text`` of ``html``."""
    prepare_workers(pages_df.sparkSession)

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_visible_text(page.as_py() or "").encode() for page in html_batch),
            pa.string(),
        )

    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    return pages_df.select(
        "page_id", host.alias("host"), extract_text("html").alias("text")
    )


def drop_boilerplate(
    pages_df: DataFrame, max_ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages.

    Reads ``page_id``, ``host`` and ``text``. Returns ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and the
    remaining ``text``. To protect small sites, a line must also appear on at least ``min_pages`` pages to be removed.
    Lines exactly at the ratio are kept. Lines are compared by a 64-bit hash after trimming and counted once per page.

    Blank lines and pages without a host are left unchanged. Null text is treated as empty, with zero lines.
    Duplicate rows are counted and returned once, and rows with a null ``page_id`` are dropped.
    """
    pages_df = pages_df.select("page_id", "host", "text").filter(
        col("page_id").isNotNull()
    )
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    pages_df = checkpoint_step(pages_df).select("page_id", "host", lines.alias("lines"))

    hashed_df = pages_df.filter(col("host").isNotNull()).select(
        "page_id", "host", transform("lines", _hash_line).alias("keys")
    )
    hashed_df = save_narrow(hashed_df.distinct())
    boilerplate_df = save_narrow(_find_frequent_lines(hashed_df, max_ratio, min_pages))
    occurrences_df = hashed_df.select(
        "page_id", "host", posexplode("keys").alias("number", "key")
    )
    dropped_by_page = occurrences_df.join(
        boilerplate_df, ["host", "key"], "left_semi"
    ).groupBy("page_id")
    pages_df = pages_df.join(
        dropped_by_page.agg(collect_set("number").alias("dropped")), "page_id", "left"
    )

    line_indices = transform("lines", lambda _, index: index)
    remaining_indices = array_except(line_indices, coalesce("dropped", array()))
    return pages_df.dropDuplicates(["page_id"]).select(
        "page_id",
        "host",
        size("lines").cast("long").alias("n_lines"),
        size(coalesce("dropped", array())).cast("long").alias("n_dropped"),
        array_join(
            transform(remaining_indices, lambda index: get("lines", index)), "\n"
        ).alias("text"),
    )


def _hash_line(line: Column) -> Column:
    trimmed = btrim(line, lit(WHITESPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _find_frequent_lines(
    hashed_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``host`` and ``key`` of each boilerplate line. Both counts are partially aggregated before the shuffle."""
    totals_df = save_narrow(
        hashed_df.groupBy("host").agg(count("*").alias("host_pages"))
    )
    lines_df = hashed_df.select(
        "host", explode(array_distinct("keys")).alias("key")
    ).dropna()
    counts_df = (
        lines_df.groupBy("host", "key")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        counts_df.join(totals_df, "host")
        .filter(col("pages") / col("host_pages") > max_ratio)
        .select("host", "key")
    )
