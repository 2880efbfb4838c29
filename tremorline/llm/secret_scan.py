"""Finding credentials in texts, with built-in functions only.

Each rule's pattern implies a Boolean query over trigrams. The inverted index answers the queries, and a pattern runs
only on its candidates. A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    get,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tremorline.llm.steps import select_texts_with_id, join_by_id, save_narrow
from tremorline.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """The secret is the ``group`` of each leftmost, non-overlapping match, and must end where the match ends.

    A secret shorter than ``min_length`` is dropped; the search still goes on behind its match. The span that is
    reported is the secret's, or with ``whole_match`` that of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to a telling name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?i)bearer ([A-Za-z0-9+/_.=~-]+)", group=1, min_length=20),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_length=4),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """``doc_id`` and ``spans`` for every document: each secret's ``start``, ``rule`` number, ``kind`` and ``end``.

    Offsets count code points from 0, the end exclusive. Spans are ordered by start, then by rule. ``index`` may be
    the stored ``trigram_postings`` of the documents; otherwise the lists that the rules need are built here.

    Null and empty texts have no spans. A repeated row is reported once, and rows without an id are left out.
    """
    texts = select_texts_with_id(docs)
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        if index is None:
            index = build_trigram_postings(
                texts, set().union(*(query.trigrams() for query in queries.values()))
            )
        texts = join_by_id(
            texts,
            save_narrow(find_matching_documents(index, list(queries.values()))),
            "left",
        )
    is_candidate = {rule: get("matches", number) for number, rule in enumerate(queries)}
    verified = (
        when(is_candidate.get(rule, lit(True)), _match_lengths(rule)) for rule in rules
    )
    numbered = transform(
        array(*verified),
        lambda lengths, rule: struct(rule.alias("rule"), lengths.alias("of")),
    )
    hits = texts.select(
        "doc_id", F.filter(numbered, lambda hit: hit["of"].isNotNull()).alias("hits")
    )
    return _lengths_to_spans(
        hits.repartition("doc_id").dropDuplicates(["doc_id"]), rules
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Per match, how far its end lies behind the previous one's, and its secret's and span's length; null if none."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def lengths(part: Column) -> Column:
        advance = length(part["before"]) + length(part["whole"])
        secret = length(part["secret"])
        span = length(part["whole" if rule.whole_match else "secret"])
        return struct(
            advance.alias("advance"), secret.alias("length"), span.alias("span")
        )

    return when(regexp_like("text", pattern), transform(parts, lengths))


def _lengths_to_spans(hits: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Add the lengths up to offsets, in time linear in the number of matches."""
    matches = hits.select("doc_id", inline_outer("hits")).select(
        "doc_id", "rule", posexplode_outer("of")
    )
    so_far = (
        Window.partitionBy("doc_id", "rule")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = matches.select(
        "doc_id",
        "rule",
        "col.length",
        "col.span",
        F.sum("col.advance").over(so_far).alias("end"),
    )
    kind = get(lit([rule.kind for rule in rules]), col("rule"))
    long_enough = col("length") >= get(
        lit([rule.min_length for rule in rules]), col("rule")
    )
    span = struct(
        (col("end") - col("span")).alias("start"), "rule", kind.alias("kind"), "end"
    )
    return matches.groupBy("doc_id").agg(
        sort_array(collect_list(when(long_enough, span))).alias("spans")
    )
