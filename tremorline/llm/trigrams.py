"""A trigram index of texts, and the Boolean queries over it that regular expressions imply.

Trigrams are three bytes of the lower-cased text. A query may admit texts that do not match, but never rules out one
that does. All work on the texts is done by built-in functions.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    col,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    lower,
    sequence,
    substring,
    when,
)

# A part of a pattern that can be spelled in more ways than this is treated as "any text".
MAX_SPELLINGS = 8
_MASK_BITS = 63


@dataclass(frozen=True)
class TrigramQuery:
    """Requires all of its terms, or any one of them. A term is a trigram or another query."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return {
            found
            for term in self.terms
            for found in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(self, present: Callable):
        """Combine the truth values, plain or columns, that ``present`` gives for single trigrams."""
        values = (
            present(term) if isinstance(term, str) else term.evaluate(present)
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_, values, self.needs_all
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """What a text must hold to match the pattern; ``ANY_TEXT`` if no trigram is mandatory.

    That is also the answer for syntax that only Java knows, such as ``\\p{L}`` and nested character classes.
    """
    if re.search(r"\[(\\.|[^\]\\])*(\[|&&)|\\[v0]", pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(
    texts: DataFrame, only: Iterable[str] | None = None
) -> DataFrame:
    """The inverted index of ``doc_id`` and ``text``: one row per ``trigram`` and ``doc_id``.

    A stored full index serves any later query. For a single scan, ``only`` keeps the lists that will be read.
    """
    lowered = texts.select("doc_id", lower("text").cast("binary").alias("bytes"))
    places = explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    trigram = substring("bytes", col("place"), lit(3)).cast("string")
    postings = lowered.withColumn("place", places).select(
        trigram.alias("trigram"), "doc_id"
    )
    return (
        postings if only is None else postings.filter(col("trigram").isin(*only))
    ).distinct()


def find_matching_documents(
    postings: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Intersect and unite the postings for one or more queries at once, none of which may be ``ANY_TEXT``.

    Returns ``doc_id`` and ``matches``, a truth value per query, for the documents that satisfy any. Postings meet
    by document as bit masks, so a trigram that every document holds is no hot key.
    """
    wanted = sorted(set().union(*(query.trigrams() for query in queries)))
    slot = array_position(lit(wanted), col("trigram")).cast("int") - 1
    slots = postings.filter(col("trigram").isin(wanted)).select(
        "doc_id", slot.alias("slot")
    )
    bit = expr(f"shiftleft(1L, slot % {_MASK_BITS})")
    masks = [
        bit_or(when(floor(col("slot") / _MASK_BITS) == number, bit).otherwise(0)).alias(
            f"mask_{number}"
        )
        for number in range(len(wanted) // _MASK_BITS + 1)
    ]

    def present(trigram: str) -> Column:
        number, place = divmod(wanted.index(trigram), _MASK_BITS)
        return expr(f"bit_get(mask_{number}, {place}) = 1")

    matches = array(*(query.evaluate(present) for query in queries))
    found = (
        slots.groupBy("doc_id").agg(*masks).select("doc_id", matches.alias("matches"))
    )
    return found.filter(array_contains("matches", True))


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """What is known of a part of a pattern is either all its spellings or already a query."""
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_sequence(nodes) -> set[str] | TrigramQuery:
    spellings, required = {""}, []
    for known in (_node(kind.name, argument) for kind, argument in nodes):
        if isinstance(known, TrigramQuery):
            required += [_as_query(spellings), known]
            spellings = {""}
        elif len(spellings) * len(known) > MAX_SPELLINGS:
            required.append(_as_query(spellings))
            spellings = known
        else:
            spellings = {head + tail for head in spellings for tail in known}
    return _all_of([*required, _as_query(spellings)]) if required else spellings


def _node(kind: str, argument) -> set[str] | TrigramQuery:
    if kind == "LITERAL":
        return _analyze_char_range(argument, argument)
    if kind == "RANGE":
        return _analyze_char_range(*argument)
    if kind == "IN":
        return _analyze_alternation(
            [_node(member.name, value) for member, value in argument]
        )
    if kind == "BRANCH":
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if kind == "SUBPATTERN":
        return _analyze_sequence(argument[3])
    if kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, body = argument
        if least == 0:
            return (
                _analyze_alternation([{""}, _analyze_sequence(body)])
                if most == 1
                else MATCH_ALL
            )
        mandatory = _analyze_sequence(list(body) * min(least, 3))
        return mandatory if least == most <= 3 else _as_query(mandatory)
    return MATCH_ALL


def _analyze_char_range(low: int, high: int) -> set[str] | TrigramQuery:
    return (
        {chr(code).lower() for code in range(low, high + 1)}
        if high < 128
        else MATCH_ALL
    )


def _analyze_alternation(
    options: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(option, set) for option in options)
        and len(set().union(*options)) <= MAX_SPELLINGS
    ):
        return set().union(*options)
    return _any_of(map(_as_query, options))
