"""Transformations shared by all decoders.

A decoder turns landed responses into *entries*: one row per array element of a valid response, and one row for
each response with no elements. No rows are dropped. An entry without usable data records its first rejection
reason in ``problem``, so a bad response never fails a load and every skipped response can be audited.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from tremorline.functions import as_column
from tremorline.functions.documents import is_json, is_xml
from tremorline.functions.text import trimmed
from tremorline.sources import services

HTTP_OK = 200


def is_successful() -> Column:
    """Return whether the HTTP status is 200, regardless of the payload. Never null."""
    return col("status").eqNullSafe(HTTP_OK)


def validate_responses(
    responses: DataFrame, *sources: str, regular: Column | None = None
) -> DataFrame:
    """Filter responses to ``sources`` (all by default) and set ``problem`` on those with an unusable payload.

    ``regular`` is the fast-path parser, which is null unless the payload matches the expected schema. Its result is
    stored in ``document`` in place of ``payload``. Only the few remaining payloads are validated separately and
    decoded element by element.
    """
    if sources:
        responses = responses.filter(col("source").isin(*sources))
    is_well_formed = is_json("payload")
    if not sources or services.ALERTS_SOURCE in sources:
        is_well_formed = when(
            col("source") == services.ALERTS_SOURCE, is_xml("payload")
        ).otherwise(is_well_formed)
    document = lit(None) if regular is None else when(is_successful(), regular)
    problem = (
        when(isnotnull("document"), None)
        .when(isnull("status"), "timeout")
        .when(~is_successful(), "http_error")
        .when(isnull("payload") | (trimmed("payload") == ""), "empty_body")
        .when(~is_well_formed, "malformed")
    )
    payload = when(isnull("document"), col("payload"))
    return responses.withColumn("document", document).withColumns(
        {"problem": problem, "payload": payload}
    )


def document_field_or_fallback(field: Column | str, fallback: Column) -> Column:
    """Return ``field`` if the fast path produced a ``document``, otherwise the ``fallback`` parsed from ``payload``."""
    return when(isnotnull("document"), as_column(field)).otherwise(fallback)


def flag(entries: DataFrame, problem: str, condition: Column) -> DataFrame:
    """Set ``problem`` on rows that match ``condition`` and are not already flagged."""
    return entries.withColumn("problem", coalesce("problem", when(condition, problem)))


def join_watch_list(screened: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Left join the watch list on ``source`` and ``request_key``, and flag unmatched keys from watch list sources.

    There is no broadcast hint because watch lists grow. Spark broadcasts them automatically while they are small.
    """
    joined = screened.join(
        watch_list.withColumn("listed", lit(True)), ["source", "request_key"], "left"
    )
    is_unknown_key = col("source").isin(*services.WATCH_LIST_SOURCES) & isnull("listed")
    return flag(joined, "unknown_key", is_unknown_key).drop("listed")


def explode_entries(screened: DataFrame, elements: Column) -> DataFrame:
    """Explode ``elements`` into ``position`` and ``entry``, adding the response's fetch time and run date."""
    exploded = screened.select(
        "*",
        posexplode_outer(when(isnull("problem"), elements)).alias("position", "entry"),
        col("fetched_at").alias("ingested_at"),
        col("ds").alias("pipeline_date"),
    )
    return flag(exploded.drop("payload", "document"), "no_data", isnull("position"))


def accepted(entries: DataFrame, columns: Iterable[str] = ("*",)) -> DataFrame:
    """Return the entries that passed validation."""
    return entries.filter(isnull("problem")).select(*columns)


def union_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the entries of two decoders that share a target table."""
    return left.drop("entry").unionByName(right.drop("entry"))


def rejected_responses(
    responses: DataFrame, series: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the responses that cannot be decoded at all, with their rejection ``reason`` and raw payload."""
    validated = join_watch_list(
        validate_responses(responses), services.get_watch_list_keys(series, regions)
    )
    # The explode blocks predicate pushdown, which would otherwise parse every rejected payload twice.
    reason = explode_outer(array("problem")).alias("reason")
    with_reason = validated.select(
        "response_id", *services.REQUEST_KEY_COLUMNS, "status", reason, "payload"
    )
    return with_reason.filter(isnotnull("reason"))
