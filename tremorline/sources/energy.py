"""Decoders for weekly energy data, which is fetched from the v2 API with a fallback to v1 on failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tremorline.functions.documents import parse_json_records, parse_json_fast_path
from tremorline.functions.numbers import decimal_number
from tremorline.functions.text import fill_null
from tremorline.sources import services
from tremorline.sources.responses import (
    explode_entries,
    flag,
    document_field_or_fallback,
    validate_responses,
    is_successful,
    join_watch_list,
)
from tremorline.storage.workspace import materialize

PREFERRED_VERSION = "v2"
FALLBACK_VERSION = "v1"

PREFERRED_SCHEMA = "response struct<data: array<string>>"
OBSERVATION_SCHEMA = "period string, value string"
FALLBACK_SCHEMA = "series array<string>"
FALLBACK_SERIES_SCHEMA = "data array<string>"
PAIR_SCHEMA = "array<string>"
COMBINED_SCHEMA = f"""
    response struct<data: array<struct<{OBSERVATION_SCHEMA}>>>, series array<struct<data: array<{PAIR_SCHEMA}>>>
"""


def _is_version(version: str) -> Column:
    return col("api_version").eqNullSafe(version)


def _parse_observations() -> Column:
    """Parse the observations of a v2 response, or the [period, value] pairs of a v1 response's first series."""
    v2_records = parse_json_records(
        from_json("payload", PREFERRED_SCHEMA)["response"]["data"], OBSERVATION_SCHEMA
    )
    first_series = get(from_json("payload", FALLBACK_SCHEMA)["series"], 0)
    pairs = parse_json_records(
        from_json(first_series, FALLBACK_SERIES_SCHEMA)["data"], PAIR_SCHEMA
    )
    pairs = document_field_or_fallback(get("document.series", 0)["data"], pairs)
    v1_records = transform(
        pairs,
        lambda pair: struct(get(pair, 0).alias("period"), get(pair, 1).alias("value")),
    )
    return when(_is_version(FALLBACK_VERSION), v1_records).otherwise(
        document_field_or_fallback("document.response.data", v2_records)
    )


def get_successful_v2_requests(responses: DataFrame) -> DataFrame:
    """Return the distinct request keys that have a successful v2 response, even one with no data."""
    is_v2_success = (
        (col("source") == services.ENERGY_SOURCE)
        & _is_version(PREFERRED_VERSION)
        & is_successful()
    )
    return (
        responses.filter(is_v2_success).select(*services.REQUEST_KEY_COLUMNS).distinct()
    )


def decode_energy(
    responses: DataFrame, series: DataFrame, supersede: bool = True
) -> DataFrame:
    """Decode entries for the raw energy table, falling back to v1 for requests with no successful v2 response.

    Callers with only a subset of a request's responses should disable ``supersede`` and drop superseded entries later.
    """
    validated = validate_responses(
        responses,
        services.ENERGY_SOURCE,
        regular=parse_json_fast_path("payload", COMBINED_SCHEMA),
    )
    validated = join_watch_list(validated, services.build_series_requests(series))
    validated = flag(
        validated,
        "unknown_version",
        ~_is_version(PREFERRED_VERSION) & ~_is_version(FALLBACK_VERSION),
    )
    if supersede:
        # Materialize the join keys so Spark can split skewed partitions when a request has many responses.
        v2_requests = materialize(get_successful_v2_requests(responses)).withColumn(
            "answered", lit(True)
        )
        validated = validated.join(
            v2_requests, list(services.REQUEST_KEY_COLUMNS), "left"
        )
        validated = flag(
            validated, "superseded", _is_version(FALLBACK_VERSION) & col("answered")
        ).drop("answered")
    columns = {
        "period": fill_null("entry.period", ""),
        "value": decimal_number("entry.value"),
    }
    entries = (
        explode_entries(validated, _parse_observations())
        .withColumns(columns)
        .drop("entry")
    )
    return flag(entries, "bad_value", isnull("value"))
