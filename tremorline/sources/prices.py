"""Decoders for commodity observations and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    isnull,
    lit,
    lower,
    map_entries,
)

from tremorline.functions.dates import iso_date
from tremorline.functions.documents import parse_json_records, parse_json_fast_path
from tremorline.functions.numbers import decimal_number
from tremorline.sources import services
from tremorline.sources.responses import (
    explode_entries,
    flag,
    document_field_or_fallback,
    validate_responses,
    union_entries,
    join_watch_list,
)

PRICE_SOURCES = (services.COMMODITIES_SOURCE, services.EXCHANGE_RATES_SOURCE)

# Prepended to the currency code to build an exchange rate's series ID and name.
RATE_ID_PREFIX = "FX_USD_"
RATE_NAME_PREFIX = "usd_to_"

OBSERVATIONS_SCHEMA = "observations array<string>"
OBSERVATION_SCHEMA = "date string, value string"
RATES_SCHEMA = "rates map<string, string>"


def decode_observations(responses: DataFrame, series: DataFrame) -> DataFrame:
    """Decode one entry per observation of a tracked commodity. The API returns "." when the market was closed."""
    fast_path = parse_json_fast_path(
        "payload", f"observations array<struct<{OBSERVATION_SCHEMA}>>"
    )
    fallback = parse_json_records(
        from_json("payload", OBSERVATIONS_SCHEMA)["observations"], OBSERVATION_SCHEMA
    )
    return (
        join_watch_list(
            validate_responses(
                responses, services.COMMODITIES_SOURCE, regular=fast_path
            ),
            services.build_series_requests(series),
        )
        .transform(
            explode_entries,
            document_field_or_fallback("document.observations", fallback),
        )
        .withColumns(
            {
                "price_date": iso_date("entry.date"),
                "price_value": decimal_number("entry.value"),
            }
        )
        .transform(flag, "market_closed", col("entry.value") == ".")
        .transform(flag, "bad_date", isnull("price_date"))
        .transform(flag, "bad_value", isnull("price_value"))
        .drop("frequency")
    )


def decode_rates(responses: DataFrame) -> DataFrame:
    """Decode one entry per currency, using the run date even if the API returned an earlier trading day."""
    validated = validate_responses(
        responses,
        services.EXCHANGE_RATES_SOURCE,
        regular=parse_json_fast_path("payload", RATES_SCHEMA),
    )
    rates = map_entries(
        document_field_or_fallback(
            "document.rates", from_json("payload", RATES_SCHEMA)["rates"]
        )
    )
    columns = {
        "price_date": col("ds"),
        "series_id": concat(lit(RATE_ID_PREFIX), "entry.key"),
        "series_name": concat(lit(RATE_NAME_PREFIX), lower("entry.key")),
        "price_value": decimal_number("entry.value"),
    }
    entries = explode_entries(validated, rates).withColumns(columns)
    return flag(entries, "bad_value", isnull("price_value"))


def decode_prices(responses: DataFrame, series: DataFrame) -> DataFrame:
    """Decode commodity and exchange rate responses into entries for the raw price table."""
    return union_entries(
        decode_observations(responses, series), decode_rates(responses)
    )
