"""Decoders for the country list and the economic indicators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    current_timestamp,
    from_json,
    get,
    isnull,
    lit,
    struct,
    when,
)

from tremorline.functions.documents import parse_json_records
from tremorline.functions.numbers import decimal_number, whole_number
from tremorline.functions.text import null_if_empty
from tremorline.operators.pick import last_per_key
from tremorline.schemas import RAW_COUNTRIES
from tremorline.sources import services
from tremorline.sources.responses import (
    accepted,
    explode_entries,
    flag,
    validate_responses,
)

UNKNOWN_NAME = "Unknown"

# Defaults for attributes missing from the country list. Coordinates stay null.
ATTRIBUTE_DEFAULTS = {
    "country_name": UNKNOWN_NAME,
    "population": 0,
    "region": UNKNOWN_NAME,
    "subregion": UNKNOWN_NAME,
    "borders": "",
}

# Maps each indicator column to its year column.
YEAR_COLUMNS = {
    "gdp_usd": "gdp_year",
    "trade_pct_of_gdp": "trade_year",
    "imports_pct_of_gdp": "imports_year",
}

LIST_SCHEMA = "array<string>"
COUNTRY_SCHEMA = """
    cca3 string, name struct<common: string>, population string, region string, subregion string,
    borders array<string>, latlng array<string>
"""
INDICATOR_SCHEMA = "countryiso3code string, date string, value string"

_ARRIVAL_ORDER = ("fetched_at", "response_id", "position")


def decode_country_list(responses: DataFrame) -> DataFrame:
    """Decode country list responses into one entry per record."""
    records = parse_json_records(from_json("payload", LIST_SCHEMA), COUNTRY_SCHEMA)
    columns = {
        "country_code": col("entry.cca3"),
        "country_name": col("entry.name.common"),
        "population": whole_number("entry.population"),
        "region": col("entry.region"),
        "subregion": col("entry.subregion"),
        "borders": array_join("entry.borders", ","),
        "latitude": decimal_number(get("entry.latlng", 0)),
        "longitude": decimal_number(get("entry.latlng", 1)),
    }
    return (
        explode_entries(
            validate_responses(responses, services.COUNTRIES_SOURCE), records
        )
        .withColumns(columns)
        .drop("entry")
    )


def decode_indicators(responses: DataFrame) -> DataFrame:
    """Decode indicator responses into one entry per country and year. Payloads are [pagination metadata, data]."""
    validated = validate_responses(responses, services.INDICATORS_SOURCE)
    validated = flag(
        validated, "unknown_key", ~col("request_key").isin(*services.INDICATOR_COLUMNS)
    )
    data = from_json(get(from_json("payload", LIST_SCHEMA), 1), LIST_SCHEMA)
    columns = {
        "country_code": null_if_empty("entry.countryiso3code"),
        "year": col("entry.date"),
        "value": decimal_number("entry.value"),
    }
    return (
        explode_entries(validated, parse_json_records(data, INDICATOR_SCHEMA))
        .withColumns(columns)
        .transform(flag, "no_country", isnull("country_code"))
        .transform(flag, "bad_value", isnull("value"))
        .drop("entry")
    )


def _pivot_indicators(indicators: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Pivot to one row per country, with a struct column holding each indicator's last observation by ``order_by``."""
    observation = struct(*order_by, "value")
    return indicators.groupBy("country_code").agg(
        *(
            F.max(when(col("request_key") == key, observation)).alias(column)
            for key, column in services.INDICATOR_COLUMNS.items()
        )
    )


def get_latest_indicators(
    responses: DataFrame, years: Sequence[str] = services.INDICATOR_YEARS
) -> DataFrame:
    """Return each indicator's latest available value and year within ``years`` per country, tracked or not."""
    indicators = accepted(decode_indicators(responses)).filter(col("year").isin(*years))
    return _pivot_indicators(indicators, ["year", *_ARRIVAL_ORDER]).select(
        "country_code",
        *(col(column)["value"].alias(column) for column in YEAR_COLUMNS),
        *(
            col(column)["year"].cast("int").alias(year_column)
            for column, year_column in YEAR_COLUMNS.items()
        ),
    )


def build_country_snapshot(
    countries: DataFrame, records: DataFrame, indicators: DataFrame, run_date: date
) -> DataFrame:
    """Build exactly one raw row per tracked country from its most recently fetched record and indicators."""
    latest_records = last_per_key(
        records,
        ["country_code"],
        [*_ARRIVAL_ORDER, *ATTRIBUTE_DEFAULTS, "latitude", "longitude"],
    )
    indicator_values = {
        column: col(column)["value"] for column in services.INDICATOR_COLUMNS.values()
    }
    return (
        countries.join(latest_records, "country_code", "left")
        .join(_pivot_indicators(indicators, _ARRIVAL_ORDER), "country_code", "left")
        .withColumns(
            {
                **indicator_values,
                "ingested_at": current_timestamp(),
                "pipeline_date": lit(run_date),
            }
        )
        .select(*RAW_COUNTRIES.columns)
        .fillna(ATTRIBUTE_DEFAULTS)
    )
