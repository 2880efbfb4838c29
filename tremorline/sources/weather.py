"""Decoder for daily weather responses, which contain one array per measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, isnull

from tremorline.functions.dates import iso_date
from tremorline.functions.documents import parse_json_fast_path
from tremorline.functions.numbers import decimal_number
from tremorline.operators.pick import last_per_key
from tremorline.schemas import WEATHER_MEASURES
from tremorline.sources import services
from tremorline.sources.responses import (
    accepted,
    explode_entries,
    flag,
    document_field_or_fallback,
    validate_responses,
    join_watch_list,
)

# Maps each measure column to its array field in the payload.
MEASURE_ARRAY_FIELDS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "temp_mean_c": "temperature_2m_mean",
    "precipitation_mm": "precipitation_sum",
    "wind_max_kmh": "windspeed_10m_max",
}
_ARRAY_FIELDS_DDL = ", ".join(
    f"{name}: array<string>" for name in ("time", *MEASURE_ARRAY_FIELDS.values())
)
DAILY_SCHEMA = f"daily struct<{_ARRAY_FIELDS_DDL}>"


def decode_weather(
    responses: DataFrame, regions: DataFrame, every_day: bool = False
) -> DataFrame:
    """Decode responses into entries for the raw weather table.

    Only the first (requested) day of each response is decoded unless ``every_day`` is set. A measure is null if
    its array is missing or too short, or its value cannot be parsed. Other measures are unaffected.
    """
    validated = validate_responses(
        responses,
        services.WEATHER_SOURCE,
        regular=parse_json_fast_path("payload", DAILY_SCHEMA),
    )
    daily = document_field_or_fallback(
        "document.daily", from_json("payload", DAILY_SCHEMA)["daily"]
    )
    parsed = join_watch_list(
        validated, services.build_region_requests(regions)
    ).withColumn("daily", daily)
    dates = col("daily.time") if every_day else F.slice("daily.time", 1, 1)
    measures = {
        column: decimal_number(get(f"daily.{field}", col("position")))
        for column, field in MEASURE_ARRAY_FIELDS.items()
    }
    return (
        explode_entries(parsed, dates)
        .withColumns({"observation_date": iso_date("entry"), **measures})
        .transform(flag, "bad_date", isnull("observation_date"))
        .drop("daily")
    )


def get_latest_readings(responses: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the most recently fetched reading per region and day, for all days in the responses."""
    readings = accepted(decode_weather(responses, regions, every_day=True))
    keys = ["region_id", "observation_date"]
    latest_readings = last_per_key(
        readings, keys, ["fetched_at", "response_id", "position", *WEATHER_MEASURES]
    )
    return latest_readings.select(*keys, *WEATHER_MEASURES, "response_id")
