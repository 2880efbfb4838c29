"""Decoders for the XML alert feed and the GeoJSON earthquake lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    flatten,
    format_string,
    from_json,
    get,
    lit,
    nullifzero,
    upper,
)

from tremorline.functions.dates import from_epoch_millis, format_iso_timestamp, utc_date
from tremorline.functions.documents import (
    parse_json_records,
    parse_xml,
    quote_numbers,
    parse_json_fast_path,
    parse_xml_fast_path,
)
from tremorline.functions.numbers import decimal_number, whole_number
from tremorline.functions.text import null_if_empty, fill_null, trimmed
from tremorline.sources import services
from tremorline.sources.responses import (
    accepted,
    explode_entries,
    document_field_or_fallback,
    validate_responses,
    union_entries,
)

UNKNOWN = "UNKNOWN"
QUAKE_ID_PREFIX = "USGS_"
DEFAULT_LEVEL = "GREEN"
SIGNIFICANT_MAGNITUDE = 5.0

# Assigned to events with a missing ID. Each placeholder is shared by many unrelated events.
PLACEHOLDER_IDS = (UNKNOWN, QUAKE_ID_PREFIX + UNKNOWN)

# Child elements may repeat, so each is parsed as an array and the first value is used.
ALERT_FEED_SCHEMA = """
    channel array<struct<item: array<struct<
        title: array<string>,
        description: array<string>,
        pubDate: array<string>,
        `gdacs:eventid`: array<string>,
        `gdacs:eventtype`: array<string>,
        `gdacs:alertlevel`: array<string>,
        `gdacs:severity`: array<string>,
        `gdacs:country`: array<string>,
        `geo:lat`: array<string>,
        `geo:long`: array<string>
    >>>>
"""
FEATURES_SCHEMA = "features array<string>"
FEATURE_SCHEMA = """
    properties struct<code: string, alert: string, mag: string, title: string, time: string, place: string>,
    geometry struct<coordinates: array<string>>
"""


def _child_text(tag: str) -> Column:
    return null_if_empty(trimmed(get(col("entry")[tag], 0)))


def decode_alerts(responses: DataFrame) -> DataFrame:
    """Decode one entry per alert feed item from its direct child elements, treating blank elements as missing."""
    validated = validate_responses(
        responses,
        services.ALERTS_SOURCE,
        regular=parse_xml_fast_path("payload", "rss", ALERT_FEED_SCHEMA),
    )
    channels = document_field_or_fallback(
        "document.channel", parse_xml("payload", ALERT_FEED_SCHEMA)["channel"]
    )
    items = flatten(array_compact(channels["item"]))
    columns = {
        "event_id": fill_null(_child_text("gdacs:eventid"), UNKNOWN),
        "event_type": fill_null(_child_text("gdacs:eventtype"), UNKNOWN),
        "alert_level": fill_null(_child_text("gdacs:alertlevel"), DEFAULT_LEVEL),
        "severity_value": _child_text("gdacs:severity"),
        "event_name": fill_null(_child_text("title"), "Unknown Event"),
        "description": _child_text("description"),
        "pub_date": _child_text("pubDate"),
        "latitude": decimal_number(_child_text("geo:lat")),
        "longitude": decimal_number(_child_text("geo:long")),
        "country": fill_null(_child_text("gdacs:country"), UNKNOWN),
    }
    return explode_entries(validated, items).withColumns(columns)


def _explode_features(responses: DataFrame) -> DataFrame:
    payload = quote_numbers("payload", "mag")
    fast_path = parse_json_fast_path(
        payload, f"features array<struct<{FEATURE_SCHEMA}>>"
    )
    fallback_features = parse_json_records(
        from_json(payload, FEATURES_SCHEMA)["features"], FEATURE_SCHEMA
    )
    features = document_field_or_fallback("document.features", fallback_features)
    columns = {
        "event_id": concat(
            lit(QUAKE_ID_PREFIX), fill_null("entry.properties.code", UNKNOWN)
        ),
        "occurred_at": from_epoch_millis(
            nullifzero(whole_number("entry.properties.time"))
        ),
        "longitude": decimal_number(get("entry.geometry.coordinates", 0)),
        "latitude": decimal_number(get("entry.geometry.coordinates", 1)),
    }
    return explode_entries(
        validate_responses(responses, services.EARTHQUAKES_SOURCE, regular=fast_path),
        features,
    ).withColumns(columns)


def decode_quakes(responses: DataFrame) -> DataFrame:
    """Decode earthquake responses into one entry per GeoJSON feature, using the same columns as alerts."""
    properties = col("entry.properties")
    columns = {
        "event_type": lit("EARTHQUAKE"),
        "alert_level": fill_null(
            null_if_empty(upper(properties["alert"])), DEFAULT_LEVEL
        ),
        "severity_value": fill_null(properties["mag"], "0"),
        "event_name": fill_null(properties["title"], "Unknown Earthquake"),
        "description": format_string(
            "Magnitude %s earthquake", fill_null(properties["mag"], "?")
        ),
        "pub_date": format_iso_timestamp("occurred_at"),
        "country": fill_null(properties["place"], UNKNOWN),
    }
    return _explode_features(responses).withColumns(columns).drop("occurred_at")


def decode_disasters(responses: DataFrame) -> DataFrame:
    """Decode and union the alert and earthquake feeds into entries for the raw disaster table."""
    return union_entries(decode_alerts(responses), decode_quakes(responses))


def significant_quakes(
    responses: DataFrame, min_magnitude: float = SIGNIFICANT_MAGNITUDE
) -> DataFrame:
    """Return earthquakes of at least ``min_magnitude`` that occurred on the requested UTC date, once per response."""
    quakes = accepted(_explode_features(responses)).select(
        "response_id",
        col("position").alias("feature_index"),
        "ds",
        "event_id",
        decimal_number("entry.properties.mag").alias("magnitude"),
        "occurred_at",
        "latitude",
        "longitude",
    )
    return quakes.filter(
        (col("magnitude") >= min_magnitude) & (utc_date("occurred_at") == col("ds"))
    )
