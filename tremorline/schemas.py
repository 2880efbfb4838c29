"""Schemas for the input tables and the raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, ordered columns and storage layout.

    The table is partitioned by ``partition_by``. Rows within each partition are sorted by ``sort_by``, so queries
    that filter on those columns can skip most of each file.
    """

    name: str
    columns: Mapping[str, DataType]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


def _build_raw_table_spec(name: str, columns: Mapping[str, DataType]) -> TableSpec:
    """Build a raw table spec with trailing ingestion time and run date columns, partitioned by run date."""
    return TableSpec(
        name,
        {**columns, "ingested_at": TIMESTAMP, "pipeline_date": DATE},
        ("pipeline_date",),
    )


# The news-event feed, one row per delivery. Rows with the same ID are duplicates.
WORLD_EVENTS = TableSpec(
    "world_events",
    {
        "globaleventid": LONG,
        "sqldate": LONG,
        "actor1countrycode": STRING,
        "actor1name": STRING,
        "actor2countrycode": STRING,
        "actor2name": STRING,
        "eventcode": STRING,
        "eventrootcode": STRING,
        "goldsteinscale": DOUBLE,
        "nummentions": LONG,
        "numsources": LONG,
        "numarticles": LONG,
        "avgtone": DOUBLE,
        "actiongeo_lat": DOUBLE,
        "actiongeo_long": DOUBLE,
        "actiongeo_countrycode": STRING,
        "actiongeo_fullname": STRING,
        "sourceurl": STRING,
        "dateadded": TIMESTAMP,
    },
)

# One row per unparsed external API response. ds is the requested run date.
API_RESPONSES = TableSpec(
    "api_responses",
    {
        "response_id": LONG,
        "source": STRING,
        "request_key": STRING,
        "api_version": STRING,
        "ds": DATE,
        "status": INT,
        "payload": STRING,
        "fetched_at": TIMESTAMP,
    },
    partition_by=("ds",),
    sort_by=("source", "api_version"),
)

TRACKED_COUNTRIES = TableSpec(
    "tracked_countries", {"country_code": STRING, "is_hotspot": BOOLEAN}
)

TRACKED_SERIES = TableSpec(
    "tracked_series",
    {"series_id": STRING, "source": STRING, "series_name": STRING, "frequency": STRING},
)

MONITORED_REGIONS = TableSpec(
    "monitored_regions",
    {
        "region_id": STRING,
        "region_name": STRING,
        "commodities_affected": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
    },
)

# Maps producing regions to countries. The country may be untracked, and a region may have no mapping.
REGION_COUNTRIES = TableSpec(
    "region_countries", {"region_id": STRING, "country_code": STRING}
)

# Maps price and energy series to commodities. Names match the lowercased entries of a region's commodity list.
SERIES_COMMODITIES = TableSpec(
    "series_commodities", {"series_id": STRING, "commodity": STRING}
)

RAW_CONFLICTS = _build_raw_table_spec(
    "raw_conflict_events",
    {
        "global_event_id": LONG,
        "event_date": DATE,
        "actor1_country": STRING,
        "actor1_name": STRING,
        "actor2_country": STRING,
        "actor2_name": STRING,
        "event_code": STRING,
        "event_root_code": STRING,
        "event_type": STRING,
        "goldstein_scale": DOUBLE,
        "num_mentions": LONG,
        "num_sources": LONG,
        "num_articles": LONG,
        "avg_tone": DOUBLE,
        "action_lat": DOUBLE,
        "action_lon": DOUBLE,
        "action_country": STRING,
        "action_location_name": STRING,
        "source_url": STRING,
    },
)

RAW_PRICES = _build_raw_table_spec(
    "raw_commodity_prices",
    {
        "price_date": DATE,
        "series_id": STRING,
        "series_name": STRING,
        "price_value": DOUBLE,
        "source": STRING,
    },
)

RAW_DISASTERS = _build_raw_table_spec(
    "raw_disaster_events",
    {
        "event_id": STRING,
        "event_type": STRING,
        "alert_level": STRING,
        "severity_value": STRING,
        "event_name": STRING,
        "description": STRING,
        "pub_date": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "country": STRING,
        "source": STRING,
    },
)

WEATHER_MEASURES = (
    "temp_max_c",
    "temp_min_c",
    "temp_mean_c",
    "precipitation_mm",
    "wind_max_kmh",
)

RAW_WEATHER = _build_raw_table_spec(
    "raw_weather_data",
    {
        **MONITORED_REGIONS.columns,
        "observation_date": DATE,
        **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
    },
)

RAW_ENERGY = _build_raw_table_spec(
    "raw_energy_data",
    {
        "series_id": STRING,
        "series_name": STRING,
        "frequency": STRING,
        "period": STRING,
        "value": DOUBLE,
    },
)

# A single weekly snapshot that is fully overwritten, so it is not partitioned by run date.
RAW_COUNTRIES = TableSpec(
    "raw_country_reference",
    {
        "country_code": STRING,
        "country_name": STRING,
        "population": LONG,
        "region": STRING,
        "subregion": STRING,
        "borders": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "gdp_usd": DOUBLE,
        "trade_pct_of_gdp": DOUBLE,
        "imports_pct_of_gdp": DOUBLE,
        "ingested_at": TIMESTAMP,
        "pipeline_date": DATE,
    },
)

DAILY_RAW_TABLES = (RAW_CONFLICTS, RAW_PRICES, RAW_DISASTERS, RAW_WEATHER, RAW_ENERGY)
RAW_TABLES = (*DAILY_RAW_TABLES, RAW_COUNTRIES)
