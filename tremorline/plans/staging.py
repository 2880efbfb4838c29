"""The staging layer: one view per raw table that drops invalid rows, normalizes text and adds classifications.

Each view is a filter and a projection. It needs no shuffle and does not deduplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tremorline import schemas
from tremorline.functions import grades
from tremorline.functions.text import clean_code_sql, title_case_sql
from tremorline.sources.services import EXCHANGE_RATES_SOURCE
from tremorline.storage.registry import register_table, register_view
from tremorline.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StagingView:
    """A named view over one raw table, defined in SQL so that jobs and the catalog share one definition."""

    name: str
    source: schemas.TableSpec
    condition: str
    columns: Sequence[str]

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(self.condition).selectExpr(*self.columns)

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Validate the raw table, then register it and this view as temporary views."""
        warehouse.verify(self.source)
        raw_df = warehouse.read(self.source)
        raw_df.createOrReplaceTempView(self.source.name)
        self(raw_df).createOrReplaceTempView(self.name)
        return warehouse.spark.table(self.name)

    def register(self, warehouse: Warehouse) -> str:
        """Register the source table in the ``raw`` schema and this view in ``staging``; return the view name."""
        table = register_table(warehouse, self.source, "raw")
        statement = (
            f"SELECT {', '.join(self.columns)} FROM {table} WHERE {self.condition}"
        )
        return register_view(warehouse, self.name, "staging", statement)


# Conflict events that have a date and a type, with normalized codes, title-cased actor names and a severity level.
stage_conflicts = StagingView(
    "stg_conflict_events",
    schemas.RAW_CONFLICTS,
    "event_date IS NOT NULL AND event_type IS NOT NULL",
    [
        "CAST(global_event_id AS STRING) AS event_id",
        "event_date",
        "event_code",
        "event_root_code",
        "event_type",
        f"{clean_code_sql('actor1_country')} AS actor1_country",
        f"{title_case_sql('actor1_name')} AS actor1_name",
        f"{clean_code_sql('actor2_country')} AS actor2_country",
        f"{title_case_sql('actor2_name')} AS actor2_name",
        "goldstein_scale",
        "abs(goldstein_scale) AS severity_abs",
        f"{grades.severity_level.sql('goldstein_scale')} AS severity_level",
        "num_mentions",
        "num_sources",
        "num_articles",
        "avg_tone",
        "action_lat AS latitude",
        "action_lon AS longitude",
        f"{clean_code_sql('action_country')} AS country_code",
        "action_location_name AS location_name",
        "source_url",
        "ingested_at",
        "pipeline_date",
    ],
)

# Prices that have a date and a value, with a price category and type.
stage_prices = StagingView(
    "stg_commodity_prices",
    schemas.RAW_PRICES,
    "price_date IS NOT NULL AND price_value IS NOT NULL",
    [
        "price_date",
        "series_id",
        "series_name",
        "price_value",
        "source AS data_source",
        f"{grades.price_category.sql('series_name')} AS price_category",
        f"if(source = '{EXCHANGE_RATES_SOURCE}', 'CURRENCY', 'COMMODITY') AS price_type",
        "ingested_at",
        "pipeline_date",
    ],
)

# Disasters that have an ID, with normalized event type and alert level, and an alert severity score.
stage_disasters = StagingView(
    "stg_disaster_events",
    schemas.RAW_DISASTERS,
    "event_id IS NOT NULL",
    [
        "event_id",
        f"{clean_code_sql('event_type')} AS event_type",
        f"{clean_code_sql('alert_level')} AS alert_level",
        f"{grades.alert_score.sql(clean_code_sql('alert_level'))} AS alert_severity_score",
        "severity_value",
        "event_name",
        "description",
        "pub_date",
        "latitude",
        "longitude",
        "country",
        "source",
        "ingested_at",
        "pipeline_date",
    ],
)

# Weather observations that have a date, with temperature range, precipitation level and wind severity.
stage_weather = StagingView(
    "stg_weather_data",
    schemas.RAW_WEATHER,
    "observation_date IS NOT NULL",
    [
        *schemas.MONITORED_REGIONS.columns,
        "observation_date",
        "temp_max_c",
        "temp_min_c",
        "temp_mean_c",
        "temp_max_c - temp_min_c AS temp_range_c",
        "precipitation_mm",
        f"{grades.precipitation_level.sql('precipitation_mm')} AS precipitation_level",
        "wind_max_kmh",
        f"{grades.wind_severity.sql('wind_max_kmh')} AS wind_severity",
        "ingested_at",
        "pipeline_date",
    ],
)

# Energy metrics that have a value, with a metric category.
stage_energy = StagingView(
    "stg_energy_data",
    schemas.RAW_ENERGY,
    "value IS NOT NULL",
    [
        "series_id",
        "series_name",
        "frequency",
        "period",
        "value AS metric_value",
        f"{grades.metric_category.sql('series_name')} AS metric_category",
        "ingested_at",
        "pipeline_date",
    ],
)

# Countries with GDP in billions of USD and a trade vulnerability level.
stage_countries = StagingView(
    "stg_country_reference",
    schemas.RAW_COUNTRIES,
    "country_code IS NOT NULL",
    [
        "country_code",
        "country_name",
        "population",
        "region",
        "subregion",
        "borders",
        "latitude",
        "longitude",
        "gdp_usd",
        "round(gdp_usd / 1e9, 2) AS gdp_billions_usd",
        "trade_pct_of_gdp",
        "imports_pct_of_gdp",
        f"{grades.trade_vulnerability.sql('trade_pct_of_gdp')} AS trade_vulnerability",
        "ingested_at",
        "pipeline_date",
    ],
)

VIEWS = (
    stage_conflicts,
    stage_prices,
    stage_disasters,
    stage_weather,
    stage_energy,
    stage_countries,
)


def register_staging(warehouse: Warehouse) -> list[str]:
    """Register all raw tables and views in the catalog, where they persist across sessions and reflect later loads."""
    return [view.register(warehouse) for view in VIEWS]


def build_staging(warehouse: Warehouse) -> DataFrame:
    """Create or replace all temporary views and return a lazy summary of their row counts and latest run dates.

    A view reads only the files present when it was created, so rebuild the views after later loads.
    """
    metrics = [
        count("*").alias("view_rows"),
        F.max("pipeline_date").alias("latest_run"),
    ]
    summaries = []
    for view in VIEWS:
        view_stats = view.publish(warehouse).agg(*metrics)
        source_rows = warehouse.spark.table(view.source.name).agg(count("*")).scalar()
        summaries.append(
            view_stats.select(
                lit(view.name).alias("view_name"), source_rows.alias("source_rows"), "*"
            )
        )
    return reduce(DataFrame.unionByName, summaries)
