"""Raw layer maintenance jobs: upsert late-arriving events, deduplicate prices and compact weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tremorline import schemas
from tremorline.functions.dates import DateRange
from tremorline.operators.pick import last_per_key, row_fingerprint
from tremorline.plans import loads
from tremorline.schemas import RAW_CONFLICTS, RAW_PRICES, RAW_WEATHER, TableSpec
from tremorline.sources import services
from tremorline.sources.events import extract_conflicts
from tremorline.sources.feed_store import read_events_by_arrival
from tremorline.sources.prices import PRICE_SOURCES
from tremorline.sources.responses import accepted, is_successful
from tremorline.storage.warehouse import Warehouse, distinct_values
from tremorline.storage.workspace import cached, materialize, release

WEATHER_QUARANTINE = TableSpec("weather_quarantine", RAW_WEATHER.columns)


def merge_conflicts(
    inputs: Warehouse, warehouse: Warehouse, arrival_dates: DateRange | None = None
) -> DataFrame:
    """Upsert conflict events by ID for ``arrival_dates``, or all if None, including late and updated events.

    Only partitions with changed rows are rewritten. Returns ``global_event_id`` and ``merge_action`` (inserted or
    updated) for each incoming event.
    """
    table = warehouse.open(RAW_CONFLICTS)
    key = "global_event_id"
    table.create()
    events = read_events_by_arrival(inputs, arrival_dates)
    incoming = materialize(
        extract_conflicts(events, inputs.read(schemas.TRACKED_COUNTRIES)).distinct()
    )
    # An event may be in any partition. IDs increase over time, so an ID range filter lets the scan skip most data.
    in_id_range = col(key).between(*incoming.agg(F.min(key), F.max(key)).first())
    partitions = distinct_values(
        table.read().filter(in_id_range).join(incoming, key, "left_semi"),
        "pipeline_date",
    )

    row_hash = row_fingerprint(
        [column for column in RAW_CONFLICTS.columns if column != "ingested_at"]
    )
    combined = (
        table.read(partitions)
        .withColumn("stored", lit(True))
        .unionByName(incoming, allowMissingColumns=True)
    )
    comparison = combined.groupBy(key).agg(
        count("stored").alias("stored_rows"),
        bool_or(isnull("stored")).alias("incoming"),
        (F.min(row_hash) != F.max(row_hash)).alias("differs"),
        collect_set("pipeline_date").alias("days"),
    )
    comparison = materialize(comparison.filter("incoming"))
    changed = comparison.filter("differs OR stored_rows != 1")
    affected_dates = distinct_values(
        changed.select(explode("days").alias("day")), "day"
    )
    if affected_dates:
        unchanged = table.read(affected_dates).join(changed, key, "left_anti")
        table.rewrite(
            unchanged.unionByName(incoming.join(changed, key, "left_semi")),
            affected_dates,
        )
    release(incoming)
    return comparison.select(
        key,
        when(col("stored_rows") > 0, "updated")
        .otherwise("inserted")
        .alias("merge_action"),
    )


def replace_prices(
    inputs: Warehouse, warehouse: Warehouse, dates: DateRange | None = None
) -> None:
    """Overwrite prices per source and run date, using only the latest successful response to each request.

    That response is used even if it is empty. Sources with no successful response on a run date keep their rows.
    """
    table = warehouse.open(RAW_PRICES)
    table.create()
    responses = loads.read_landed_responses(inputs, dates).filter(
        col("source").isin(*PRICE_SOURCES) & is_successful()
    )
    latest = last_per_key(
        responses,
        services.REQUEST_KEY_COLUMNS,
        ["fetched_at", "response_id", "api_version", "status", "payload"],
    )
    with cached(
        responses.select("source", col("ds").alias("pipeline_date")).distinct()
    ) as overwrite_keys:
        run_dates = distinct_values(overwrite_keys, "pipeline_date")
        unchanged = table.read(run_dates).join(
            overwrite_keys, overwrite_keys.columns, "left_anti"
        )
        new_prices = accepted(loads.PRICES.decode(latest, inputs), RAW_PRICES.columns)
        table.rewrite(unchanged.unionByName(new_prices), run_dates)


def compact_weather(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the weather table, keeping the most recently ingested reading per region and day.

    Rows with a null observation date are quarantined first. Only partitions with removed rows are rewritten.
    Returns ``versions``, the row count per region and day before deduplication.
    """
    table = warehouse.open(RAW_WEATHER)
    readings = table.read()
    has_date = isnotnull("observation_date")
    quarantine = warehouse.open(WEATHER_QUARANTINE)
    quarantine.append_missing(
        readings.filter(~has_date), ["region_id", "ingested_at", "pipeline_date"]
    )

    keys = ["region_id", "observation_date"]
    order_by = ["ingested_at", *schemas.WEATHER_MEASURES]
    order_by += [
        column for column in RAW_WEATHER.columns if column not in keys + order_by
    ]
    latest = materialize(
        last_per_key(readings.filter(has_date), keys, order_by, versions=count("*"))
    )
    affected_partitions = (
        readings.groupBy("pipeline_date")
        .count()
        .subtract(latest.groupBy("pipeline_date").count())
    )
    run_dates = distinct_values(affected_partitions, "pipeline_date")
    if run_dates:
        table.rewrite(
            latest.filter(col("pipeline_date").isin(run_dates)).drop("versions"),
            run_dates,
        )
    return latest.select(*keys, "versions")
