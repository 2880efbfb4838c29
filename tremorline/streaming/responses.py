"""Streaming jobs on landed API responses. They use the same decoders as the daily loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    inline,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tremorline.concurrency import map_concurrently
from tremorline.operators.pick import last_per_key
from tremorline.operators.timeline import date_ordered_window
from tremorline.plans import loads
from tremorline.plans.ingest import RESPONSE_QUARANTINE
from tremorline.reports.disasters import get_daily_alert_scores
from tremorline.schemas import (
    API_RESPONSES,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONITORED_REGIONS,
    RAW_ENERGY,
    STRING,
    TIMESTAMP,
    TRACKED_SERIES,
    TableSpec,
)
from tremorline.sources import services
from tremorline.sources.disasters import decode_alerts
from tremorline.sources.energy import (
    FALLBACK_VERSION,
    decode_energy,
    get_successful_v2_requests,
)
from tremorline.sources.prices import PRICE_SOURCES
from tremorline.sources.responses import accepted, rejected_responses, is_successful
from tremorline.storage.keyed import HashBucketedTable
from tremorline.storage.warehouse import distinct_values
from tremorline.storage.workspace import cached, materialize, release
from tremorline.streaming.runner import MicroBatch, StreamJob, with_batch_partition

ROUTED_SOURCES = (
    *PRICE_SOURCES,
    services.ALERTS_SOURCE,
    services.EARTHQUAKES_SOURCE,
    services.WEATHER_SOURCE,
)
ROUTES = {
    with_batch_partition(load.target): load
    for load in (loads.PRICES, loads.DISASTERS, loads.WEATHER)
}
QUARANTINE = with_batch_partition(RESPONSE_QUARANTINE)

LATEST_PRICES = TableSpec(
    "latest_prices",
    {
        "series_id": STRING,
        "series_name": STRING,
        "source": STRING,
        "price_date": DATE,
        "price_value": DOUBLE,
        "ingested_at": TIMESTAMP,
        "response_id": LONG,
        "bucket": INT,
    },
    partition_by=("bucket",),
    sort_by=("series_id",),
)

# One row per alert, with all distinct scores recorded for each day.
ALERT_HISTORIES = TableSpec(
    "alert_histories",
    {
        "event_id": STRING,
        "scores": ArrayType(StructType().add("ds", DATE).add("score", INT)),
        "bucket": INT,
    },
    partition_by=("bucket",),
    sort_by=("event_id",),
)

ALERT_NOTICES = TableSpec(
    "alert_notices",
    {
        "event_id": STRING,
        "ds": DATE,
        "notice": STRING,
        "score": INT,
        "previous_score": INT,
    },
    ("ds",),
)

LIVE_ENERGY_DATA = TableSpec(
    "live_energy_data",
    {**RAW_ENERGY.columns, "response_id": LONG, "api_version": STRING},
    ("pipeline_date",),
)

# Requests that succeeded on the preferred API version (v2). Even an empty response supersedes fallback rows.
ANSWERED_ENERGY_REQUESTS = with_batch_partition(
    TableSpec("energy_answers", {"request_key": STRING, "ds": DATE}, ("ds",))
)


def route_responses(batch: MicroBatch) -> None:
    """Write the batch's price, disaster and weather records to their tables and quarantine rejected responses."""

    def write_table(spec: TableSpec) -> None:
        if spec is QUARANTINE:
            df = rejected_responses(
                batch.rows, *map(batch.inputs.read, (TRACKED_SERIES, MONITORED_REGIONS))
            )
        else:
            df = accepted(ROUTES[spec].decode(batch.rows, batch.inputs))
        batch.add_to(spec, df)

    with cached(batch.rows):
        # Write the quarantine first: it scans the whole batch and populates the cache. Jobs started before the
        # cache is populated would each re-read the files on whichever executors they are scheduled on.
        write_table(QUARANTINE)
        map_concurrently(batch.warehouse.spark, write_table, list(ROUTES))


def _get_latest_prices(prices_df: DataFrame) -> DataFrame:
    order_cols = [
        "price_date",
        "ingested_at",
        "response_id",
        "price_value",
        "series_name",
        "source",
    ]
    return last_per_key(prices_df, ["series_id"], order_cols)


def upsert_latest_prices(batch: MicroBatch) -> None:
    """Upsert the batch's latest price for each series if it is newer than the stored one."""
    table = HashBucketedTable(batch.warehouse.open(LATEST_PRICES))
    with cached(
        _get_latest_prices(accepted(loads.PRICES.decode(batch.rows, batch.inputs)))
    ) as incoming_df:
        existing_df = table.fetch(incoming_df).select(incoming_df.columns)
        table.put(
            _get_latest_prices(existing_df.union(incoming_df)).subtract(existing_df)
        )


def _with_notices(scores: DataFrame) -> DataFrame:
    """Aggregate scores per alert and day, setting ``notice`` on the alert's first day or when its score increases.

    ``in_doubt`` flags the rows to recompute: each day with an ``is_new`` score and that alert's next recorded day.
    """
    prev_score = col("previous_score")
    window = date_ordered_window(["event_id"], "ds")
    return (
        scores.groupBy("event_id", "ds")
        .agg(F.max("score").alias("score"), bool_or("is_new").alias("is_new"))
        .withColumn("previous_score", lag("score").over(window))
        .withColumn("in_doubt", bool_or("is_new").over(window.rowsBetween(-1, 0)))
        .withColumn(
            "notice",
            when(prev_score.isNull(), "new").when(
                col("score") > prev_score, "escalated"
            ),
        )
    )


def update_alert_notices(batch: MicroBatch) -> None:
    """Update the notices for the batch's alerts from their score histories.

    New notices are appended. A date partition is rewritten only if a late-arriving response retracts or corrects
    one of its notices.
    """
    histories = HashBucketedTable(batch.warehouse.open(ALERT_HISTORIES))
    notices = batch.warehouse.open(ALERT_NOTICES)
    scores_df = get_daily_alert_scores(
        accepted(decode_alerts(batch.rows))
    ).withColumnRenamed("pipeline_date", "ds")
    with cached(scores_df.withColumn("is_new", lit(True))) as incoming_df:
        existing_scores_df = histories.fetch(incoming_df).select(
            "event_id", inline("scores")
        )
        merged_df = materialize(
            incoming_df.unionByName(existing_scores_df, allowMissingColumns=True)
        )
    join_keys = ["event_id", "ds"]
    with cached(
        _with_notices(merged_df).filter("in_doubt").select(*ALERT_NOTICES.columns)
    ) as recomputed_df:
        partition_dates = distinct_values(recomputed_df, "ds")
        existing_notices_df = notices.read(partition_dates).join(
            recomputed_df, join_keys, "left_semi"
        )
        notices.remove_matching(
            existing_notices_df.subtract(recomputed_df).select(join_keys),
            partition_dates,
        )
        notices.append_missing(
            recomputed_df.filter(isnotnull("notice")), join_keys, partition_dates
        )
    histories.put(
        merged_df.groupBy("event_id").agg(
            sort_array(collect_set(struct("ds", "score"))).alias("scores")
        )
    )
    release(merged_df)


def update_energy_figures(batch: MicroBatch) -> None:
    """Append the batch's energy records. A date partition is rewritten only to delete superseded fallback rows."""
    table = batch.warehouse.open(LIVE_ENERGY_DATA)
    with cached(batch.rows.filter(is_successful())) as successful_df:
        partition_dates = distinct_values(successful_df, "ds")
        if not partition_dates:
            return
        batch.add_to(
            ANSWERED_ENERGY_REQUESTS, get_successful_v2_requests(successful_df)
        )
        superseded_df = (
            batch.warehouse.table(ANSWERED_ENERGY_REQUESTS)
            .read(partition_dates)
            .withColumnsRenamed({"request_key": "series_id", "ds": "pipeline_date"})
            .withColumn("api_version", lit(FALLBACK_VERSION))
        )
        join_keys = ["series_id", "pipeline_date", "api_version"]
        table.remove_matching(
            superseded_df.filter(col("batch_id") == batch.number).select(join_keys),
            partition_dates,
        )
        decoded_df = decode_energy(
            successful_df, batch.inputs.read(TRACKED_SERIES), supersede=False
        )
        valid_df = accepted(decoded_df, LIVE_ENERGY_DATA.columns).join(
            superseded_df, join_keys, "left_anti"
        )
        table.append_missing(valid_df, ["response_id"], partition_dates)


def _build_response_job(
    name: str,
    sources: Sequence[str],
    tables: Sequence[TableSpec],
    apply: Callable[[MicroBatch], None],
) -> StreamJob:
    return StreamJob(
        name,
        API_RESPONSES,
        tuple(tables),
        lambda df: df.filter(col("source").isin(*sources)),
        apply,
    )


RESPONSE_LOADS_JOB = _build_response_job(
    "response-loads", ROUTED_SOURCES, [*ROUTES, QUARANTINE], route_responses
)
LATEST_PRICES_JOB = _build_response_job(
    "latest-prices", PRICE_SOURCES, [LATEST_PRICES], upsert_latest_prices
)
ALERT_ESCALATIONS_JOB = _build_response_job(
    "alert-escalations",
    [services.ALERTS_SOURCE],
    [ALERT_HISTORIES, ALERT_NOTICES],
    update_alert_notices,
)
ENERGY_FALLBACK_JOB = _build_response_job(
    "energy-fallback",
    [services.ENERGY_SOURCE],
    [ANSWERED_ENERGY_REQUESTS, LIVE_ENERGY_DATA],
    update_energy_figures,
)
