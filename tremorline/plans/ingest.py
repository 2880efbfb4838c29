"""Ingestion jobs that load landed files into the warehouse and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, octet_length, when

from tremorline import schemas
from tremorline.functions.dates import DateRange
from tremorline.functions.numbers import total
from tremorline.schemas import API_RESPONSES, DATE, INT, LONG, STRING, TableSpec
from tremorline.sources.feed_store import EVENT_DAYS, EVENTS_BY_ARRIVAL
from tremorline.sources.files import ACCEPTED, read_event_files, read_landing_files
from tremorline.sources.responses import rejected_responses
from tremorline.storage.warehouse import Warehouse, distinct_values
from tremorline.storage.workspace import cached

CORRUPT_LINES = TableSpec(
    "damaged_lines",
    {"source": STRING, "ds": DATE, "file": STRING, "line": STRING},
    ("ds",),
)

EVENT_QUARANTINE = TableSpec(
    "event_quarantine",
    {**EVENTS_BY_ARRIVAL.columns, "outcome": STRING, "unparsed": STRING},
    ("arrival_date",),
)

RESPONSE_QUARANTINE = TableSpec(
    "quarantine",
    {
        "response_id": LONG,
        "source": STRING,
        "request_key": STRING,
        "ds": DATE,
        "status": INT,
        "reason": STRING,
        "payload": STRING,
    },
    ("ds",),
)


def ingest_landing_files(
    input_dir: str, warehouse: Warehouse, dates: DateRange | None = None
) -> None:
    """Load response files into the landing table, routing corrupt lines to a separate table.

    Overwrites the run date partitions found in ``input_dir`` (within ``dates``), so reruns are idempotent.
    """
    landed = _filter_by_dates(
        read_landing_files(warehouse.spark, input_dir), "ds", dates
    )
    is_valid = col("sound")
    with cached(landed.withColumn("line", when(~is_valid, col("line")))) as lines:
        run_dates = distinct_values(lines, "ds")
        warehouse.open(API_RESPONSES).replace(
            lines.filter(is_valid).select(*API_RESPONSES.columns), run_dates
        )
        warehouse.open(CORRUPT_LINES).replace(
            lines.filter(~is_valid).select(*CORRUPT_LINES.columns), run_dates
        )


def ingest_event_files(
    input_dir: str, warehouse: Warehouse, dates: DateRange | None = None
) -> None:
    """Load valid records from event exports into the feed table and quarantine the rest.

    Overwrites the arrival date partitions found in ``input_dir`` (within ``dates``), so reruns are idempotent.
    """
    stored_days = {
        day
        for spec in (EVENTS_BY_ARRIVAL, EVENT_QUARANTINE)
        for day in warehouse.table(spec).partitions()
    }
    if dates:
        stored_days &= set(map(str, dates.days()))
    with cached(
        _filter_by_dates(
            read_event_files(warehouse.spark, input_dir), "arrival_date", dates
        )
    ) as records:
        # This scan is only needed to clear existing partitions that receive no rows, so skip it if none exist.
        days = distinct_values(records, "arrival_date") if stored_days else []
        is_valid = col("outcome") == ACCEPTED
        warehouse.open(EVENT_DAYS).append(
            records.filter(is_valid).select(*EVENT_DAYS.columns).distinct()
        )
        warehouse.open(EVENTS_BY_ARRIVAL).replace(
            records.filter(is_valid).select(*EVENTS_BY_ARRIVAL.columns), days
        )
        warehouse.open(EVENT_QUARANTINE).replace(records.filter(~is_valid), days)


def quarantine_responses(
    inputs: Warehouse, warehouse: Warehouse, dates: DateRange | None = None
) -> None:
    """Copy responses that cannot be decoded to the quarantine table, overwriting the processed run dates."""
    responses = _filter_by_dates(inputs.read(API_RESPONSES), "ds", dates)
    series = inputs.read(schemas.TRACKED_SERIES)
    regions = inputs.read(schemas.MONITORED_REGIONS)
    with cached(rejected_responses(responses, series, regions)) as rejected:
        warehouse.open(RESPONSE_QUARANTINE).replace(
            rejected, distinct_values(responses, "ds")
        )


def summarize_landing(warehouse: Warehouse) -> DataFrame:
    """Return landing table statistics and corrupt line counts per source and run date."""
    lines = warehouse.read(API_RESPONSES).unionByName(
        warehouse.read(CORRUPT_LINES), allowMissingColumns=True
    )
    return lines.groupBy("source", "ds").agg(
        count("response_id").alias("responses"),
        (count("response_id") - count("payload")).alias("null_payloads"),
        total(octet_length("payload")).alias("payload_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
        count("file").alias("damaged_lines"),
    )


def summarize_event_ingest(warehouse: Warehouse) -> DataFrame:
    """Return row, distinct event and mention counts per arrival date and outcome."""
    valid_events = warehouse.read(EVENTS_BY_ARRIVAL).withColumn(
        "outcome", lit(ACCEPTED)
    )
    records = valid_events.unionByName(
        warehouse.read(EVENT_QUARANTINE), allowMissingColumns=True
    )
    return records.groupBy("arrival_date", "outcome").agg(
        count("*").alias("row_count"),
        count_distinct("globaleventid").alias("events"),
        total("nummentions").alias("mentions"),
    )


def _filter_by_dates(rows: DataFrame, day: str, dates: DateRange | None) -> DataFrame:
    return rows.filter(dates.contains(day)) if dates else rows
