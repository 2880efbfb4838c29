"""Table specs for the stored event feed, and readers that prune its arrival date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

from tremorline.functions.dates import DateRange, date_from_number, utc_date
from tremorline.schemas import DATE, LONG, WORLD_EVENTS, TableSpec
from tremorline.storage.warehouse import Warehouse

# The event feed as written by file ingestion. Reports read only the columns declared in WORLD_EVENTS.
EVENTS_BY_ARRIVAL = TableSpec(
    WORLD_EVENTS.name,
    {**WORLD_EVENTS.columns, "arrival_date": DATE},
    partition_by=("arrival_date",),
    sort_by=("sqldate", "eventrootcode"),
)

# Index of event dates per arrival date. Written before the feed, so it may have extra entries but never misses any.
EVENT_DAYS = TableSpec("event_days", {"arrival_date": DATE, "sqldate": LONG})


def events_around(inputs: Warehouse, dates: DateRange | None) -> DataFrame:
    """Read the feed, pruning partitions known to have no events in ``dates``. Late-arriving events are included."""
    if dates is None or not inputs.table(EVENT_DAYS).location.exists():
        return inputs.read(WORLD_EVENTS)
    partition_matches = (
        inputs.read(EVENT_DAYS)
        .groupBy("arrival_date")
        .agg(bool_or(dates.contains(date_from_number("sqldate"))))
    )
    skipped_partitions = {
        str(day) for day, has_match in partition_matches.collect() if not has_match
    }
    feed = inputs.table(EVENTS_BY_ARRIVAL)
    return feed.read(
        [day for day in feed.partitions() if day not in skipped_partitions]
    ).drop("arrival_date")


def read_events_by_arrival(
    inputs: Warehouse, arrival_dates: DateRange | None
) -> DataFrame:
    """Read the feed rows that arrived within ``arrival_dates`` (UTC), or all rows if it is None."""
    feed = inputs.table(EVENTS_BY_ARRIVAL)
    if arrival_dates is None:
        return inputs.read(WORLD_EVENTS)
    if feed.partitions():
        return feed.read(arrival_dates.days()).drop("arrival_date")
    return inputs.read(WORLD_EVENTS).filter(
        arrival_dates.contains(utc_date("dateadded"))
    )
