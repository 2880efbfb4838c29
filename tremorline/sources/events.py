"""Extract hotspot conflict events from the news-event feed."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull

from tremorline.functions import as_column
from tremorline.functions.dates import Dates, to_date_key, date_from_number, utc_date
from tremorline.functions.grades import conflict_type, is_conflict
from tremorline.schemas import RAW_CONFLICTS

# Maps feed column names to raw table column names.
RAW_COLUMN_MAPPING = {
    "globaleventid": "global_event_id",
    "actor1countrycode": "actor1_country",
    "actor1name": "actor1_name",
    "actor2countrycode": "actor2_country",
    "actor2name": "actor2_name",
    "eventcode": "event_code",
    "eventrootcode": "event_root_code",
    "goldsteinscale": "goldstein_scale",
    "nummentions": "num_mentions",
    "numsources": "num_sources",
    "numarticles": "num_articles",
    "avgtone": "avg_tone",
    "actiongeo_lat": "action_lat",
    "actiongeo_long": "action_lon",
    "actiongeo_countrycode": "action_country",
    "actiongeo_fullname": "action_location_name",
    "sourceurl": "source_url",
}

COUNTRY_COLUMNS = ("actor1countrycode", "actor2countrycode", "actiongeo_countrycode")

# The 20 event root codes defined by the feed.
ROOT_CODES = [f"{code:02d}" for code in range(1, 21)]


def get_hotspot_codes(countries: DataFrame) -> DataFrame:
    """Return the ``country_code`` of each tracked country whose conflict events are ingested."""
    return countries.filter("is_hotspot").select("country_code")


def extract_conflicts(
    events: DataFrame, countries: DataFrame, dates: Dates | None = None
) -> DataFrame:
    """Extract raw conflict rows for ``dates`` (all dates by default), using the event date as the run date.

    An event is included if it has a conflict root code and either actor or its location belongs to a hotspot
    country. Codes are matched without normalization, and duplicates are preserved.
    """
    if dates:
        bounds = [
            (to_date_key(span.first), to_date_key(span.last)) for span in dates.spans
        ]
        events = events.filter(
            reduce(
                operator.or_,
                (col("sqldate").between(start, end) for start, end in bounds),
            )
        )
    return _build_conflict_rows(
        events, countries, current_timestamp(), col("event_date")
    )


def extract_conflicts_by_arrival(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Extract the same events as ``extract_conflicts``, deriving ingestion time and run date from arrival time."""
    return _build_conflict_rows(
        events, countries, col("dateadded"), utc_date("dateadded")
    )


def _build_conflict_rows(
    events: DataFrame, countries: DataFrame, ingested_at: Column, run_date: Column
) -> DataFrame:
    return (
        events.filter(
            is_conflict("eventrootcode")
            & involves_any_country(get_hotspot_codes(countries))
        )
        .withColumns(
            {
                "event_date": date_from_number("sqldate"),
                "event_type": conflict_type("eventrootcode"),
            }
        )
        .filter(isnotnull("event_date"))
        .withColumns({"ingested_at": ingested_at, "pipeline_date": run_date})
        .withColumnsRenamed(RAW_COLUMN_MAPPING)
        .select(*RAW_CONFLICTS.columns)
    )


def involves_any_country(
    codes: DataFrame, columns: Iterable[Column | str] = COUNTRY_COLUMNS
) -> Column:
    """Check whether any column is in ``codes``. The country list is small enough to collect for predicate pushdown."""
    country_codes = [code for (code,) in codes.collect()]
    return reduce(
        operator.or_, (as_column(column).isin(country_codes) for column in columns)
    )
