"""Feed monitoring: request failures, missing observations, late-arriving events and schema drift."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    greatest,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from tremorline.functions.dates import SECONDS_PER_DAY, DateRange, date_from_number
from tremorline.functions.documents import is_json
from tremorline.functions.grades import is_conflict, is_extreme
from tremorline.functions.numbers import total
from tremorline.functions.text import clean_code, null_if_empty, fill_null
from tremorline.operators.pick import first_per_key
from tremorline.sources.countries import UNKNOWN_NAME
from tremorline.sources.energy import FALLBACK_VERSION, PREFERRED_VERSION, decode_energy
from tremorline.sources.events import (
    COUNTRY_COLUMNS,
    extract_conflicts_by_arrival,
    get_hotspot_codes,
    involves_any_country,
)
from tremorline.sources.prices import decode_observations
from tremorline.sources.responses import is_successful
from tremorline.sources.services import REQUEST_KEY_COLUMNS, build_daily_requests
from tremorline.sources.weather import decode_weather
from tremorline.storage.workspace import materialize

# Offset from the start of a run date to its scheduled run at 07:00 UTC the next day.
DAILY_RUN_DELAY = timedelta(days=1, hours=7)


def compute_reliability(responses: DataFrame) -> DataFrame:
    """Count first-attempt successes, successful retries, failures and API fallbacks per service and run date."""
    ok = col("ok")
    requests = first_per_key(
        responses.withColumn("ok", is_successful()),
        REQUEST_KEY_COLUMNS,
        ["fetched_at", "response_id", "ok"],
        responses=count("*"),
        any_ok=bool_or(ok),
        preferred_ok=bool_or(ok & col("api_version").eqNullSafe(PREFERRED_VERSION)),
        fallback_ok=bool_or(ok & col("api_version").eqNullSafe(FALLBACK_VERSION)),
    )
    return requests.groupBy("source", "ds").agg(
        F.sum("responses").alias("responses"),
        count("*").alias("requests"),
        count_if(ok).alias("first_try_ok"),
        count_if(~ok & col("any_ok")).alias("recovered"),
        count_if(~col("any_ok")).alias("failed"),
        count_if(col("fallback_ok") & ~col("preferred_ok")).alias("fell_back"),
    )


def find_missing_observations(
    responses: DataFrame, series: DataFrame, regions: DataFrame, dates: DateRange
) -> DataFrame:
    """Find expected requests with no loadable rows because they were never sent, always failed or returned no data."""
    responses = responses.filter(dates.contains("ds"))
    decoded_feeds = [
        decode_observations(responses, series),
        decode_energy(responses, series),
        decode_weather(responses, regions),
    ]
    columns = [*REQUEST_KEY_COLUMNS, "status", "position", "problem"]
    records = reduce(
        DataFrame.unionByName, (df.select(columns) for df in decoded_feeds)
    )
    request_outcomes = records.groupBy(*REQUEST_KEY_COLUMNS).agg(
        count_if(zeroifnull("position") == 0).alias("responses"),
        bool_or(is_successful()).alias("answered"),
        bool_or(isnull("problem")).alias("has_data"),
    )
    reason = (
        when(isnull("responses"), "not_requested")
        .when(col("answered"), "no_data")
        .otherwise("failed")
    )
    return (
        build_daily_requests(series, regions, dates)
        .join(request_outcomes, list(REQUEST_KEY_COLUMNS), "left")
        .filter(~col("has_data").eqNullSafe(True))
        .select(
            *REQUEST_KEY_COLUMNS,
            reason.alias("reason"),
            zeroifnull("responses").alias("responses"),
        )
    )


def compute_arrival_delays(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Count hotspot conflict events by type and arrival delay, measured in daily runs missed.

    ``share_arrived`` is the cumulative fraction of a type's events that a reload with that lookback would capture.
    """
    scheduled_run_time = (
        unix_date("event_date").cast("long") * SECONDS_PER_DAY
        + DAILY_RUN_DELAY.total_seconds()
    )
    days_after_run = (
        col("ingested_at").cast("double") - scheduled_run_time
    ) / SECONDS_PER_DAY
    runs_late = greatest(ceil(days_after_run), lit(0)).cast("int")
    type_window = Window.partitionBy("event_type")
    cumulative_window = type_window.orderBy("runs_late")
    return (
        extract_conflicts_by_arrival(events, countries)
        .select(
            "global_event_id",
            "event_type",
            "num_mentions",
            runs_late.alias("runs_late"),
        )
        .distinct()
        .groupBy("event_type", "runs_late")
        .agg(count("*").alias("events"), total("num_mentions").alias("mentions"))
        .withColumn(
            "share_arrived",
            F.sum("events").over(cumulative_window) / F.sum("events").over(type_window),
        )
    )


def compute_hotspot_coverage(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Count conflict events by location country: selected for loading, missed due to code formatting, or unmonitored."""
    outcome = (
        when(involves_any_country(get_hotspot_codes(countries)), "selected")
        .when(
            involves_any_country(
                get_hotspot_codes(countries), map(clean_code, COUNTRY_COLUMNS)
            ),
            "lost_to_format",
        )
        .otherwise("unwatched")
    )
    location_country = fill_null(
        null_if_empty(clean_code("actiongeo_countrycode")), UNKNOWN_NAME
    ).alias("country_code")
    metrics = {
        "events": count("*"),
        **{
            name: count_if(col("outcome") == name)
            for name in ("selected", "lost_to_format", "unwatched")
        },
        "missed_extreme": count_if(col("extreme") & (col("outcome") != "selected")),
    }
    status = (
        when(col("is_hotspot"), "hotspot")
        .when(~col("is_hotspot"), "tracked")
        .otherwise("unlisted")
    )
    return (
        events.filter(
            is_conflict("eventrootcode") & date_from_number("sqldate").isNotNull()
        )
        .select(
            "globaleventid",
            location_country,
            outcome.alias("outcome"),
            is_extreme("goldsteinscale").alias("extreme"),
        )
        .distinct()
        .groupBy("country_code")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(countries, "country_code", "full")
        .select("country_code", status.alias("list_status"), *metrics)
        .fillna(0)
    )


def compute_field_drift(responses: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen dates of each service's JSON fields, up to two levels deep."""
    json_responses = responses.filter(
        is_successful() & col("payload").rlike(r"\A\s*\{") & is_json("payload")
    )
    # Append a null path to every response to compute each service's total in the same pass.
    paths = array_append(_extract_field_paths(col("payload")), lit(None).cast("string"))
    counts = materialize(
        json_responses.select("source", "ds", explode(paths).alias("field_path"))
        .groupBy("source", "field_path")
        .agg(
            count("*").alias("responses"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )
    totals = counts.filter(isnull("field_path")).select(
        "source", col("responses").alias("used")
    )
    field_counts = counts.filter(isnotnull("field_path")).join(totals, "source")
    return field_counts.withColumn("share", col("responses") / col("used")).drop("used")


def _extract_field_paths(payload: Column) -> Column:
    # Nested objects and strings both parse as strings. Blank out string values so only objects start with a brace.
    string_tail_pattern = r'(?:[^"\\]++|\\.)*+"'
    payload = regexp_replace(
        payload, rf'("{string_tail_pattern}\s*+:)|("){string_tail_pattern}', "$1$2$2"
    )

    def get_paths(field: Column) -> Column:
        nested_keys = when(
            field["value"].startswith("{"), json_object_keys(field["value"])
        )
        nested_paths = transform(
            coalesce(nested_keys, array()),
            lambda key: concat_ws(".", field["key"], key),
        )
        return array_append(nested_paths, field["key"])

    fields = map_entries(from_json(payload, "map<string, string>"))
    return array_distinct(flatten(transform(fields, get_paths)))
