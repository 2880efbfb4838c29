"""Tests for loads and their orchestration: reruns, failures, retries and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import udf

from tests.builders import (
    WATCH_LISTS,
    alert,
    gdacs_response,
    conflict,
    country,
    open_meteo_response,
    list_data_files,
    day,
    eia_v1_response,
    feed_event,
    make_df,
    observation,
    eia_v2_response,
    price,
    write_inputs,
    region,
    response,
    values,
    write_tables,
)
from tremorline.functions.dates import DateRange
from tremorline.plans import loads, runs
from tremorline.schemas import (
    API_RESPONSES,
    DAILY_RAW_TABLES,
    MONITORED_REGIONS,
    RAW_CONFLICTS,
    RAW_COUNTRIES,
    RAW_ENERGY,
    RAW_PRICES,
)

TODAY = DateRange.single(day())
NO_DELAY_RETRY = runs.RetryPolicy(delay=timedelta(0))


def test_conflict_load_creates_table_and_is_idempotent(inputs, warehouse):
    write_inputs(
        inputs, events=[feed_event(1), feed_event(1), feed_event(2, sqldate=20250702)]
    )
    for _ in range(2):
        report = loads.load_conflicts(inputs, warehouse, TODAY)
        assert (report.status, report.records, report.table_rows()) == ("success", 2, 2)


def test_conflict_load_clears_dates_without_events_and_preserves_other_partitions(
    spark, inputs, warehouse
):
    write_inputs(inputs, events=[feed_event(9, sqldate=20250702)])
    warehouse.open(RAW_CONFLICTS).append(
        make_df(spark, RAW_CONFLICTS, [conflict(n + 2, day(n)) for n in (-1, 0, 1)])
    )
    previous_day_files = list_data_files(warehouse, RAW_CONFLICTS, day(-1))
    loads.load_conflicts(inputs, warehouse, DateRange(day(), day(2)))
    assert values(warehouse.read(RAW_CONFLICTS), "global_event_id") == [1, 9]
    assert list_data_files(warehouse, RAW_CONFLICTS, day(-1)) == previous_day_files


def test_load_reports_and_records_skipped_responses(inputs, warehouse):
    fx_response = response("FRANKFURTER", "EUR", {"rates": {"EUR": 0.9}})
    invalid_responses = [
        observation("n/a", response_id=1),
        observation(5, response_id=2, status=500),
    ]
    write_inputs(
        inputs,
        responses=[
            observation(70),
            observation(71, day(1)),
            fx_response,
            *invalid_responses,
        ],
    )
    report = loads.PRICES.append(inputs, warehouse, TODAY)
    assert (report.status, report.records, report.found) == (
        "success",
        2,
        {"FRED": 1, "FRANKFURTER": 1},
    )
    assert report.skipped == {("FRED", "bad_value"): 1, ("FRED", "http_error"): 1}

    assert loads.PRICES.append(inputs, warehouse, TODAY).table_rows() == 4
    assert loads.PRICES.replace(inputs, warehouse, TODAY).table_rows() == 2
    skipped = values(
        warehouse.read(loads.get_skipped_table_spec(RAW_PRICES)),
        "response_id",
        "request_key",
        "problem",
    )
    assert skipped == [(1, "OIL", "bad_value"), (2, "OIL", "http_error")]


def test_load_without_data_does_not_create_table(inputs, warehouse):
    write_inputs(inputs, responses=[open_meteo_response(20, status=None)])
    report = loads.WEATHER.append(inputs, warehouse)
    assert (report.status, report.records) == ("no_data", 0)
    assert not report.table.location.exists()


def test_response_is_removed_from_skipped_table_once_region_is_monitored(
    inputs, warehouse
):
    write_inputs(inputs, responses=[open_meteo_response(20, request_key="coast")])
    assert loads.WEATHER.append(inputs, warehouse, TODAY).skipped == {
        ("OPEN_METEO", "unknown_key"): 1
    }
    write_tables(inputs.root.path, {MONITORED_REGIONS: [region("coast")]})
    assert loads.WEATHER.append(inputs, warehouse, TODAY).records == 1
    assert warehouse.read(loads.get_skipped_table_spec(loads.WEATHER.target)).isEmpty()


def test_weekly_run_keeps_previous_snapshot_when_country_list_request_fails(
    spark, inputs, warehouse
):
    gdp_payload = [{}, [{"countryiso3code": "HOT", "date": "2023", "value": 5}]]
    responses = [
        response("REST_COUNTRIES", "all", []),
        response("REST_COUNTRIES", "all", [{"cca3": "HOT"}], status=502),
        response("WORLD_BANK", "NY.GDP.MKTP.CD", gdp_payload),
        response(
            "REST_COUNTRIES", "all", [{"cca3": "HOT"}, {"cca3": "XXX"}], ds=day(7)
        ),
        response("WORLD_BANK", "NY.GDP.MKTP.CD", gdp_payload, ds=day(7)),
        response("WORLD_BANK", "NE.TRD.GNFS.ZS", gdp_payload, ds=day(7), status=500),
    ]
    write_inputs(inputs, responses=responses)
    warehouse.open(RAW_COUNTRIES).append(
        make_df(spark, RAW_COUNTRIES, [country("OLD", trade_pct_of_gdp=1.0)])
    )
    columns = ["country_code", "gdp_usd", "trade_pct_of_gdp"]

    assert runs.run_weekly(inputs, warehouse, day(), NO_DELAY_RETRY).status == "refused"
    assert values(warehouse.read(RAW_COUNTRIES), *columns) == [("OLD", None, 1.0)]

    report = runs.run_weekly(inputs, warehouse, day(7), NO_DELAY_RETRY)
    assert (report.status, report.records, report.found) == (
        "success",
        2,
        {"REST_COUNTRIES": 2, "WORLD_BANK": 1},
    )
    assert values(warehouse.read(RAW_COUNTRIES), *columns) == [
        ("CLM", None, None),
        ("HOT", 5.0, None),
    ]


@pytest.mark.parametrize(
    ("failures", "status", "complete"), [(2, "success", True), (3, "failed", False)]
)
def test_daily_task_retries_twice_without_blocking_other_tasks(
    inputs, warehouse, failures, status, complete
):
    write_inputs(inputs, events=[feed_event(1)], responses=[open_meteo_response(20)])
    conflicts_task, _, _, weather_task, _ = runs.DAILY_TASKS
    runs.RunLog(warehouse).record(["prices", "disasters", "energy"], TODAY)
    attempts = []

    def flaky_load(*args):
        attempts.append(args)
        if len(attempts) <= failures:
            raise ConnectionError("storage is unreachable")
        return conflicts_task.load(*args)

    reports = runs.run_daily(
        inputs,
        warehouse,
        day(),
        NO_DELAY_RETRY,
        [replace(conflicts_task, load=flaky_load), weather_task],
    )
    assert len(attempts) == 3
    assert {name: report.status for name, report in reports.items()} == {
        "conflicts": status,
        "weather": "success",
    }
    assert reports["weather"].table_rows() == 1
    assert (
        (runs.RUN_COMPLETE, day()) in runs.RunLog(warehouse).finished(TODAY)
    ) == complete


def test_catch_up_resumes_after_interruption_between_write_and_run_log_update(
    inputs, warehouse
):
    responses = [
        observation(1),
        observation(1),
        gdacs_response(alert("1", "Red")),
        open_meteo_response(9),
        eia_v2_response(2),
    ]
    write_inputs(inputs, [feed_event(1), feed_event(2, sqldate=20250702)], responses)
    dates = DateRange(day(), day(1))

    def interrupt_after_prices(report):
        if report.table.spec is RAW_PRICES:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        runs.catch_up(
            inputs, warehouse, dates, NO_DELAY_RETRY, on_written=interrupt_after_prices
        )
    markers = ("conflicts_started", "conflicts", "prices_started")
    assert runs.RunLog(warehouse).finished(dates) == {
        (marker, run_date) for marker in markers for run_date in dates.days()
    }
    assert warehouse.read(RAW_PRICES).count() == 2

    resumed_reports = runs.catch_up(inputs, warehouse, dates, NO_DELAY_RETRY)
    assert [report.table.spec for report in resumed_reports] == list(
        DAILY_RAW_TABLES[1:]
    )
    assert [warehouse.read(spec).count() for spec in DAILY_RAW_TABLES] == [
        2,
        2,
        1,
        1,
        1,
    ]
    assert runs.catch_up(inputs, warehouse, dates, NO_DELAY_RETRY) == []


def test_catch_up_loads_only_missing_dates_and_respects_days_per_job(inputs, warehouse):
    write_inputs(inputs, events=[feed_event(n, sqldate=20250701 + n) for n in range(5)])
    dates = DateRange(day(), day(4))
    run_log = runs.RunLog(warehouse)
    run_log.record(["prices", "disasters", "weather", "energy"], dates)
    run_log.record(["conflicts"], DateRange.single(day(1)))
    reports = runs.catch_up(inputs, warehouse, dates, NO_DELAY_RETRY, days_per_job=2)
    assert [report.records for report in reports] == [1, 2, 1]
    assert values(warehouse.read(RAW_CONFLICTS), "global_event_id") == [0, 2, 3, 4]


def test_catch_up_scans_feed_once_for_multiple_gaps(
    spark, inputs, warehouse, monkeypatch
):
    warehouse.open(RAW_CONFLICTS).append(
        make_df(spark, RAW_CONFLICTS, [conflict(7, day(1)), conflict(8, day(3))])
    )
    gap_events = [
        feed_event(1),
        feed_event(1),
        feed_event(2, sqldate=20250631),
        feed_event(3, sqldate=20250705),
    ]
    write_inputs(
        inputs,
        events=[
            *gap_events,
            feed_event(4, sqldate=20250702),
            feed_event(5, sqldate=None),
        ],
    )

    rows_scanned = spark.sparkContext.accumulator(0)
    events_around = loads.events_around
    count_row_udf = udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        loads,
        "events_around",
        lambda *args: events_around(*args).filter(count_row_udf()),
    )
    monkeypatch.setattr(runs, "DAILY_TASKS", runs.DAILY_TASKS[:1])
    reports = runs.catch_up(
        inputs, warehouse, DateRange(day(-1), day(4)), NO_DELAY_RETRY
    )
    assert [(report.status, report.records) for report in reports] == [
        ("success", 2),
        ("success", 0),
        ("success", 1),
    ]
    assert values(warehouse.read(RAW_CONFLICTS), "global_event_id") == [1, 1, 3, 7, 8]
    assert rows_scanned.value == 6


def test_gaps_in_same_job_are_reported_separately(inputs, warehouse):
    duplicate_response = observation(1)
    invalid_responses = [
        observation(3, day(2), payload=None),
        observation(4, request_key=None),
    ]
    energy_responses = [
        eia_v2_response(5),
        eia_v1_response(6),
        eia_v1_response(7, ds=day(2)),
    ]
    write_inputs(
        inputs,
        responses=[
            duplicate_response,
            duplicate_response,
            observation(2, day(1)),
            observation(8, ds=None),
            *invalid_responses,
            *energy_responses,
        ],
    )
    dates = DateRange(day(), day(2))
    run_log = runs.RunLog(warehouse)
    run_log.record(["conflicts", "disasters", "weather"], dates)
    run_log.record(["prices", "energy"], DateRange.single(day(1)))

    reports = runs.catch_up(inputs, warehouse, dates, NO_DELAY_RETRY)
    assert [
        (report.status, report.records, report.found, report.skipped)
        for report in reports
    ] == [
        ("success", 2, {"FRED": 2}, {("FRED", "unknown_key"): 1}),
        ("no_data", 0, {}, {("FRED", "empty_body"): 1}),
        ("success", 1, {"EIA": 1}, {("EIA", "superseded"): 1}),
        ("success", 1, {"EIA": 1}, {}),
    ]
    assert values(warehouse.read(RAW_PRICES), "price_value") == [1.0, 1.0]
    assert values(warehouse.read(RAW_ENERGY), "value") == [5.0, 7.0]
    assert runs.catch_up(inputs, warehouse, dates, NO_DELAY_RETRY) == []


def test_failed_gap_does_not_block_other_gaps(spark, inputs, warehouse):
    write_tables(inputs.root.path, WATCH_LISTS)
    inputs.open(API_RESPONSES).append(
        make_df(spark, API_RESPONSES, [observation(1), observation(3, day(2))])
    )
    for file in list_data_files(inputs, API_RESPONSES, day()):
        file.write_text("damaged on purpose, so that the first gap fails")
    dates = DateRange(day(), day(2))
    run_log = runs.RunLog(warehouse)
    run_log.record(["conflicts", "disasters", "weather", "energy"], dates)
    run_log.record(["prices"], DateRange.single(day(1)))

    reports = runs.catch_up(inputs, warehouse, dates, runs.RetryPolicy(retries=0))
    assert [report.status for report in reports] == ["failed", "success"]
    assert values(warehouse.read(RAW_PRICES), "price_value") == [3.0]
    assert {
        run_date
        for task, run_date in run_log.finished(dates)
        if task in ("prices", runs.RUN_COMPLETE)
    } == {day(1), day(2)}


def write_adjacent_partitions(spark, warehouse) -> dict:
    """Write the partitions before and after ``day()`` without run log entries, and return their files by table."""
    tables = {
        RAW_CONFLICTS: [conflict(n + 2, day(n)) for n in (-1, 1)],
        RAW_PRICES: [
            price("OIL", day(n), 2.0 + n, pipeline_date=day(n)) for n in (-1, 1)
        ],
    }
    for spec, rows in tables.items():
        warehouse.open(spec).append(make_df(spark, spec, rows))
    return {spec: list_data_files(warehouse, spec) for spec in tables}


def test_catch_up_backfills_gap_and_preserves_unlogged_partitions(
    spark, inputs, warehouse
):
    existing_files = write_adjacent_partitions(spark, warehouse)
    write_inputs(
        inputs,
        [feed_event(2), feed_event(9, sqldate=20250702)],
        [observation(2), observation(9, day(1))],
    )
    runs.catch_up(inputs, warehouse, DateRange(day(-1), day(1)), NO_DELAY_RETRY)
    assert (
        loads.PRICES.replace(inputs, warehouse, DateRange.single(day(-1))).status
        == "no_data"
    )
    assert values(warehouse.read(RAW_CONFLICTS), "global_event_id") == [1, 2, 3]
    assert values(warehouse.read(RAW_PRICES), "price_value") == [1.0, 2.0, 3.0]
    assert all(
        files < list_data_files(warehouse, spec)
        for spec, files in existing_files.items()
    )
