"""Test streaming jobs with late and duplicate data, and with a crash between a batch's writes and its commit."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests.builders import (
    alert,
    gdacs_response,
    open_meteo_response,
    list_data_files,
    day,
    eia_v1_response,
    feed_event,
    timestamp_at,
    observation,
    eia_v2_response,
    write_inputs,
    response,
    values,
    append_parquet_file,
)
from tremorline.plans import loads
from tremorline.schemas import API_RESPONSES, RAW_PRICES
from tremorline.storage import keyed
from tremorline.storage.warehouse import TableError
from tremorline.streaming import events, responses
from tremorline.streaming.runner import MicroBatch, StreamJob


@pytest.fixture
def deliver(inputs, warehouse, tmp_path):
    """Write one source file and run the job to completion. With ``crash``, the first attempt fails after writing."""
    write_inputs(inputs)
    source_dir = tmp_path / "arrivals"

    def run(job: StreamJob, *rows: dict, crash: bool = False) -> None:
        def apply_and_crash(batch):
            job.apply(batch)
            raise RuntimeError("crashed on purpose")

        append_parquet_file(source_dir, job.feed, rows)
        if crash:
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                replace(job, apply=apply_and_crash).start(
                    str(source_dir), inputs, warehouse
                ).awaitTermination()
        job.start(str(source_dir), inputs, warehouse).awaitTermination()

    return run


def test_replay_delivers_each_row_once_across_batches(inputs, warehouse):
    write_inputs(
        inputs, events=[feed_event(n, dateadded=timestamp_at(n)) for n in range(7)]
    )
    batches = []
    job = replace(
        events.CONFLICT_INGEST_JOB,
        apply=lambda batch: batches.append(values(batch.rows, "globaleventid")),
    )
    job.replay(inputs, warehouse)
    assert batches == [[0, 1, 2], [3, 4], [5, 6]]


def test_conflict_ingest_deduplicates_events(deliver, warehouse):
    old_event = feed_event(1, dateadded=timestamp_at(-2_400), actor1name="PORT-GUARD")
    deliver(events.CONFLICT_INGEST_JOB, old_event, old_event, feed_event(2))
    deliver(
        events.CONFLICT_INGEST_JOB,
        old_event,
        feed_event(3),
        feed_event(4, eventrootcode="01"),
        crash=True,
    )
    assert values(
        warehouse.read(events.STAGED_CONFLICTS),
        "event_id",
        "actor1_name",
        "pipeline_date",
    ) == [
        ("1", "Port-Guard", day(-100)),
        ("2", None, day()),
        ("3", None, day()),
    ]


def test_late_events_update_windows_across_midnight(deliver, warehouse):
    after_midnight = feed_event(
        1, dateadded=timestamp_at(1), nummentions=4, actiongeo_countrycode=" hot"
    )
    deliver(
        events.HOTSPOT_WINDOWS_JOB,
        after_midnight,
        feed_event(2, actiongeo_countrycode="CLM"),
    )
    deliver(
        events.HOTSPOT_WINDOWS_JOB,
        feed_event(3, dateadded=timestamp_at(-1.25), eventrootcode=None, nummentions=9),
        crash=True,
    )
    deliver(events.HOTSPOT_WINDOWS_JOB, after_midnight)
    counts = {
        -7: (1, 0, 0),
        -6: (1, 0, 0),
        -5: (1, 0, 0),
        -4: (2, 1, 4),
        -3: (2, 1, 4),
        -2: (2, 1, 4),
    }
    counts |= {-1: (1, 1, 4), 0: (1, 1, 4), 1: (1, 1, 4)}
    expected = [
        ("HOT", timestamp_at(hour), *metrics) for hour, metrics in counts.items()
    ]
    assert (
        values(warehouse.read(events.HOTSPOT_WINDOWS).drop("window_date")) == expected
    )


def test_retried_batch_does_not_duplicate_routed_rows(deliver, warehouse):
    job = responses.RESPONSE_LOADS_JOB
    deliver(job, observation(1), eia_v2_response(1, status=500))
    second_batch = [
        observation(1),
        gdacs_response(alert("1", "Red")),
        open_meteo_response(9),
        observation(2, status=429),
    ]
    deliver(job, *second_batch, crash=True)
    counts = {spec.name: warehouse.read(spec).count() for spec in job.tables}
    assert counts == {
        "raw_commodity_prices": 2,
        "raw_disaster_events": 1,
        "raw_weather_data": 1,
        "quarantine": 1,
    }


def test_batch_is_read_once_before_concurrent_routing(
    spark, inputs, warehouse, monkeypatch
):
    duplicate = observation(1)
    invalid_responses = [
        observation(2, payload=None),
        open_meteo_response(9, request_key=None),
    ]
    write_inputs(
        inputs,
        responses=[
            duplicate,
            duplicate,
            gdacs_response(alert("1", "Red")),
            open_meteo_response(9),
            *invalid_responses,
            *invalid_responses,
        ],
    )
    rows_read = spark.sparkContext.accumulator(0)
    map_concurrently = responses.map_concurrently
    counts_before_routing = []
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def spy_map_concurrently(*args):
        counts_before_routing.append(rows_read.value)
        return map_concurrently(*args)

    monkeypatch.setattr(responses, "map_concurrently", spy_map_concurrently)
    responses.route_responses(
        MicroBatch(
            inputs.read(API_RESPONSES).filter(count_row_udf()), 0, inputs, warehouse
        )
    )
    assert counts_before_routing == [rows_read.value] == [8]
    responses.route_responses(
        MicroBatch(inputs.read(API_RESPONSES).limit(0), 1, inputs, warehouse)
    )
    assert [
        warehouse.read(spec).count() for spec in responses.RESPONSE_LOADS_JOB.tables
    ] == [2, 1, 1, 4]


def test_late_response_for_older_date_does_not_overwrite_latest_price(
    deliver, warehouse
):
    job = responses.LATEST_PRICES_JOB
    deliver(job, observation(1, day(1)))
    deliver(
        job,
        observation(2, day(), fetched_at=timestamp_at(99)),
        observation(".", day(2)),
        crash=True,
    )
    assert values(warehouse.read(responses.LATEST_PRICES), "price_value") == [1.0]
    deliver(job, observation(3, day(1), fetched_at=timestamp_at(50)))
    assert values(warehouse.read(responses.LATEST_PRICES), "price_value") == [3.0]


def test_late_alert_corrects_existing_notices(deliver, warehouse):
    job = responses.ALERT_ESCALATIONS_JOB
    first_response = gdacs_response(
        alert("a", "green"), alert("b", "Green"), alert("", "Red"), ds=day(5)
    )
    deliver(job, first_response, gdacs_response(alert("b", "Orange"), ds=day(40)))
    assert values(warehouse.read(responses.ALERT_NOTICES), "notice") == [
        "escalated",
        "new",
        "new",
    ]
    deliver(
        job,
        gdacs_response(alert("a", "Red")),
        gdacs_response(alert("b", "Red"), alert("b", ""), ds=day(9)),
        crash=True,
    )
    assert values(warehouse.read(responses.ALERT_NOTICES)) == [
        ("a", day(), "new", 3, None),
        ("b", day(5), "new", 1, None),
        ("b", day(9), "escalated", 3, 1),
    ]


def test_fallback_rows_are_retracted_regardless_of_arrival_order(deliver, warehouse):
    job = responses.ENERGY_FALLBACK_JOB
    deliver(
        job,
        eia_v1_response(1),
        eia_v2_response(2, ds=day(1)),
        eia_v1_response(3, ds=day(2)),
    )
    assert values(warehouse.read(responses.LIVE_ENERGY_DATA), "value") == [
        1.0,
        2.0,
        3.0,
    ]
    late_responses = [
        eia_v2_response(4, payload=""),
        eia_v1_response(5, ds=day(1)),
        eia_v2_response(6, ds=day(2), status=503),
    ]
    deliver(job, *late_responses, crash=True)
    assert values(
        warehouse.read(responses.LIVE_ENERGY_DATA), "value", "api_version"
    ) == [(2.0, "v2"), (3.0, "v1")]


@pytest.mark.parametrize("stream_first", [True, False])
def test_batch_load_and_stream_reject_each_others_partitioning(
    deliver, inputs, warehouse, stream_first
):
    write_inputs(inputs, responses=[observation(1)])
    jobs = [
        lambda: deliver(responses.RESPONSE_LOADS_JOB, observation(1)),
        lambda: loads.PRICES.append(inputs, warehouse),
    ]
    first_job, second_job = jobs if stream_first else jobs[::-1]
    first_job()
    with pytest.raises(TableError, match="raw_commodity_prices is split by"):
        second_job()
    assert values(warehouse.read(RAW_PRICES), "price_value") == [1.0]


def test_single_price_upsert_rewrites_one_bucket_after_table_grows(
    deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 20)

    def make_rates_response(count: int, value: float, run_date) -> dict:
        return response(
            "FRANKFURTER",
            "all",
            {"rates": {f"C{n}": value for n in range(count)}},
            ds=run_date,
        )

    deliver(responses.LATEST_PRICES_JOB, make_rates_response(10, 2.0, day(1)))
    deliver(
        responses.LATEST_PRICES_JOB, make_rates_response(90, 1.0, day()), crash=True
    )
    files_before = list_data_files(warehouse, responses.LATEST_PRICES)
    deliver(
        responses.LATEST_PRICES_JOB,
        make_rates_response(1, 3.0, day(2)),
        make_rates_response(90, 0.5, day(-1)),
    )
    assert (
        len(files_before) >= 8
        and len(files_before - list_data_files(warehouse, responses.LATEST_PRICES)) == 1
    )
    assert values(warehouse.read(responses.LATEST_PRICES), "price_value") == [
        1.0
    ] * 80 + [2.0] * 9 + [3.0]


def test_single_alert_rewrites_only_its_history_bucket(deliver, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 20)
    job = responses.ALERT_ESCALATIONS_JOB
    deliver(
        job,
        *(
            gdacs_response(*(alert(f"{n}-{m}", "Green") for m in range(9)), ds=day(n))
            for n in range(10)
        ),
    )
    files_before = [list_data_files(warehouse, spec) for spec in job.tables]
    deliver(job, gdacs_response(alert("0-0", "Red"), ds=day(9)))
    assert [
        len(files - list_data_files(warehouse, spec))
        for files, spec in zip(files_before, job.tables)
    ] == [1, 0]
    assert (
        values(warehouse.read(responses.ALERT_NOTICES), "notice")
        == ["escalated"] + ["new"] * 90
    )


def test_single_event_is_aggregated_incrementally(deliver, warehouse):
    deliver(
        events.HOTSPOT_WINDOWS_JOB,
        *(feed_event(n, dateadded=timestamp_at(n)) for n in range(120)),
    )
    files_before = list_data_files(warehouse, events.HOTSPOT_WINDOWS, day(1))
    deliver(events.HOTSPOT_WINDOWS_JOB, feed_event(500, dateadded=timestamp_at(110)))
    assert values(
        warehouse.read(events.HOTSPOT_HOURS).filter("batch_id = 1"), "events"
    ) == [1]
    assert values(warehouse.read(events.HOTSPOT_WINDOWS), "events").count(7) == 6
    assert list_data_files(warehouse, events.HOTSPOT_WINDOWS, day(1)) == files_before


def test_energy_batch_without_retractions_is_append_only(deliver, warehouse):
    deliver(
        responses.ENERGY_FALLBACK_JOB, eia_v2_response(1), eia_v1_response(2, ds=day(1))
    )
    files_before = list_data_files(warehouse, responses.LIVE_ENERGY_DATA)
    deliver(responses.ENERGY_FALLBACK_JOB, eia_v2_response(3), crash=True)
    assert files_before < list_data_files(warehouse, responses.LIVE_ENERGY_DATA)
    assert values(warehouse.read(responses.LIVE_ENERGY_DATA), "value") == [
        1.0,
        2.0,
        3.0,
    ]
