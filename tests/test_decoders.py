"""Decoder tests for valid and malformed payloads of each format. All payloads are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, raise_error

from tests.builders import (
    alert,
    gdacs_response,
    open_meteo_response,
    day,
    eia_v1_response,
    feed_event,
    make_df,
    timestamp_at,
    observation,
    eia_v2_response,
    write_inputs,
    response,
    values,
)
from tremorline.functions.dates import DateRange
from tremorline.monitoring import feeds
from tremorline.plans import loads
from tremorline.schemas import (
    API_RESPONSES,
    MONITORED_REGIONS,
    RAW_DISASTERS,
    TRACKED_COUNTRIES,
    TRACKED_SERIES,
    WEATHER_MEASURES,
    WORLD_EVENTS,
)
from tremorline.sources import countries, disasters, energy, events, prices, weather
from tremorline.sources.responses import accepted, rejected_responses

DISASTER_FIELDS = list(RAW_DISASTERS.columns)[:10]
MIDNIGHT_MILLIS = 1751328000000


@pytest.fixture
def landed(spark):
    return lambda *responses: make_df(spark, API_RESPONSES, responses)


@pytest.fixture(scope="module")
def series(spark):
    return make_df(spark, TRACKED_SERIES)


@pytest.fixture(scope="module")
def regions(spark):
    return make_df(spark, MONITORED_REGIONS)


def test_invalid_observations_are_rejected_individually(landed, series):
    observations = [
        {"date": "2025-06-30", "value": " 7.5e1 "},
        {"date": "2025-06-29", "value": "."},
        {"date": "2025-06-31", "value": "1"},
        "not a record",
        {"date": "2025-06-28", "value": "1,204.5"},
        {"date": "2025-06-27", "value": -2, "extra": {"ignored": []}},
    ]
    decoded_df = prices.decode_observations(
        landed(response("FRED", "OIL", {"observations": observations})), series
    )
    assert [problem for _, problem in values(decoded_df, "position", "problem")] == [
        None,
        "market_closed",
        "bad_date",
        "bad_date",
        "bad_value",
        None,
    ]
    assert values(
        accepted(decoded_df),
        "price_date",
        "price_value",
        "series_name",
        "ingested_at",
        "pipeline_date",
    ) == [
        (day(-4), -2.0, "light_crude", timestamp_at(31), day()),
        (day(-1), 75.0, "light_crude", timestamp_at(31), day()),
    ]


def test_exchange_rates_use_run_date_as_price_date(landed):
    body = {
        "date": "2025-06-27",
        "rates": {"EUR": 0.9, "JPY": "144", "GBP": None, "RUB": "n/a", "TRY": [1]},
    }
    accepted_df = accepted(
        prices.decode_rates(landed(response("FRANKFURTER", "any", body)))
    )
    assert values(
        accepted_df, "series_id", "series_name", "price_date", "price_value"
    ) == [
        ("FX_USD_EUR", "usd_to_eur", day(), 0.9),
        ("FX_USD_JPY", "usd_to_jpy", day(), 144.0),
    ]


def test_alert_items_use_direct_children_and_defaults(landed):
    full_item = (
        f"{alert(' 11 ', 'Orange')}<gdacs:eventtype>EQ</gdacs:eventtype><title>\n A &amp; B\xa0</title><title>2</title>"
        '<gdacs:severity unit="M" value="5.1">M 5.1</gdacs:severity><description><![CDATA[<b>x</b>]]></description>'
        "<pubDate>soon</pubDate><geo:lat> -3.5 </geo:lat><geo:long>5.1d</geo:long><gdacs:country>Île</gdacs:country>"
    )
    sparse_item = f"{alert('', '  ')}<geo:Point><geo:lat>1</geo:lat><title>nested</title></geo:Point>"
    defaults = (
        "UNKNOWN",
        "UNKNOWN",
        "GREEN",
        None,
        "Unknown Event",
        None,
        None,
        None,
        None,
        "UNKNOWN",
    )
    assert values(
        accepted(
            disasters.decode_alerts(landed(gdacs_response(full_item, sparse_item, "")))
        ),
        *DISASTER_FIELDS,
    ) == [
        ("11", "EQ", "Orange", "M 5.1", "A & B", "<b>x</b>", "soon", -3.5, None, "Île"),
        defaults,
        defaults,
    ]


def test_truncated_alert_feed_is_rejected_entirely(landed):
    valid_response = gdacs_response(alert("1", "Red"), alert("2", "Red"))
    decoded_df = disasters.decode_alerts(
        landed(
            {**valid_response, "payload": valid_response["payload"][:-30]},
            gdacs_response(),
        )
    )
    assert values(decoded_df, "problem") == ["malformed", "no_data"]


def test_quake_features_preserve_raw_magnitude_text(landed):
    properties = {
        "code": "a",
        "alert": "red",
        "mag": 5.0,
        "title": "t",
        "time": MIDNIGHT_MILLIS + 120,
        "place": "p",
    }
    features = [
        {"properties": properties, "geometry": {"coordinates": [10.5, -3.25, 8]}},
        {
            "properties": {"code": "b", "alert": "", "mag": 6, "time": 0},
            "geometry": {"coordinates": [7]},
        },
        {"properties": None, "geometry": "unknown"},
    ]
    body = json.dumps({"features": features}).replace("5.0", "5.10")
    accepted_df = accepted(
        disasters.decode_quakes(landed(response("USGS", "zone", body)))
    )
    assert values(
        accepted_df,
        "event_id",
        "alert_level",
        "severity_value",
        "description",
        "pub_date",
    ) == [
        ("USGS_UNKNOWN", "GREEN", "0", "Magnitude ? earthquake", None),
        (
            "USGS_a",
            "RED",
            "5.10",
            "Magnitude 5.10 earthquake",
            "2025-07-01T00:00:00.120000",
        ),
        ("USGS_b", "GREEN", "6", "Magnitude 6 earthquake", None),
    ]
    assert values(accepted_df, "latitude", "longitude", "event_name", "country") == [
        (None, None, "Unknown Earthquake", "UNKNOWN"),
        (None, 7.0, "Unknown Earthquake", "UNKNOWN"),
        (-3.25, 10.5, "t", "p"),
    ]


def test_significant_quakes_are_filtered_by_magnitude_and_run_date(landed):
    cases = [(5, -1), (5, 0), (4.9, 0), (None, 0), (7, 86_399_999), (7, 86_400_000)]
    features = [
        {"properties": {"mag": magnitude, "time": MIDNIGHT_MILLIS + millis}}
        for magnitude, millis in cases
    ]
    quakes_df = disasters.significant_quakes(
        landed(response("USGS", "zone", {"features": features}))
    )
    assert values(quakes_df, "feature_index") == [1, 4]


def test_invalid_weather_measures_are_nulled_individually(landed, regions):
    daily = {
        "time": ["2025-07-01", "2025-07-32", "2025-07-03"],
        "temperature_2m_max": ["21.5", 22, 23],
        "temperature_2m_min": ["n/a", 2, 3],
        "temperature_2m_mean": [15],
        "precipitation_sum": 4,
        "wind_speed_10m_max": [9, 9, 9],
    }
    responses_df = landed(
        response("OPEN_METEO", "plain", {"latitude": -1, "daily": daily})
    )
    expected_first_row = (day(), 21.5, None, 15.0, None, None, 10.0)
    columns = ["observation_date", *WEATHER_MEASURES, "latitude"]
    assert values(
        accepted(weather.decode_weather(responses_df, regions)), *columns
    ) == [expected_first_row]
    all_days_df = accepted(
        weather.decode_weather(responses_df, regions, every_day=True)
    )
    assert values(all_days_df, *columns) == [
        expected_first_row,
        (day(2), 23.0, 3.0, None, None, None, 10.0),
    ]


def test_http_success_on_preferred_api_version_supersedes_fallback(landed, series):
    responses_df = landed(
        eia_v2_response(1, ds=day(0), status=500),
        eia_v1_response(2, ds=day(0)),
        eia_v2_response(3, ds=day(1), payload='{"response":'),
        eia_v1_response(4, ds=day(1)),
        eia_v2_response("5", ds=day(2)),
        eia_v1_response(6, ds=day(2)),
        eia_v2_response(7, ds=day(3), api_version=None),
    )
    decoded_df = energy.decode_energy(responses_df, series)
    assert values(accepted(decoded_df), "value", "period") == [
        (2.0, "20250627"),
        (5.0, "2025-06-27"),
    ]
    assert set(values(decoded_df, "problem")) == {
        None,
        "http_error",
        "malformed",
        "superseded",
        "unknown_version",
    }


def test_v1_fallback_decodes_only_first_series(landed, series):
    body = {
        "series": [
            {"data": [[20250627, "1"], [None, 2], ["x", None], ["short"], 5]},
            {"data": [["202505", 9]]},
        ]
    }
    accepted_df = accepted(
        energy.decode_energy(
            landed(response("EIA", "STOCKS", body, api_version="v1")), series
        )
    )
    assert values(accepted_df, "period", "value") == [("", 2.0), ("20250627", 1.0)]


def test_country_snapshot_keeps_last_record_and_defaults_missing_fields(spark, landed):
    first_record = {
        "cca3": "HOT",
        "name": {"common": "Old"},
        "region": "North",
        "latlng": [1, 2],
    }
    last_record = {
        "cca3": "HOT",
        "name": {"common": "New"},
        "population": 7,
        "borders": ["B", "A"],
        "latlng": [3],
    }
    yearly_values = [("2023", 1), ("2021", 2), ("2022", None)]
    indicators = [
        {"countryiso3code": "CLM", "date": year, "value": value}
        for year, value in yearly_values
    ]
    responses_df = landed(
        response(
            "REST_COUNTRIES", "all", [first_record, {"cca3": "XXX"}, {}, last_record]
        ),
        response("WORLD_BANK", "NY.GDP.MKTP.CD", [{"page": 1}, indicators]),
        response("WORLD_BANK", "NE.TRD.GNFS.ZS", [{"message": "refused"}]),
    )
    countries_df = countries.decode_country_list(responses_df)
    indicators = countries.decode_indicators(responses_df)
    snapshot_df = countries.build_country_snapshot(
        make_df(spark, TRACKED_COUNTRIES),
        accepted(countries_df),
        accepted(indicators),
        day(),
    )
    assert values(snapshot_df.drop("ingested_at", "pipeline_date")) == [
        ("CLM", "Unknown", 0, "Unknown", "Unknown", "", None, None, 2.0, None, None),
        ("HOT", "New", 7, "Unknown", "Unknown", "B,A", 3.0, None, None, None, None),
    ]
    assert values(countries.get_latest_indicators(responses_df)) == [
        ("CLM", 1.0, None, None, 2023, None, None)
    ]


def test_rejected_response_reports_first_matching_reason(landed, series, regions):
    cases = {
        1: (observation(1, status=None), "timeout"),
        2: (observation(1, status=503), "http_error"),
        3: (response("FRED", "OTHER", " \xa0\n"), "empty_body"),
        4: (response("FRED", "OTHER", "<html></html>"), "malformed"),
        5: (response("GDACS", "zone", {}), "malformed"),
        6: (response("FRED", "STOCKS", {}), "unknown_key"),
        7: (response("OPEN_METEO", "Plain", {}), "unknown_key"),
        8: (response("FRED", "OIL", {"notice": "quota reached"}), None),
        9: (response("GDACS", "zone", "<html></html>"), None),
    }
    responses_df = landed(
        *(
            {**row, "response_id": response_id}
            for response_id, (row, _) in cases.items()
        )
    )
    expected = [
        (response_id, reason) for response_id, (_, reason) in cases.items() if reason
    ]
    assert (
        values(
            rejected_responses(responses_df, series, regions), "response_id", "reason"
        )
        == expected
    )


def test_hot_request_key_uses_skew_join_when_broadcast_is_disabled(
    landed, series, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    accepted_df = accepted(
        prices.decode_observations(
            landed(*map(observation, range(2_000))).repartition(4), series
        )
    )
    assert len(accepted_df.collect()) == 2_000
    accepted_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_field_drift_traverses_only_objects_and_counts_each_response_once(landed):
    bodies = [
        '{"a": {"b": null, "B": {"c": 1}}, "a.b": 1, "text": "{\\"x\\":1}", "list": [{"y": 1}]}',
        {},
        [],
        "{",
    ]
    drift_df = feeds.compute_field_drift(
        landed(*(response("FRED", "OIL", body) for body in bodies))
    )
    paths = ["a", "a.B", "a.b", "list", "text"]
    assert values(drift_df, "field_path", "responses", "share") == [
        (path, 1, 0.5) for path in paths
    ]


def test_conflict_events_match_exact_code_in_any_country_column(spark):
    feed = [
        feed_event(1, actor1countrycode="HOT", actor2countrycode="HOT"),
        *[
            feed_event(
                2,
                actor2countrycode="HOT",
                actiongeo_countrycode=None,
                eventrootcode="14",
            )
        ]
        * 2,
        feed_event(
            3,
            actor1countrycode="hot",
            actor2countrycode=" HOT",
            actiongeo_countrycode="CLM",
        ),
        feed_event(4, eventrootcode="13"),
        feed_event(5, sqldate=20250631),
        feed_event(6, sqldate=20250702),
    ]
    dates = DateRange(day(-1), day())
    conflicts_df = events.extract_conflicts(
        make_df(spark, WORLD_EVENTS, feed), make_df(spark, TRACKED_COUNTRIES), dates
    )
    assert values(conflicts_df, "global_event_id", "event_type") == [
        (1, "FIGHT"),
        (2, "PROTEST"),
        (2, "PROTEST"),
    ]


def test_field_drift_does_not_traverse_json_like_strings(landed):
    bodies = [
        {"error": "{'code': 5}"},
        {"note": '{"a": 1}', 'say "x": ': {"real": "{}"}},
        r'{"hidden": "\u007b}"}',
    ]
    drift_df = feeds.compute_field_drift(
        landed(*(response("FRED", "OIL", body) for body in bodies))
    )
    assert values(drift_df, "field_path") == [
        "error",
        "hidden",
        "note",
        'say "x": ',
        'say "x": .real',
    ]


@pytest.mark.parametrize(
    ("load", "feeds_read"),
    [(loads.PRICES, 2), (loads.DISASTERS, 2), (loads.WEATHER, 1), (loads.ENERGY, 1)],
)
def test_valid_payloads_use_fast_path_with_one_scan_per_feed(
    inputs, monkeypatch, load, feeds_read
):
    for validator in ("is_json", "is_xml"):
        monkeypatch.setattr(
            f"tremorline.sources.responses.{validator}",
            lambda body: raise_error(col(body)).isNull(),
        )
    other_responses = [
        response("FRANKFURTER", "EUR", {"rates": {"EUR": 0.9}}),
        response("USGS", "zone", {"features": [{}]}),
    ]
    eia_responses = [eia_v2_response(1), eia_v1_response(2, ds=day(1))]
    write_inputs(
        inputs,
        responses=[
            observation(1),
            gdacs_response(alert("1", "Red")),
            open_meteo_response(9),
            *other_responses,
            *eia_responses,
        ],
    )
    accepted_df = accepted(
        load.decode(inputs.read(API_RESPONSES), inputs), load.target.columns
    )
    plan = accepted_df._jdf.queryExecution().sparkPlan().toString()
    assert (
        sum("FileScan" in line and "payload" in line for line in plan.splitlines())
        == feeds_read
    )
    assert len(values(accepted_df)) == (1 if load is loads.WEATHER else 2)
