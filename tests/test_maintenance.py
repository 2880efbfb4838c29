"""Tests that jobs rewriting existing tables are idempotent and preserve unaffected partitions."""

from __future__ import annotations

import pytest

from tests.builders import (
    conflict,
    list_data_files,
    day,
    feed_event,
    make_df,
    timestamp_at,
    observation,
    price,
    write_inputs,
    weather_reading,
    values,
)
from tremorline.functions.dates import DateRange
from tremorline.plans import maintenance
from tremorline.reports import countries, publishing
from tremorline.schemas import RAW_CONFLICTS, RAW_PRICES, RAW_WEATHER
from tremorline.storage.warehouse import Table


def stop(*arguments):
    raise InterruptedError


def test_merge_moves_event_to_corrected_date_partition(spark, inputs, warehouse):
    existing_rows = [
        conflict(1, day(-5), num_mentions=1),
        conflict(2, day()),
        conflict(3, day(-9)),
    ]
    warehouse.open(RAW_CONFLICTS).append(make_df(spark, RAW_CONFLICTS, existing_rows))
    unaffected_files = list_data_files(warehouse, RAW_CONFLICTS, day(-9))
    write_inputs(
        inputs,
        events=[*[feed_event(1, nummentions=8)] * 2, feed_event(4, sqldate=20250601)],
    )
    expected = [
        (1, day(), 8),
        (2, day(), None),
        (3, day(-9), None),
        (4, day(-30), None),
    ]

    files_per_run = []
    for action in ("inserted", "updated"):
        assert values(maintenance.merge_conflicts(inputs, warehouse)) == [
            (1, "updated"),
            (4, action),
        ]
        assert (
            values(
                warehouse.read(RAW_CONFLICTS),
                "global_event_id",
                "pipeline_date",
                "num_mentions",
            )
            == expected
        )
        files_per_run.append(list_data_files(warehouse, RAW_CONFLICTS))
    assert unaffected_files < files_per_run[0] == files_per_run[1]
    assert maintenance.merge_conflicts(
        inputs, warehouse, DateRange.single(day(1))
    ).isEmpty()


def test_replace_prices_applies_latest_successful_response_to_matching_source_only(
    spark, inputs, warehouse
):
    existing_rows = [
        price("OIL", day(n), 1.0 + n, pipeline_date=day(n)) for n in range(3)
    ]
    existing_rows.append(price("FX_USD_EUR", day(), 0.5, source="FRANKFURTER"))
    warehouse.open(RAW_PRICES).append(make_df(spark, RAW_PRICES, existing_rows))
    responses = [
        observation(10, response_id=1),
        observation(11, response_id=2),
        observation(12, fetched_at=timestamp_at(40), status=500),
        observation(20, day(1)),
        observation(21, day(1), fetched_at=timestamp_at(40), payload=""),
    ]
    write_inputs(inputs, responses=responses)
    for _ in range(2):
        maintenance.replace_prices(inputs, warehouse)
        assert values(warehouse.read(RAW_PRICES), "price_value") == [0.5, 3.0, 11.0]


def test_compaction_recovers_from_interruption_without_data_loss(
    spark, warehouse, monkeypatch
):
    existing_rows = [
        *[weather_reading(day(), temp_max_c=30.0, wind_max_kmh=5.0)] * 2,
        weather_reading(
            day(), temp_max_c=None, ingested_at=timestamp_at(55), pipeline_date=day(1)
        ),
        weather_reading(
            day(), temp_max_c=-2.0, ingested_at=timestamp_at(55), pipeline_date=day(1)
        ),
        weather_reading(day(2), temp_max_c=7.0, pipeline_date=day(2)),
        *[weather_reading(None)] * 2,
    ]
    warehouse.open(RAW_WEATHER).append(make_df(spark, RAW_WEATHER, existing_rows))
    unaffected_files = list_data_files(warehouse, RAW_WEATHER, day(2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", stop)
        maintenance.compact_weather(warehouse)

    for expected_versions in ([1, 4], [1, 1]):
        assert (
            values(maintenance.compact_weather(warehouse), "versions")
            == expected_versions
        )
        assert values(warehouse.read(RAW_WEATHER), "temp_max_c", "wind_max_kmh") == [
            (-2.0, None),
            (7.0, None),
        ]
        assert warehouse.read(maintenance.WEATHER_QUARANTINE).count() == 2
    assert list_data_files(warehouse, RAW_WEATHER, day(2)) == unaffected_files


def test_initial_refresh_builds_full_report(spark, inputs, warehouse):
    warehouse.open(RAW_CONFLICTS).append(
        make_df(spark, RAW_CONFLICTS, [conflict(1, day(-9))])
    )
    write_inputs(inputs, events=[feed_event(2)])
    publishing.reload_and_refresh(inputs, warehouse, DateRange.single(day()))
    assert values(warehouse.read(publishing.COUNTRY_DAYS), "event_date") == [
        day(-9),
        day(),
    ]


def test_incremental_refresh_matches_full_rebuild_when_interrupted_after_reload(
    spark, inputs, warehouse, monkeypatch
):
    existing_rows = [
        conflict(1, day(-20), pipeline_date=day()),
        conflict(2, day(), pipeline_date=day(-3), num_mentions=1),
        conflict(3, day(-9)),
    ]
    warehouse.open(RAW_CONFLICTS).append(make_df(spark, RAW_CONFLICTS, existing_rows))
    publishing.publish_country_days(warehouse, warehouse)
    unaffected_files = list_data_files(warehouse, publishing.COUNTRY_DAYS, day(-9))
    write_inputs(inputs, events=[feed_event(2, nummentions=5)] * 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(countries, "country_days", stop)
        publishing.reload_and_refresh(inputs, warehouse, DateRange.single(day()))

    publishing.reload_and_refresh(inputs, warehouse, DateRange.single(day()))
    refreshed_df = warehouse.read(publishing.COUNTRY_DAYS)
    assert values(refreshed_df, "event_date", "events", "mentions") == [
        (day(-9), 1, 0),
        (day(), 2, 6),
    ]
    assert (
        list_data_files(warehouse, publishing.COUNTRY_DAYS, day(-9)) == unaffected_files
    )
    assert values(refreshed_df) == values(
        countries.country_days(warehouse.read(RAW_CONFLICTS))
    )
