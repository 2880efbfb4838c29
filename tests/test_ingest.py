"""Tests for landing file ingestion, using synthetic corrupt lines and edge-case values."""

from __future__ import annotations

import json

from pyspark.sql.functions import udf

from tests.builders import (
    WATCH_LISTS,
    list_data_files,
    day,
    feed_event,
    make_df,
    timestamp_at,
    observation,
    write_inputs,
    response,
    values,
    write_tables,
)
from tremorline.functions.dates import DateRange
from tremorline.plans import ingest, loads, maintenance
from tremorline.schemas import API_RESPONSES, RAW_CONFLICTS, WORLD_EVENTS
from tremorline.sources.files import EVENT_EXPORT_OPTIONS, escape_for_export

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded\xa0 ",
    "a\tb",
    'say "x"',
    '"',
    "two\nlines",
    "a\r\nb\r",
    "back\\",
    "#1 港湾 ",
]
EDGE_CASE_TEXTS += [r"\N", r"\\N", r"a\N"]


def test_landing_ingest_preserves_valid_responses_and_quarantines_corrupt_lines(
    spark, warehouse, tmp_path
):
    fetched_at = timestamp_at(31).replace(microsecond=123_456)
    valid_rows = [
        response("FRED", "OIL", body, fetched_at=fetched_at)
        for body in [*EDGE_CASE_TEXTS, '{"cut off']
    ]
    lines = [
        json.dumps(row, default=lambda value: value.isoformat(), ensure_ascii=False)
        for row in valid_rows
    ]
    corrupt_lines = [
        "not json",
        lines[0][:-1],
        f"{lines[0]} trailing",
        "{}",
        lines[0].replace("200", '"fine"'),
    ]
    partition_dir = tmp_path / "landing" / "source=FRED" / f"ds={day()}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.json").write_text(
        "\n".join(lines + corrupt_lines), encoding="utf-8"
    )

    for _ in range(2):
        ingest.ingest_landing_files(str(tmp_path / "landing"), warehouse)
    assert values(warehouse.read(API_RESPONSES)) == values(
        make_df(spark, API_RESPONSES, valid_rows)
    )
    quarantined = values(warehouse.read(ingest.CORRUPT_LINES), "line", "file")
    assert [line for line, file in quarantined if file.endswith("part.json")] == sorted(
        corrupt_lines
    )
    payload_bytes = sum(len((row["payload"] or "").encode()) for row in valid_rows)
    assert values(ingest.summarize_landing(warehouse)) == [
        (
            "FRED",
            day(),
            len(valid_rows),
            1,
            payload_bytes,
            fetched_at,
            len(corrupt_lines),
        )
    ]


def test_event_ingest_preserves_valid_records_and_quarantines_invalid_records(
    spark, warehouse, tmp_path
):
    valid_rows = [
        feed_event(n, actor1name=name, avgtone=0.1 + 0.2)
        for n, name in enumerate(EDGE_CASE_TEXTS)
    ]
    valid_rows.append(feed_event(20, actiongeo_lat=-90.0, actiongeo_long=180.0))
    invalid_rows = [
        feed_event(21, sqldate=20250631, eventrootcode="--"),
        feed_event(22, eventrootcode=None, actiongeo_lat=91.0),
        feed_event(23, eventrootcode="1"),
        *[feed_event(24, actiongeo_long=-180.5, nummentions=3)] * 2,
    ]
    partition_dir = tmp_path / "export" / f"arrival_date={day()}"
    escape_for_export(
        make_df(spark, WORLD_EVENTS, valid_rows + invalid_rows)
    ).write.options(**EVENT_EXPORT_OPTIONS).csv(str(partition_dir))
    (partition_dir / "short.csv").write_text("25\ttoo few fields\n")

    for _ in range(2):
        ingest.ingest_event_files(str(tmp_path / "export"), warehouse)
    assert values(warehouse.read(WORLD_EVENTS)) == values(
        make_df(spark, WORLD_EVENTS, valid_rows)
    )
    assert values(ingest.summarize_event_ingest(warehouse).drop("arrival_date")) == [
        ("accepted", len(valid_rows), len(valid_rows), 0),
        ("bad_code", 2, 2, 0),
        ("bad_date", 1, 1, 0),
        ("bad_position", 2, 1, 6),
        ("bad_record", 1, 1, 0),
    ]


def test_event_ingest_lists_arrival_dates_only_when_existing_partitions_may_need_clearing(
    spark, warehouse, tmp_path, monkeypatch
):
    calls = []
    distinct_values = ingest.distinct_values
    monkeypatch.setattr(
        ingest,
        "distinct_values",
        lambda *args: calls.append(1) or distinct_values(*args),
    )

    def ingest_batch(batch_name: str, arrival_date, *events: dict) -> list[tuple]:
        partition_dir = tmp_path / batch_name / f"arrival_date={arrival_date}"
        make_df(spark, WORLD_EVENTS, events).write.options(**EVENT_EXPORT_OPTIONS).csv(
            str(partition_dir)
        )
        ingest.ingest_event_files(
            str(tmp_path / batch_name), warehouse, DateRange.single(arrival_date)
        )
        return values(
            ingest.summarize_event_ingest(warehouse),
            "arrival_date",
            "outcome",
            "row_count",
        )

    valid_event = feed_event(1)
    undated_event = feed_event(2, sqldate=None)
    first_day_summary = (day(), "accepted", 2)
    assert ingest_batch("first", day(), valid_event, valid_event) == [first_day_summary]
    assert ingest_batch("next", day(1), undated_event) == [
        first_day_summary,
        (day(1), "bad_date", 1),
    ]
    assert not calls
    assert ingest_batch("mended", day(1), feed_event(2)) == [
        first_day_summary,
        (day(1), "accepted", 1),
    ]
    assert ingest_batch("spoilt", day(1), feed_event(None)) == [
        first_day_summary,
        (day(1), "bad_record", 1),
    ]


def test_empty_directory_produces_empty_tables(warehouse, tmp_path):
    empty_dir = tmp_path / "nothing"
    empty_dir.mkdir()
    ingest.ingest_landing_files(str(empty_dir), warehouse)
    ingest.ingest_event_files(str(empty_dir), warehouse)
    assert (
        ingest.summarize_landing(warehouse).isEmpty()
        and ingest.summarize_event_ingest(warehouse).isEmpty()
    )


def test_quarantine_reflects_current_responses_after_each_run(inputs, warehouse):
    for status, expected_ids in [(500, [1]), (500, [1]), (200, [])]:
        write_inputs(inputs, responses=[observation(1, response_id=1, status=status)])
        ingest.quarantine_responses(inputs, warehouse)
        assert (
            values(warehouse.read(ingest.RESPONSE_QUARANTINE), "response_id")
            == expected_ids
        )


def test_single_day_load_prunes_arrival_partitions_and_scans_once(
    spark, warehouse, tmp_path, monkeypatch
):
    events_by_arrival_offset = {
        0: feed_event(1),
        1: feed_event(2, sqldate=20250702),
        365: feed_event(3),
    }
    for offset, event in events_by_arrival_offset.items():
        partition_dir = tmp_path / "export" / f"arrival_date={day(offset)}"
        make_df(spark, WORLD_EVENTS, [event]).write.options(**EVENT_EXPORT_OPTIONS).csv(
            str(partition_dir)
        )
    write_tables(warehouse.root.path, WATCH_LISTS)
    ingest.ingest_event_files(str(tmp_path / "export"), warehouse)
    for file in list_data_files(warehouse, WORLD_EVENTS, day(1)):
        file.write_text("damaged on purpose, so that opening it fails")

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
    assert (
        loads.load_conflicts(warehouse, warehouse, DateRange.single(day())).records
        == rows_scanned.value
        == 2
    )
    assert values(warehouse.read(RAW_CONFLICTS), "global_event_id") == [1, 3]
    assert values(
        maintenance.merge_conflicts(warehouse, warehouse, DateRange(day(2), day(365)))
    ) == [(3, "updated")]
