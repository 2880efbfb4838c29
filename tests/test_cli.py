"""End-to-end CLI tests, from initializing an empty directory to querying the staging views."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    alert,
    gdacs_response,
    open_meteo_response,
    day,
    feed_event,
    observation,
    eia_v2_response,
    write_inputs,
    response,
    write_tables,
)
from tremorline import catalog
from tremorline.cli import main
from tremorline.schemas import API_RESPONSES, WORLD_EVENTS


def test_init_load_and_staging_query_end_to_end(spark, tmp_path, capsys):
    inputs, warehouse, output = (
        str(tmp_path / name) for name in ("inputs", "warehouse", "output")
    )
    responses = [
        observation("70.5", request_key="DCOILWTICO"),
        gdacs_response(alert("1", "Red")),
        open_meteo_response(30, request_key="us_gulf"),
        eia_v2_response(400, request_key="PET.WCESTUS1.W"),
        response("REST_COUNTRIES", "all", [{"cca3": "SGP"}]),
    ]
    write_tables(
        inputs,
        {
            WORLD_EVENTS: [feed_event(1, actiongeo_countrycode="YEM")],
            API_RESPONSES: responses,
        },
    )
    assert main(["init", "--inputs", inputs]) == 0
    assert main(["init", "--inputs", inputs]) == 0
    assert "created: nothing" in capsys.readouterr().out

    options = [
        "--inputs",
        inputs,
        "--warehouse",
        warehouse,
        "--date",
        str(day()),
        "--retry-minutes",
        "0",
    ]
    assert main(["daily", *options]) == 0
    assert main(["weekly", *options]) == 0
    stdout = capsys.readouterr().out
    assert stdout.count("success; 1 records") == 5 and "success; 33 records" in stdout

    sql = "SELECT price_category, price_value FROM stg_commodity_prices"
    assert (
        main(["staging", "--warehouse", warehouse, "--sql", sql, "--output", output])
        == 0
    )
    assert pq.read_table(output).to_pylist() == [
        {"price_category": "OIL", "price_value": 70.5}
    ]


def test_ingest_events_prints_outcome_counts(spark, tmp_path, capsys):
    fields = ["1", "20250701", *[r"\N"] * 5, "19", *[r"\N"] * 10]
    timestamps = ["2025-07-01T12:00:00Z", "2025-07-01T14:00:00.5+02:00", "noon"]
    partition_dir = tmp_path / "exports" / f"arrival_date={day()}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "events.tsv").write_text(
        "".join("\t".join([*fields, ts]) + "\n" for ts in timestamps)
    )

    command = [
        "ingest-events",
        "--files",
        str(partition_dir.parent),
        "--inputs",
        str(tmp_path / "lake"),
    ]
    assert main([*command, "--first", str(day()), "--last", str(day())]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|accepted|2|" in stdout and "|bad_record|1|" in stdout
    with pytest.raises(SystemExit):
        main([*command, "--first", str(day(1)), "--last", str(day())])


def test_rejected_load_and_missing_table_exit_with_error(inputs, warehouse, caplog):
    write_inputs(inputs)
    assert (
        main(
            ["weekly", "--inputs", inputs.root.path, "--warehouse", warehouse.root.path]
        )
        == 1
    )
    assert main(["query", "stg_energy_data", "--tables", warehouse.root.path]) == 1
    assert "not loaded: raw_country_reference" in caplog.text
    assert "table raw_energy_data is missing" in caplog.text


def test_query_accepts_date_range_parameter(inputs, tmp_path):
    write_inputs(inputs)
    command = [
        "query",
        "request_manifest",
        "--tables",
        inputs.root.path,
        "--output",
        str(tmp_path / "output"),
    ]
    assert main([*command, "--set", f"as_of={day()}"]) == 1
    assert main([*command, "--set", f"dates={day()}..{day(1)}"]) == 0
    assert set(pq.read_table(tmp_path / "output")["ds"].to_pylist()) == {day(), day(1)}


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["queries"]) == 0
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(catalog.discover_queries())
