"""Test data builders. All names, places and payloads are synthetic."""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline import schemas
from tremorline.schemas import TableSpec
from tremorline.storage.warehouse import Warehouse

_ids = itertools.count(1_000)


def day(offset: int = 0) -> date:
    """Return the date ``offset`` days after Tuesday, 1 July 2025."""
    return date(2025, 7, 1) + timedelta(offset)


def timestamp_at(hours: float = 0) -> datetime:
    """Return the UTC timestamp ``hours`` hours after the start of ``day(0)``."""
    return datetime(2025, 7, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def response(source: str, key: str, body, **fields) -> dict:
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": next(_ids),
        "source": source,
        "request_key": key,
        "ds": day(),
        "status": 200,
        "payload": payload,
        "fetched_at": timestamp_at(31),
        **fields,
    }


def observation(value, on: date = day(), **fields) -> dict:
    return response(
        "FRED",
        "OIL",
        {"observations": [{"date": str(on), "value": value}]},
        **{"ds": on, **fields},
    )


def eia_v2_response(value, **fields) -> dict:
    body = {"response": {"data": [{"period": "2025-06-27", "value": value}]}}
    return response("EIA", "STOCKS", body, **{"api_version": "v2", **fields})


def eia_v1_response(value, **fields) -> dict:
    return response(
        "EIA",
        "STOCKS",
        {"series": [{"data": [["20250627", value]]}]},
        api_version="v1",
        **fields,
    )


def gdacs_response(*items: str, **fields) -> dict:
    body = "".join(f"<item>{item}</item>" for item in items)
    return response(
        "GDACS",
        "zone",
        f'<?xml version="1.0"?>\n<rss><channel>{body}</channel></rss>\n',
        **fields,
    )


def alert(event_id: str, level: str) -> str:
    return f"<gdacs:eventid>{event_id}</gdacs:eventid><gdacs:alertlevel>{level}</gdacs:alertlevel>"


def open_meteo_response(max_temperature: float, on: date = day(), **fields) -> dict:
    body = {"daily": {"time": [str(on)], "temperature_2m_max": [max_temperature]}}
    return response("OPEN_METEO", "plain", body, **{"ds": on, **fields})


def feed_event(event_id: int, **fields) -> dict:
    return {
        "globaleventid": event_id,
        "sqldate": 20250701,
        "eventrootcode": "19",
        "actiongeo_countrycode": "HOT",
        "dateadded": timestamp_at(12),
        **fields,
    }


def _with_load_metadata(fields: dict) -> dict:
    return {"ingested_at": timestamp_at(31), "pipeline_date": day(), **fields}


def conflict(event_id: int | None = None, on: date | None = day(), **fields) -> dict:
    key_fields = {
        "global_event_id": next(_ids) if event_id is None else event_id,
        "event_date": on,
    }
    return _with_load_metadata(
        {
            **key_fields,
            "pipeline_date": on or day(),
            "event_type": "FIGHT",
            "action_country": "HOT",
            **fields,
        }
    )


def price(series_id: str, on: date | None, value: float | None, **fields) -> dict:
    return _with_load_metadata(
        {
            "series_id": series_id,
            "price_date": on,
            "price_value": value,
            "source": "FRED",
            **fields,
        }
    )


def disaster(event_id: str | None, **fields) -> dict:
    return _with_load_metadata({"event_id": event_id, "source": "GDACS", **fields})


def energy(period: str | None, value: float | None, **fields) -> dict:
    return _with_load_metadata(
        {
            "series_id": "STOCKS",
            "frequency": "weekly",
            "period": period,
            "value": value,
            **fields,
        }
    )


def country(code: str, **fields) -> dict:
    return _with_load_metadata({"country_code": code, "borders": "", **fields})


def region(region_id: str = "plain", **fields) -> dict:
    defaults = {
        "region_name": "Wide Plain",
        "commodities_affected": "wheat",
        "latitude": 10.0,
        "longitude": 20.0,
    }
    return {"region_id": region_id, **defaults, **fields}


def weather_reading(on: date | None, **fields) -> dict:
    return _with_load_metadata(region(observation_date=on, **fields))


WATCH_LISTS = {
    schemas.TRACKED_COUNTRIES: [
        {"country_code": code, "is_hotspot": code == "HOT"} for code in ("HOT", "CLM")
    ],
    schemas.TRACKED_SERIES: [
        {
            "series_id": "OIL",
            "source": "FRED",
            "series_name": "light_crude",
            "frequency": "daily",
        },
        {
            "series_id": "STOCKS",
            "source": "EIA",
            "series_name": "depot_stocks",
            "frequency": "weekly",
        },
    ],
    schemas.MONITORED_REGIONS: [region()],
    schemas.SERIES_COMMODITIES: [
        {"series_id": series_id, "commodity": commodity}
        for series_id, commodity in {
            "OIL": "oil",
            "STOCKS": "oil",
            "FLAT": "wheat",
            "FX_USD_EUR": None,
        }.items()
    ],
}


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(schema.names)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict] | None = None
) -> DataFrame:
    """Build a DataFrame for ``spec`` with missing fields set to null. ``rows`` defaults to ``WATCH_LISTS[spec]``."""
    return spark.createDataFrame(
        _to_arrow_table(spec.schema, WATCH_LISTS[spec] if rows is None else rows),
        spec.schema,
    )


def make_df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def append_parquet_file(directory: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet file in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(spec.schema, rows), directory / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(
    inputs: Warehouse, events: Iterable[dict] = (), responses: Iterable[dict] = ()
) -> None:
    """Overwrite the input tables with the default watch lists and the given events and API responses."""
    write_tables(
        inputs.root.path,
        {**WATCH_LISTS, schemas.WORLD_EVENTS: events, schemas.API_RESPONSES: responses},
    )


def write_tables(
    directory: str | Path, tables: dict[TableSpec, Iterable[dict]]
) -> None:
    Path(directory).mkdir(parents=True, exist_ok=True)
    for spec, rows in tables.items():
        pq.write_table(
            _to_arrow_table(spec.schema, rows), f"{directory}/{spec.name}.parquet"
        )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as tuples, or a single column as scalars, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(
    warehouse: Warehouse, spec: TableSpec, partition: object = "*"
) -> set[Path]:
    return set(
        Path(warehouse.root.path).glob(f"{spec.name}.parquet/*={partition}/*.parquet")
    )
