"""Readers for landing files: API responses as JSON Lines and the event feed as TSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    when,
)

from tremorline.functions.dates import date_from_number
from tremorline.functions.documents import is_json
from tremorline.functions.geo import is_valid_coordinate
from tremorline.schemas import API_RESPONSES, DATE, STRING, WORLD_EVENTS
from tremorline.sources.events import ROOT_CODES
from tremorline.storage.folders import StoragePath
from tremorline.storage.warehouse import create_empty_dataframe

# ISO 8601 timestamp with a UTC offset or Z, and optional fractional seconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Export format: no header, \N for null, and quotes around values containing tabs, quotes or line breaks.
# A string consisting only of backslashes followed by N is escaped with an extra backslash.
EVENT_EXPORT_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

ACCEPTED = "accepted"

_LINE_SCHEMA = "line string, source string, ds date"


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files in ``<landing_dir>/source=<service>/ds=<run date>/``, one row per line.

    The result has the landing table's columns, the raw ``line``, its ``file`` and a ``sound`` validity flag. A line
    is valid if it is a single JSON object that matches the schema and has a response ID, request key and fetch time.
    """
    if any(
        name.startswith("source=") for name in StoragePath(spark, landing_dir).names()
    ):
        lines = (
            spark.read.schema(_LINE_SCHEMA)
            .text(landing_dir)
            .withColumn("file", col("_metadata.file_path"))
        )
    else:
        # Partition discovery needs at least one subdirectory to resolve the two partition columns.
        lines = create_empty_dataframe(spark, f"{_LINE_SCHEMA}, file string")
    schema = API_RESPONSES.schema.add("unparsed", STRING)
    parsed = lines.withColumn(
        "record", from_json("line", schema, {"columnNameOfCorruptRecord": "unparsed"})
    )
    is_valid = is_json("line") & isnull("record.unparsed")
    for required_field in ("response_id", "request_key", "fetched_at"):
        is_valid &= isnotnull(f"record.{required_field}")
    fields = [
        f"record.{name}" for name in API_RESPONSES.columns if name not in lines.columns
    ]
    return parsed.select(*lines.columns, is_valid.alias("sound"), *fields)


def read_event_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """One row per record of the exports in ``<folder>/arrival_date=<day>/``, with its ``outcome``.

    The outcome is ``accepted`` or the first fault found. A record that does not fit the declared schema keeps
    its text in ``unparsed``. Values may span lines, so files are read whole, one task each.
    """
    schema = WORLD_EVENTS.schema.add("unparsed", STRING).add("arrival_date", DATE)
    reader = spark.read.schema(schema).options(
        **EVENT_EXPORT_OPTIONS, columnNameOfCorruptRecord="unparsed"
    )
    is_known_code = coalesce(col("eventrootcode").isin(ROOT_CODES), lit(False))
    outcome = (
        when(
            isnotnull("unparsed") | isnull("globaleventid") | isnull("dateadded"),
            "bad_record",
        )
        .when(date_from_number("sqldate").isNull(), "bad_date")
        .when(~is_known_code, "bad_code")
        .when(~is_valid_coordinate("actiongeo_lat", "actiongeo_long"), "bad_position")
        .otherwise(ACCEPTED)
    )
    return _replace_in_string_columns(
        reader.csv(export_dir), r"\A\\(\\+N)\z", "$1"
    ).withColumn("outcome", outcome)


def escape_for_export(events: DataFrame) -> DataFrame:
    """Escape strings for writing with ``EVENT_EXPORT_OPTIONS`` so that none is read back as null."""
    return _replace_in_string_columns(events, r"\A\\+N\z", r"\\$0")


def _replace_in_string_columns(
    events: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [
        name for name, data_type in WORLD_EVENTS.columns.items() if data_type == STRING
    ]
    return events.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )
