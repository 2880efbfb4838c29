"""Query wrappers for the streaming jobs: each replays a stored feed into a sandbox and returns the result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tremorline.sources import services
from tremorline.storage.warehouse import Warehouse
from tremorline.streaming import events, responses
from tremorline.streaming.runner import StreamJob


def _replay_in_sandbox(job: StreamJob, spark: SparkSession, data_dir: str) -> Warehouse:
    inputs = Warehouse(spark, data_dir)
    sandbox = inputs.sandbox()
    job.replay(inputs, sandbox)
    return sandbox


def stream_conflict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged, deduplicated hotspot conflict events ingested from the stream."""
    return _replay_in_sandbox(events.CONFLICT_INGEST_JOB, spark, data_dir).read(
        events.STAGED_CONFLICTS
    )


def stream_hotspot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per hotspot over sliding six-hour windows of arrival time."""
    return (
        _replay_in_sandbox(events.HOTSPOT_WINDOWS_JOB, spark, data_dir)
        .read(events.HOTSPOT_WINDOWS)
        .drop("window_date")
    )


def stream_response_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per table, source and run date after routing the streamed responses."""
    sandbox = _replay_in_sandbox(responses.RESPONSE_LOADS_JOB, spark, data_dir)
    count_dfs = [
        sandbox.read(spec)
        .groupBy(
            lit(spec.name).alias("table_name"),
            (
                col("source")
                if "source" in spec.columns
                else lit(services.WEATHER_SOURCE)
            ).alias("source"),
            col(spec.partition_by[0]).alias("ds"),
        )
        .agg(count("*").alias("row_count"))
        for spec in responses.RESPONSE_LOADS_JOB.tables
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each series, upserted from the streamed responses."""
    return (
        _replay_in_sandbox(responses.LATEST_PRICES_JOB, spark, data_dir)
        .read(responses.LATEST_PRICES)
        .drop("bucket")
    )


def stream_alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notice for each new disaster alert and each increase in its level."""
    return _replay_in_sandbox(responses.ALERT_ESCALATIONS_JOB, spark, data_dir).read(
        responses.ALERT_NOTICES
    )


def stream_energy_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy records ingested from the stream, with superseded fallback rows removed."""
    return _replay_in_sandbox(responses.ENERGY_FALLBACK_JOB, spark, data_dir).read(
        responses.LIVE_ENERGY_DATA
    )
