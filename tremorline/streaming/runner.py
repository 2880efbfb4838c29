"""Run a streaming job on a landing directory, or replay a stored table's history through it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tremorline.schemas import API_RESPONSES, LONG, WORLD_EVENTS, TableSpec
from tremorline.storage.warehouse import Warehouse
from tremorline.storage.workspace import create_work_dir

# Arrival timestamp column for each feed.
ARRIVAL_TIME_COLUMNS = {WORLD_EVENTS: "dateadded", API_RESPONSES: "fetched_at"}

FILES_PER_BATCH = 1_000


def with_batch_partition(spec: TableSpec) -> TableSpec:
    """Return the spec with a ``batch_id`` subpartition, so a retried micro-batch overwrites its own output."""
    return TableSpec(
        spec.name, {**spec.columns, "batch_id": LONG}, (*spec.partition_by, "batch_id")
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, with the input warehouse holding the watch lists and the output warehouse."""

    rows: DataFrame
    number: int
    inputs: Warehouse
    warehouse: Warehouse

    def add_to(self, spec: TableSpec, df: DataFrame) -> None:
        """Write ``df`` to a ``with_batch_partition`` table, overwriting this batch's partitions."""
        output_df = df.withColumn("batch_id", lit(self.number)).select(*spec.columns)
        self.warehouse.open(spec).overwrite_partitions(output_df)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of a feed to its target tables.

    ``narrow`` filters rows and selects columns. It runs on the streaming DataFrame so it is pushed down to the file
    scan; a filter inside ``apply`` would run only after every column of every row has been read.
    """

    name: str
    feed: TableSpec
    tables: tuple[TableSpec, ...]
    narrow: Callable[[DataFrame], DataFrame]
    apply: Callable[[MicroBatch], None]

    def start(
        self,
        landing_dir: str,
        inputs: Warehouse,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start a query that processes the Parquet files added to ``landing_dir`` since the last run.

        With a ``trigger_interval`` such as "5 minutes", it keeps polling; otherwise it stops after the available files.
        The checkpoint is stored in the warehouse alongside the target tables.
        """
        for spec in self.tables:
            warehouse.open(spec).create()
        reader = warehouse.spark.readStream.schema(self.feed.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return (
            self.narrow(reader.parquet(landing_dir))
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    MicroBatch(batch_df, batch_id, inputs, warehouse)
                )
            )
            .option(
                "checkpointLocation", (warehouse.root / "_streams" / self.name).path
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def replay(
        self, inputs: Warehouse, warehouse: Warehouse, num_chunks: int = 3
    ) -> None:
        """Replay the entire stored feed through the job in arrival order, writing to a new warehouse.

        The feed's time range is split into ``num_chunks``. After each chunk, the stream resumes and runs to completion.
        """
        feed_df = inputs.read(self.feed)
        arrival_ts = unix_seconds(ARRIVAL_TIME_COLUMNS[self.feed])
        min_ts, max_ts = feed_df.agg(
            zeroifnull(F.min(arrival_ts)), zeroifnull(F.max(arrival_ts))
        ).first()
        chunk_seconds = (max_ts - min_ts) // num_chunks + 1
        landing_dir = create_work_dir(warehouse.spark, "arrivals").path
        for start_ts in range(min_ts, max_ts + 1, chunk_seconds):
            feed_df.filter(
                arrival_ts.between(start_ts, start_ts + chunk_seconds - 1)
            ).write.mode("append").parquet(landing_dir)
            self.start(landing_dir, inputs, warehouse).awaitTermination()
