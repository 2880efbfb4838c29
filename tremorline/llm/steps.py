"""Shared Spark helpers for the corpus operators: Arrow batch processing, checkpointing and joins on ``doc_id``."""

from __future__ import annotations

import ctypes
import io
import platform
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline.session import session_settings
from tremorline.storage.workspace import materialize, create_work_dir

# Caps a broadcast at about 100 MB, assuming a few numeric columns per row.
BROADCAST_ROWS = 2_000_000
# Keep batches small because each has several copies in memory: on-heap, off-heap and in Python.
ARROW_BATCH_BYTES = 4_000_000

_PARTITIONS_PER_NARROW_FILE = 16
_prepared_contexts = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size and ship this package to the Python workers once per application."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    package_dir = Path(__file__).parent.parent
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = create_work_dir(spark, "code") / f"{package_dir.name}-workers.zip"
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _prepared_contexts.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of columns or lists of row dicts."""
    prepare_workers(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        _release_unused_memory()
        for result in func(batches):
            build_batch = (
                pa.RecordBatch.from_pydict
                if isinstance(result, dict)
                else pa.RecordBatch.from_pylist
            )
            yield build_batch(result, schema=output_schema)
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def map_shards(
    rows: DataFrame,
    func: Callable[[int, Iterator[dict]], Iterable],
    schema: str,
    *sort_cols,
) -> DataFrame:
    """Group by the ``shard`` column and call ``func`` with each shard id and its rows, sorted by ``sort_cols``."""

    def process_partition(batches):
        for shard, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            yield from func(shard, group)

    return map_batches(
        rows.repartition("shard").sortWithinPartitions("shard", *sort_cols),
        process_partition,
        schema,
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, so each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage and clean up the upstream shuffle files, which retries no longer need."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def save_narrow(rows: DataFrame) -> DataFrame:
    """Run ``checkpoint_step`` with fewer partitions, for narrow tables of ids, counts and hashes.

    The shuffle partition count is sized for the much larger text data, so writing one file per task would fill
    shared storage with small files.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint_step(
        rows.repartition(shuffle_partitions // _PARTITIONS_PER_NARROW_FILE + 1)
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text")).where(
        col("doc_id").isNotNull()
    )


def join_by_id(docs: DataFrame, narrow_df: DataFrame, how: str) -> DataFrame:
    """Join documents on ``doc_id`` with a materialized table of fixed-width columns.

    The table is counted first and broadcast if it has at most ``BROADCAST_ROWS`` rows. Otherwise, both sides are
    shuffled on the join key.
    """
    return docs.join(
        broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df,
        "doc_id",
        how,
    )
