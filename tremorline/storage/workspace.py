"""Checkpointing and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import re
import tempfile
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tremorline.storage.folders import StoragePath, TempDirectory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_checkpoint_dirs: weakref.WeakKeyDictionary[DataFrame, TempDirectory] = (
    weakref.WeakKeyDictionary()
)
_active_checkpoint_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "open_records", default=()
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_work_dir(spark: SparkSession, label: str) -> TempDirectory:
    """Create a subdirectory of the shared directory, kept until application exit because results are read lazily."""
    work_dir = TempDirectory(
        StoragePath(spark, shared_folder(spark)), f"tremorline-{label}"
    )
    work_dir.remove_at_exit()
    return work_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows as Parquet in the shared directory and read them back.

    Like a native checkpoint, this truncates the lineage. It also gives the optimizer accurate size statistics, so
    it broadcasts the result only if it is small and can split skewed partitions in joins with it.
    """
    spark = rows.sparkSession
    checkpoint_dir = create_work_dir(spark, "step")
    rows.write.parquet((checkpoint_dir / "rows").path)
    checkpoint = spark.read.schema(rows.schema).parquet((checkpoint_dir / "rows").path)
    _checkpoint_dirs[checkpoint] = checkpoint_dir
    for scope in _active_checkpoint_scopes.get():
        scope.append(checkpoint)
    return checkpoint


def release(*checkpoints: DataFrame) -> None:
    """Delete the files backing checkpoints from ``materialize``. No pending computation may depend on them."""
    for checkpoint in checkpoints:
        _checkpoint_dirs.pop(checkpoint).remove()


@contextmanager
def recorded_steps() -> Iterator[list[DataFrame]]:
    """Yield a list that, on exit, holds the unreleased checkpoints this thread created inside the context.

    A job cannot release checkpoints that its lazy result depends on. The caller can, after writing that result.
    """
    checkpoints = []
    token = _active_checkpoint_scopes.set(
        (*_active_checkpoint_scopes.get(), checkpoints)
    )
    try:
        yield checkpoints
    finally:
        _active_checkpoint_scopes.reset(token)
        checkpoints[:] = [
            checkpoint for checkpoint in checkpoints if checkpoint in _checkpoint_dirs
        ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for reuse across actions and unpersist them on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
