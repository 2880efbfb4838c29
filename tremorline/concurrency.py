"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` for each item in its own thread, which inherits the caller's job group and scheduler pool."""
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        # Wrapping once per item gives each thread its own copy of Spark's thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
