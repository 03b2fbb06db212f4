"""Spark session setup and session helpers shared by all jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full load generates more classes than the default 100-entry codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Joins to stored tables rely on AQE to split skewed partitions, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write accepted and rejected lines with concurrent writers to avoid sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. The library also works in any other session."""
    return (
        SparkSession.builder.appName("cupel")
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def hash_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily let AQE convert sort-merge joins to shuffled hash joins when one side's partitions are small."""
    threshold = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "64m"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": threshold}
    ):
        yield


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or 0 if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return max(int(number), 0) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as log entries, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small tables do not leave the cluster idle.

    Results preserve the order of ``items``. Each action inherits the caller's job group, tags and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_steps(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables in parallel using ``run_concurrently``."""
    return run_concurrently(spark, lambda step: step(), steps)


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    cached_func, lock = cache(func), Lock()

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
