"""Scratch space that outlives any executor: a folder of this run under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cupel.storage.files import Folder, OwnFolder

_run_scratch_folders: dict[str, OwnFolder] = {}
_step_folder: ContextVar[OwnFolder | None] = ContextVar("step_folder", default=None)
_lock = Lock()


def get_checkpoint_location(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location:
        return location
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a uniquely named folder in this run's scratch space, without creating it."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_scratch_folders:
            _run_scratch_folders[app_id] = OwnFolder(
                Folder(spark, get_checkpoint_location(spark)), "cupel"
            )
        return OwnFolder(_step_folder.get() or _run_scratch_folders[app_id], prefix)


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Results must be written to permanent storage before then."""
    folder = new_scratch_folder(spark, "step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch space, invalidating any DataFrames that read from it."""
    with _lock:
        folder = _run_scratch_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()


def materialize(df: DataFrame, folder: OwnFolder | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage and freezes non-deterministic results. Unlike an RDD checkpoint, Parquet
    preserves column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    location = (folder or new_scratch_folder(spark, "rows")).location
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
