"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from cupel.session import changed_settings
from cupel.storage.files import OwnFolder
from cupel.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, folder: OwnFolder | None = None) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and clean up the shuffle files, which are no longer needed."""
    with changed_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF_KEY: "true"}):
        return materialize(rows, folder)


def arrow_storage(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path for use inside a task."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def add_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``name=(F.min, column)``, or with ``F.max`` or ``F.sum``.

    To handle skew, groups are salted by a hash of the ``salt_by`` column, so only a group's partial aggregates are
    shuffled to a single partition. The keys must not be null.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [*keys, "_salt"], "left").drop("_salt")
