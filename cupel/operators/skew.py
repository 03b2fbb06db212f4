"""Skew detection: find join keys with too many rows for one shuffle partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    when,
)

from cupel.operators.columns import union_all

# Each salt bucket is a quarter of an average partition, so that hash partitioning distributes the buckets evenly.
_SALT_BUCKETS_PER_PARTITION = 4
# Sample all of the first rows in each input partition, then every Nth row. The stride is prime to avoid
# aliasing with periodic patterns in the data.
_ROWS_COUNTED_IN_FULL, _THINNING = 4096, 127
# Minimum sampled rows per salt bucket. Below this, replicating the other side of the join is not worth the cost.
_MIN_SALT_BUCKET_SIZE = 32


def detect_hot_keys(inputs: Sequence[DataFrame]) -> dict[str, dict[int, int]]:
    """Return, for each column of ``inputs``, a mapping from its hot keys to their number of salt buckets.

    The columns must contain key hashes and have distinct names. Each input is scanned once, all in a single job. The
    result has at most four entries per column and shuffle partition, regardless of data size. It is estimated from a
    sample, but only affects partitioning: a bad estimate never changes a join's result.
    """
    max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        inputs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = union_all(
        _weighted_sample(df).unpivot("_weight", df.columns, "name", "key")
        for df in inputs
    )
    counts = sample.groupingSets([["name", "key"], ["name"]], "name", "key").agg(
        F.sum("_weight").alias("rows"), count("*").alias("counted")
    )
    rank = row_number().over(Window.partitionBy("name").orderBy(desc("rows"), "key"))
    frequent_keys = counts.where(
        col("counted") >= 2 * _MIN_SALT_BUCKET_SIZE
    ).withColumn("place", rank)
    top_counts = frequent_keys.where(col("place") <= max_buckets + 1).collect()

    totals = {row.name: row.rows for row in top_counts if row.key is None}
    hot_keys: dict[str, dict[int, int]] = {
        name: {} for df in inputs for name in df.columns
    }
    for row in top_counts:
        num_buckets = min(
            round(max_buckets * row.rows / totals[row.name]),
            row.counted // _MIN_SALT_BUCKET_SIZE,
        )
        if row.key is not None and num_buckets > 1:
            hot_keys[row.name][row.key] = num_buckets
    return hot_keys


def _weighted_sample(df: DataFrame) -> DataFrame:
    indexed = df.withColumn("_place", monotonically_increasing_id())
    in_partition_head = col("_place") % (1 << 33) < _ROWS_COUNTED_IN_FULL
    weight = when(in_partition_head, 1).when(col("_place") % _THINNING == 0, _THINNING)
    return indexed.withColumn("_weight", weight).dropna(subset="_weight")
