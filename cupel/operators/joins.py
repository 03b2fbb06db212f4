"""Equi-joins that handle skewed join keys.

Spark chooses the join strategy. It knows a materialized table's true size, so it can broadcast the table or let
adaptive query execution (AQE) split skewed partitions on the left side. It can do neither for the direct output of a
window or aggregation, and it never splits the right side of a left join. For such tables, each hot key (including
null) is salted across as many partitions as it needs. Only rows that match a hot key are replicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cupel.functions.keys import loose_key
from cupel.operators.skew import detect_hot_keys
from cupel.session import (
    get_broadcast_threshold,
    create_local_dataframe,
    run_concurrently,
)
from cupel.storage.scratch import materialize

JoinType = Literal["left", "inner", "left_semi", "left_anti"]

_SALT_COLUMNS = (
    "_row_piece",
    "_row_copy",
    "_row_copies",
    "_table_piece",
    "_table_copy",
    "_table_copies",
)
# Approximate size of a dimension row in Parquet.
_WIDE_ROW_BYTES = 56


@dataclass(frozen=True)
class Lookup:
    """The right side of a join, with join keys that have the same names on both sides.

    ``where`` is an additional join condition on non-key columns. With ``loose``, string keys match ignoring
    case and trailing spaces. Null keys never match.

    ``stored`` marks a materialized table and leaves skew handling to Spark, which saves a pass over the left side.
    ``reduced`` does the same for a table that is usually much smaller than its input, such as a list of duplicate
    keys. It is materialized first, so that Spark knows its size before it starts to shuffle the left side.
    """

    table: DataFrame
    keys: Sequence[str]
    how: JoinType = "left"
    where: Column | None = None
    loose: bool = False
    reduced: bool = False
    stored: bool = False


def join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    reduced: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Join one table to ``df``. The result has the columns of ``df``, followed by the table's non-key columns."""
    return join_all(df, Lookup(table, keys, how, reduced=reduced, stored=stored))


def join_all(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join several lookups to ``df``, each on columns of ``df``. Hot keys for all joins are detected in one pass."""
    tables = run_concurrently(df.sparkSession, _prepare_lookup, lookups)
    left_keys, right_keys = [], []
    for i, (lookup, table) in enumerate(zip(lookups, tables, strict=True)):
        if lookup.reduced or lookup.stored:
            continue
        left_keys.append(_join_key_hash(lookup, table).alias(f"rows_{i}"))
        # Salting the right side is correct only if a left row's result does not depend on seeing all its matches.
        if lookup.how == "inner" or (lookup.how == "left" and lookup.where is None):
            right_keys.append(
                table.select(xxhash64(*_join_key_columns(lookup)).alias(f"table_{i}"))
            )
    hot_keys = detect_hot_keys([df.select(left_keys), *right_keys]) if left_keys else {}
    for i, (lookup, table) in enumerate(zip(lookups, tables, strict=True)):
        df = _join_lookup(
            df,
            lookup,
            table,
            hot_keys.get(f"rows_{i}", {}),
            hot_keys.get(f"table_{i}", {}),
        )
    return df


def join_wide(df: DataFrame, first: Lookup, second: Lookup) -> DataFrame:
    """Join two wide, materialized tables like ``join_all``, but avoid shuffling ``first``'s columns for most rows.

    If ``first`` is too large to broadcast, its most frequently used keys still fit. Rows with those keys are
    shuffled once, for ``second``, and then joined to ``first``. Only the remaining rows go through both shuffles.
    """
    max_rows = get_broadcast_threshold(df.sparkSession) // _WIDE_ROW_BYTES
    keys = list(first.keys)
    if not max_rows or first.table.count() <= max_rows:
        return join_all(df, first, second)
    counts = df.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("_uses"))
    hot_table = materialize(
        first.table.join(
            counts.orderBy(desc("_uses"), *keys).limit(max_rows).drop("_uses"), keys
        )
    )
    hot_df, cold_df = (
        join(df, hot_table.select(*keys), keys, how, stored=True)
        for how in ("left_semi", "left_anti")
    )
    hot_joined = join_all(
        hot_df, replace(second, stored=False), replace(first, table=hot_table)
    )
    return join_all(cold_df, first, second).unionByName(hot_joined)


def _join_key_columns(lookup: Lookup) -> dict[str, Column]:
    """Map each join key's right-side alias to its expression. The aliases keep self-joins unambiguous."""
    return {
        f"_table_{key}": loose_key(col(key)) if lookup.loose else col(key)
        for key in lookup.keys
    }


def _join_key_hash(lookup: Lookup, table: DataFrame) -> Column:
    """Hash the left side's join key, cast to the table's key types so that matching keys have equal hashes."""
    return xxhash64(
        *(
            expr.try_cast(table.schema[name].dataType)
            for name, expr in _join_key_columns(lookup).items()
        )
    )


def _prepare_lookup(lookup: Lookup) -> DataFrame:
    keys = _join_key_columns(lookup)
    table = lookup.table.withColumns(keys).drop(*lookup.keys).dropna(subset=list(keys))
    if (
        lookup.how in ("left_semi", "left_anti")
        and lookup.where is None
        and not lookup.stored
    ):
        table = table.select(*keys).distinct()
    return materialize(table) if lookup.reduced else table


def _join_lookup(
    df: DataFrame,
    lookup: Lookup,
    table: DataFrame,
    left_buckets: dict[int, int],
    right_buckets: dict[int, int],
) -> DataFrame:
    keys = _join_key_columns(lookup)
    conditions = [expr == col(name) for name, expr in keys.items()]
    if left_buckets or right_buckets:
        buckets = [
            (key, left_buckets.get(key, 1), right_buckets.get(key, 1))
            for key in left_buckets | right_buckets
        ]
        salt_df = create_local_dataframe(
            df.sparkSession,
            buckets,
            "_hot_key long, _row_pieces int, _table_pieces int",
        )
        df = _salt_hot_keys(df, _join_key_hash(lookup, table), salt_df, "row", "table")
        table = _salt_hot_keys(table, xxhash64(*keys), salt_df, "table", "row")
        conditions.append(
            F.expr("_row_piece = _table_copy AND _row_copy = _table_piece")
        )
    if lookup.where is not None:
        conditions.append(lookup.where)
    joined = df.join(table, conditions, lookup.how)
    if right_buckets and lookup.how == "left":
        # A replicated left row always has a match in some salt bucket, so drop replicas that hit an empty one.
        joined = joined.where("_row_copies = 1 OR _table_piece IS NOT NULL")
    return joined.drop(*keys, *_SALT_COLUMNS)


def _salt_hot_keys(
    df: DataFrame, key_hash: Column, salt_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each hot-key row to one salt bucket on its own side, and replicate it for each bucket on the other.

    The salt is derived from the input partition ID. This spreads even identical rows and, unlike a random
    salt, is deterministic across task retries. ``salt_df`` has only a few rows per shuffle partition.
    """
    num_buckets, num_copies = (
        coalesce(f"_{name}_pieces", lit(1)) for name in (side, other_side)
    )
    joined = df.join(broadcast(salt_df), key_hash == col("_hot_key"), "left")
    salted = joined.withColumns(
        {
            f"_{side}_piece": spark_partition_id() % num_buckets,
            f"_{side}_copies": num_copies,
        }
    )
    return salted.withColumn(
        f"_{side}_copy", explode(sequence(lit(0), num_copies - 1))
    ).drop(*salt_df.columns)
