"""Change data capture between two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, struct, when


def compute_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``; ``key`` must be unique in each.

    Inserts and updates carry the new values, and deletes the old ones. Updates also list their ``changed_columns``.
    """
    columns = [name for name in old_df.columns if name != key]
    before, after = col("_old"), col("_new")
    joined = old_df.select(key, struct(*columns).alias("_old")).join(
        new_df.select(key, struct(*columns).alias("_new")), key, "full"
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = concat_ws(
        ",", *(when(~before[name].eqNullSafe(after[name]), name) for name in columns)
    )
    values = coalesce(after, before)
    return joined.where(~before.eqNullSafe(after)).select(
        key,
        *(values[name].alias(name) for name in columns),
        change_type.alias("change"),
        when(change_type == "update", changed_columns).alias("changed_columns"),
    )
