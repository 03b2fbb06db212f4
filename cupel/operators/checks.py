"""Building blocks for data quality checks. Each check returns the failing rows, or no rows for clean data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from cupel.functions.dates import is_eight_digit_number
from cupel.functions.keys import loose_key
from cupel.functions.measures import is_inconsistent
from cupel.functions.text import TrimMode, is_padded
from cupel.operators.joins import Lookup, join_all
from cupel.storage.scratch import materialize


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. A null condition does not flag a row, but another condition still can."""
    return reduce(or_, conditions)


def is_out_of_order(earlier_col: str, later_cols: Sequence[str]) -> Column:
    """Check whether ``earlier_col`` is greater than any of ``later_cols``."""
    return any_of(col(earlier_col) > col(name) for name in later_cols)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], include_null: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``row_count``. ``include_null`` also reports null keys that occur once."""
    violations = [
        col("row_count") > 1,
        *(col(key).isNull() for key in keys if include_null),
    ]
    return (
        df.groupBy(*keys).agg(count("*").alias("row_count")).where(any_of(violations))
    )


def find_untrimmed_values(
    df: DataFrame, columns: Sequence[str], sides: TrimMode = "both"
) -> DataFrame:
    """Return the rows where any of ``columns`` has untrimmed spaces on the given ``sides``."""
    return df.where(any_of(is_padded(col(name), sides) for name in columns))


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of values in ``columns``, including nulls."""
    return df.select(*columns).distinct()


def find_out_of_range(
    df: DataFrame,
    column: str,
    low: Any = None,
    high: Any = None,
    include_null: bool = False,
) -> DataFrame:
    """Return the rows whose value is outside the inclusive bounds. Either bound may be omitted."""
    value = col(column)
    is_out_of_range = (value < lit(low)) | (value > lit(high))
    return df.where(
        is_out_of_range | value.isNull() if include_null else is_out_of_range
    )


def find_out_of_order(
    df: DataFrame, earlier_col: str, later_cols: Sequence[str]
) -> DataFrame:
    """Return the rows where ``earlier_col`` is greater than any of ``later_cols``."""
    return df.where(is_out_of_order(earlier_col, later_cols))


def find_invalid_int_dates(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``yyyyMMdd`` integer is not a positive eight-digit number. Nulls are not flagged."""
    return df.where(~is_eight_digit_number(col(column)))


def find_inconsistent_measures(
    df: DataFrame, total: str, quantity: str, price: str
) -> DataFrame:
    """Return the rows that violate ``total = quantity * price``, where all three must be positive."""
    return df.where(is_inconsistent(col(total), col(quantity), col(price)))


def mark_orphans(
    child: DataFrame, parents: Mapping[str, DataFrame], loose: bool = False
) -> DataFrame:
    """Add a ``<key>_is_orphan`` flag per foreign key, true if it is null or missing from its single-column parent.

    Parents are joined only to the child's distinct keys, which are computed in one pass for all columns. Usually few
    keys are missing, so Spark can broadcast them and avoid shuffling the child.
    """
    key_exprs = {key: loose_key(col(key)) if loose else col(key) for key in parents}
    child_keys = (
        child.withColumns(key_exprs)
        .groupingSets([[key] for key in parents], *parents)
        .agg(count("*"))
    )
    child_keys = (
        materialize(child_keys.select(*parents)) if len(parents) > 1 else child_keys
    )
    lookups, flags = [], {}
    for key, parent in parents.items():
        flag_col = f"{key}_is_orphan"
        parent_keys = parent.toDF(key).select(key_exprs[key].alias(key)).distinct()
        # Avoid an anti join: Spark would push it below the aggregation and send all rows of a hot key to one task.
        joined = (
            child_keys.select(key)
            .dropna()
            .join(parent_keys.withColumn("_is_known", lit(True)), key, "left")
        )
        missing_keys = joined.where("_is_known IS NULL").select(key)
        lookups.append(
            Lookup(
                missing_keys.withColumn(flag_col, lit(True)),
                [key],
                loose=loose,
                reduced=True,
            )
        )
        flags[flag_col] = col(key).isNull() | col(flag_col).isNotNull()
    return join_all(child, *lookups).withColumns(flags)


def orphans(
    child: DataFrame,
    key: str,
    parent: DataFrame,
    parent_key: str,
    null_aware: bool = False,
    loose: bool = False,
) -> DataFrame:
    """Return the rows of ``child`` whose foreign key has no match in ``parent``.

    By default a null key is an orphan. With ``null_aware``, nulls follow SQL ``NOT IN`` semantics: a null
    key is an orphan only if the parent is empty, and any null parent key makes the result empty. Spark would
    broadcast the whole parent for ``NOT IN``, so this uses a single-row aggregate instead.
    If ``mark_orphans`` has already flagged the child, the existing flag is reused.
    """
    parent_keys = parent.select(parent_key)
    flag_col = f"{key}_is_orphan"
    flagged = (
        child
        if flag_col in child.columns
        else mark_orphans(child, {key: parent_keys}, loose)
    )
    unmatched = flagged.where(flag_col).drop(
        *(name for name in flagged.columns if name.endswith("_is_orphan"))
    )
    if not null_aware:
        return unmatched
    parent_has_null = parent_keys.agg(bool_or(col(parent_key).isNull())).scalar()
    parent_is_empty = parent_has_null.isNull()
    return unmatched.where(parent_is_empty | (~parent_has_null & col(key).isNotNull()))


def preview_repairs(
    invalid_df: DataFrame, columns: Sequence[str], repairs: Mapping[str, Column]
) -> DataFrame:
    """Return each distinct combination of ``columns`` with its repaired values; replaced inputs become ``old_*``."""
    before = [
        col(name).alias(f"old_{name}" if name in repairs else name) for name in columns
    ]
    after = [repair.alias(name) for name, repair in repairs.items()]
    return get_distinct_values(invalid_df, columns).select(*before, *after)


def reconcile_counts(
    source: DataFrame, target: DataFrame, key: str, expected_col: str, actual_col: str
) -> DataFrame:
    """Join two tables of counts on ``key`` and return the rows where the counts differ."""
    return source.join(target, key, "full").where(
        ~col(expected_col).eqNullSafe(col(actual_col))
    )
