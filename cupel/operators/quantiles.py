"""Exact per-group quantiles of integers, computed from value counts rather than sorted rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from cupel.functions.measures import integer_divide
from cupel.operators.checks import any_of

# Values are first counted in buckets of 2 ** _BUCKET_BITS consecutive integers.
_BUCKET_BITS = 16


def quantile_position(fraction: Fraction, size: Column) -> Column:
    """Return the quantile's 1-based position among ``size`` sorted values: ``ceil(fraction * size)``."""
    return integer_divide(
        size * fraction.numerator + (fraction.denominator - 1), fraction.denominator
    )


def with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each value's cumulative count within its sorted group as ``last_position``, and the ``group_size``.

    Uses one window partition per group, so the number of distinct values must be bounded.
    """
    window = Window.partitionBy(*group_cols)
    running = window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumns(
        {
            "last_position": F.sum(count_col).over(running),
            "group_size": F.sum(count_col).over(window),
        }
    )


def value_at_quantile(fraction: Fraction, value_col: str) -> Column:
    """Return an aggregate that selects the quantile's value from the output of ``with_cumulative_counts``."""
    reaches_quantile = col("last_position") >= quantile_position(
        fraction, col("group_size")
    )
    return F.min(when(reaches_quantile, col(value_col)))


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each value per group, excluding rows with a null in any of these columns."""
    return (
        df.dropna(subset=[*group_cols, value_col])
        .groupBy(*group_cols, value_col)
        .count()
    )


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Aggregate the output of ``value_counts`` into one row per group, with a column for each named quantile.

    Bucket-level counts identify the bucket that contains each quantile, and only those buckets are searched.
    This avoids sorting all of a group's values in one task, however large the group is.
    """
    bucket_keys = [*group_cols, "_band"]
    counts = counts.withColumn("_band", shiftright(value_col, _BUCKET_BITS))
    buckets = with_cumulative_counts(
        counts.groupBy(*bucket_keys).agg(F.sum("count").alias("count")),
        group_cols,
        "_band",
        "count",
    )
    offset = col("last_position") - col("count")
    contains_quantile = any_of(
        quantile_position(fraction, col("group_size")).between(
            offset + 1, col("last_position")
        )
        for fraction in fractions.values()
    )
    target_buckets = buckets.where(contains_quantile).select(
        *bucket_keys, offset.alias("_before"), "group_size"
    )

    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = counts.join(target_buckets, bucket_keys).withColumn(
        "last_position", col("_before") + F.sum("count").over(window)
    )
    return ranked.groupBy(*group_cols).agg(
        *(value_at_quantile(q, value_col).alias(name) for name, q in fractions.items())
    )
