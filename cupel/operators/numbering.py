"""Global sorting, row numbering and running totals without a single-partition window.

Rows to be numbered are range-partitioned and materialized once, because range bounds are sampled and may differ
between evaluations. Each partition then needs only an offset: the total of all preceding partitions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from cupel.operators.history import SortOrder
from cupel.storage.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID above them.
_ROW_INDEX_BITS = 33


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort like ``orderBy``, but allow rows with the same sort key to span several partitions."""
    return df.orderBy(*order_by, spark_partition_id())


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers ordered by ``order_by``, starting at ``first``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (row_offsets,) = _partition_prefix_sums(sorted_df, count("*"))
    return sorted_df.select(
        (get(row_offsets, "_range") + col("_place") + first).alias(output_col),
        *df.columns,
    )


def rank_with_running_total(
    df: DataFrame, order_by: SortOrder, amount_col: str
) -> DataFrame:
    """Add a 1-based ``position`` by ``order_by``, and an integer column's ``running_total`` and ``grand_total``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_offsets, amount_offsets = _partition_prefix_sums(
        sorted_df, count("*"), F.sum(amount_col)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        (get(row_offsets, "_range") + col("_place") + 1).alias("position"),
        (
            get(amount_offsets, "_range")
            + zeroifnull(F.sum(amount_col).over(running_window))
        ).alias("running_total"),
        element_at(amount_offsets, -1).alias("grand_total"),
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add the partition ID ``_range`` and row index ``_place``. The input partition breaks ties to avoid skew."""
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    sorted_df = partitioned_df.drop("_origin").sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    return materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_place": row_index})
    )


def _partition_prefix_sums(sorted_df: DataFrame, *aggregates: Column) -> list[Column]:
    """Return, for each aggregate, an array of its exclusive prefix sums by partition, ending with the grand total.

    Collects one row per shuffle partition to the driver.
    """
    totals = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_range").agg(*aggregates).collect()
    }
    ordered_totals = [
        totals.get(i, [0] * len(aggregates)) for i in range(max(totals, default=0) + 1)
    ]
    columns = []
    for values in zip(*ordered_totals, strict=True):
        offsets = [
            f"{value}L"
            for value in accumulate((value or 0 for value in values), initial=0)
        ]
        columns.append(expr(f"array({', '.join(offsets)})"))
    return columns
