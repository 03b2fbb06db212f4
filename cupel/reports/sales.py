"""Sales reports on pre-aggregated sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    trunc,
    when,
    xxhash64,
    year,
)

from cupel.functions.measures import safe_divide, total
from cupel.plans.gold import SUMMARY_GROUP_COLUMNS, with_order_year

TOP_PRODUCTS = 10

_GROUPING_BITS = {
    name: 1 << index for index, name in enumerate(reversed(SUMMARY_GROUP_COLUMNS))
}
_NUM_GROUPING_SETS = 1 << len(SUMMARY_GROUP_COLUMNS)


def sales_cube(sales: DataFrame) -> DataFrame:
    """Cube sales totals and exact distinct order and customer counts by year, country and category.

    ``rolled_up`` is a grouping ID with one bit per rolled-up column: 4 for the year, 2 for the country and 1 for
    the category.

    ``cube`` with two distinct counts would shuffle each line up to 24 times. Instead, each order and customer
    is reduced to one row per cube cell it occurs in, which is bounded by the size of the report. Each is then
    counted only in its first cell within a subtotal, which makes the distinct counts additive.
    """
    stacked = with_order_year(sales).selectExpr(
        *SUMMARY_GROUP_COLUMNS,
        "stack(2, order_number, bigint(NULL), line_count, sales_amount, NULL, customer_id, 0L, NULL)"
        " AS (order_number, customer_id, line_count, sales_amount)",
    )
    id_columns = {"order_number": "order_count", "customer_id": "customer_count"}
    sums = [
        total("line_count").alias("line_count"),
        total("sales_amount").alias("sales_amount"),
    ]
    # Order numbers share a prefix, so sorting is much faster with their hash as the leading key.
    per_id = (
        stacked.groupBy(*id_columns, *SUMMARY_GROUP_COLUMNS)
        .agg(*sums)
        .withColumn("hash", xxhash64(*id_columns))
    )
    flagged = per_id.withColumn(
        "is_first", array(*_first_in_subtotals(Window.partitionBy("hash", *id_columns)))
    )

    def count_ids(name: str) -> Column:
        return array(
            *(
                count_if(col(name).isNotNull() & col("is_first")[i])
                for i in range(_NUM_GROUPING_SETS)
            )
        )

    cells = flagged.groupBy(*SUMMARY_GROUP_COLUMNS).agg(
        *sums, *(count_ids(name).alias(name) for name in id_columns)
    )
    expanded = cells.withColumn(
        "rolled_up", explode(lit(list(range(_NUM_GROUPING_SETS))))
    ).withColumns(
        {
            name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
            for name, bit in _GROUPING_BITS.items()
        }
    )
    distinct_counts = (
        F.sum(get(name, "rolled_up")).alias(count_name)
        for name, count_name in id_columns.items()
    )
    return expanded.groupBy("rolled_up", *SUMMARY_GROUP_COLUMNS).agg(
        *sums, *distinct_counts
    )


def _first_in_subtotals(window: WindowSpec) -> list[Column]:
    """Return one flag per grouping ID (``rolled_up``) that marks the first cell within each subtotal.

    Every subset of three columns is a prefix of one of their rotations, so three sorts cover all eight grouping sets.
    """
    first_flags = {}
    for rotation in range(len(SUMMARY_GROUP_COLUMNS)):
        sort_columns = (
            SUMMARY_GROUP_COLUMNS[rotation:] + SUMMARY_GROUP_COLUMNS[:rotation]
        )
        ordered_window, grouping_id = (
            window.orderBy(*sort_columns),
            _NUM_GROUPING_SETS - 1,
        )
        is_first = row_number().over(ordered_window) == 1
        first_flags.setdefault(grouping_id, is_first)
        for name in sort_columns:
            grouping_id -= _GROUPING_BITS[name]
            is_first |= ~lag(name).over(ordered_window).eqNullSafe(col(name))
            first_flags.setdefault(grouping_id, is_first)
    return [first_flags[grouping_id] for grouping_id in range(_NUM_GROUPING_SETS)]


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales per category, with year-to-date totals and year-over-year growth."""
    month_window = Window.partitionBy("category").orderBy("month")
    monthly_sales = (
        sales.dropna(subset=["order_date"])
        .groupBy("category", order_month().alias("month"))
        .agg(total("sales_amount").alias("sales_amount"))
    )
    fill_end = coalesce(add_months(lead("month").over(month_window), -1), "month")
    all_months = monthly_sales.withColumn(
        "covered", sequence("month", fill_end, expr("INTERVAL 1 MONTH"))
    ).select("category", posexplode("covered").alias("gap", "month"), "sales_amount")
    gap_filled = all_months.selectExpr(
        "category", "month", "IF(gap = 0, sales_amount, 0) AS sales_amount"
    )

    ytd_window = Window.partitionBy("category", year("month")).orderBy("month")
    trend = gap_filled.withColumns(
        {
            "year_to_date": F.sum("sales_amount").over(ytd_window),
            "prior_year_amount": lag("sales_amount", 12).over(month_window),
        }
    )
    prior_year_amount = col("prior_year_amount")
    return trend.withColumn(
        "growth",
        safe_divide(col("sales_amount") - prior_year_amount, prior_year_amount),
    )


def top_products(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Rank the top products by revenue per country and year. Each partition shuffles only its local top N."""
    valid_sales = with_order_year(
        sales.dropna(subset=["product_number", "order_date", "sales_amount"])
    )
    totals = valid_sales.groupBy("country", "order_year", "product_number").agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("line_count").alias("line_count"),
    )
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        desc("sales_amount"), "product_number"
    )
    ranked = totals.withColumn("position", row_number().over(rank_window)).where(
        col("position") <= top_n
    )
    return ranked.select(
        "country",
        "order_year",
        "position",
        "product_number",
        "sales_amount",
        "line_count",
    )


def order_month() -> Column:
    """Return the order date truncated to the first day of its month."""
    return trunc("order_date", "month")
