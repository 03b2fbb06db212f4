"""Shipping reports on pre-aggregated sales. Lines are counted per day first to bound window partition sizes."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from cupel.functions.measures import safe_divide, total
from cupel.operators.quantiles import value_at_quantile, with_cumulative_counts
from cupel.reports.sales import order_month


def shipping_performance(sales: DataFrame) -> DataFrame:
    """Compute exact shipping time statistics and late shipment counts per country and order month.

    A line counts as shipped if its shipping date is on or after its order date.
    """
    line_count = col("line_count")
    is_shipped = col("shipping_date") >= col("order_date")
    days_to_ship = when(is_shipped, datediff("shipping_date", "order_date"))
    histogram = (
        sales.dropna(subset=["order_date"])
        .groupBy("country", order_month().alias("month"), days_to_ship.alias("days"))
        .agg(
            F.sum(line_count).alias("lines"),
            total(when(is_shipped, line_count)).alias("shipped"),
            total(
                when(is_shipped & (col("shipping_date") > col("due_date")), line_count)
            ).alias("late"),
        )
    )
    group_columns = ["country", "month"]
    return (
        with_cumulative_counts(histogram, group_columns, "days", "shipped")
        .groupBy(*group_columns)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("shipped").alias("shipped_lines"),
            F.sum("late").alias("late_lines"),
            safe_divide(F.sum(col("days") * col("shipped")), F.sum("shipped")).alias(
                "mean_days"
            ),
            value_at_quantile(Fraction(1, 2), "days").alias("median_days"),
            value_at_quantile(Fraction(95, 100), "days").alias("p95_days"),
        )
    )


def open_order_backlog(sales: DataFrame, today: date) -> DataFrame:
    """Compute open line counts, open amounts and overdue line counts per category and day before ``today``.

    Instead of being exploded into one row per open day, each line emits up to three events (ordered, overdue,
    shipped). A running sum over each category's daily deltas gives the backlog.
    """
    order_lines = sales.selectExpr(
        "category",
        "order_date AS opens",
        f"least(shipping_date, DATE '{today}') AS closes",
        "nvl2(due_date, greatest(order_date, date_add(due_date, 1)), NULL) AS overdue_from",
        "sales_amount",
        "line_count",
    )
    intervals = order_lines.groupBy("category", "opens", "closes", "overdue_from").agg(
        F.sum("line_count").alias("lines"), total("sales_amount").alias("amount")
    )
    intervals = intervals.where("opens < closes").withColumn(
        "overdue", expr("IF(overdue_from < closes, lines, 0)")
    )
    measures = ("open_lines", "open_amount", "overdue_lines")
    events = intervals.selectExpr(
        "category",
        "stack(3, opens, lines, amount, 0L, overdue_from, 0L, 0L, overdue, closes, -lines, -amount, -overdue)"
        f" AS (day, {', '.join(measures)})",
    )
    deltas = (
        events.where(col("day") < today)
        .groupBy("category", "day")
        .agg(*(F.sum(c).alias(c) for c in measures))
    )

    day_window = Window.partitionBy("category").orderBy("day")
    duration_days = datediff(coalesce(lead("day").over(day_window), lit(today)), "day")
    backlog = deltas.withColumns(
        {name: F.sum(name).over(day_window) for name in measures}
        | {"lasts": duration_days}
    )
    daily = backlog.where("open_lines > 0").withColumn(
        "offset", explode(sequence(lit(0), col("lasts") - 1))
    )
    return daily.select(
        "category", date_add("day", "offset").alias("snapshot_date"), *measures
    )
