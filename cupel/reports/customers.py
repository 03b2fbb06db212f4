"""Customer reports. These read silver to avoid join fan-out from duplicate ERP rows."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, trunc

from cupel.functions.dates import to_month_index
from cupel.layer import Layer
from cupel.operators.quantiles import exact_quantiles, value_counts
from cupel.storage.scratch import materialize

SCORE_LEVELS = 5

# SQL expression for the metric behind each score. Higher values mean better customers.
_RFM_METRICS = {
    "recency_score": "bigint(-recency_days)",
    "frequency_score": "order_count",
    "monetary_score": "sales_amount",
}


def summarize_customer_activity(silver: Layer, today: date) -> DataFrame:
    """Return each customer's order count, total spend and recency for orders before ``today``.

    Lines are aggregated per order first, which spreads a skewed catch-all account across all partitions.
    """
    order_lines = silver.sales.where(
        col("sls_ord_num").isNotNull() & (col("sls_order_dt") < today)
    )
    customer_totals = order_lines.groupBy(col("sls_cust_id").alias("customer_id")).agg(
        count_distinct("sls_ord_num").alias("order_count"),
        F.sum("sls_sales").alias("sales_amount"),
        F.min("sls_order_dt").alias("first_order"),
        F.max("sls_order_dt").alias("last_order"),
    )
    all_customers = silver.customers.selectExpr("cst_id AS customer_id").join(
        customer_totals, "customer_id", "left"
    )
    return all_customers.fillna(0, ["order_count", "sales_amount"]).withColumn(
        "recency_days", datediff(lit(today), "last_order")
    )


def compute_rfm_scores(silver: Layer, today: date) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5 by quintile.

    Ties share the lower score. To avoid a global ranking, scores are based on how many exact quintile
    boundaries a buyer exceeds, and only those twelve values are collected to the driver.
    """
    activity = materialize(summarize_customer_activity(silver, today))
    pairs = ", ".join(f"'{name}', {expr}" for name, expr in _RFM_METRICS.items())
    metrics = activity.where("order_count > 0").selectExpr(
        f"stack({len(_RFM_METRICS)}, {pairs}) AS (score, merit)"
    )
    probabilities = {
        f"bound_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    quintiles = exact_quantiles(
        value_counts(metrics, ["score"], "merit"), ["score"], "merit", probabilities
    )
    bounds = {row.score: row[1:] for row in quintiles.collect()}

    def build_score_expr(name: str) -> str:
        increments = "".join(
            f" + int({_RFM_METRICS[name]} > {bound})" for bound in bounds.get(name, ())
        )
        return f"IF(order_count > 0, 1{increments}, NULL) AS {name}"

    return activity.selectExpr("*", *map(build_score_expr, _RFM_METRICS))


def cohort_retention(silver: Layer) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first order month."""
    # Avoid a semi join: Spark would push it below the distinct and send all lines of a catch-all account to one task.
    active_months = (
        silver.sales.select(
            col("sls_cust_id").alias("cst_id"),
            trunc("sls_order_dt", "month").alias("month"),
        )
        .distinct()
        .dropna()
        .join(silver.customers.select("cst_id").distinct(), "cst_id")
    )
    # There is now one row per customer and month, so each window partition is bounded by the number of months.
    with_cohort = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("cst_id"))
    )
    months_since = to_month_index(col("month")) - to_month_index(col("cohort_month"))
    counts = with_cohort.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"))
    with_size = counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )
