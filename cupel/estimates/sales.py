"""Approximate distinct counts and quantiles over pre-aggregated sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
)

from cupel.plans.gold import with_order_year
from cupel.reports.sales import order_month

# HyperLogLog with 2 ** 14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of buyers and orders per category and month."""
    sketches = sales.groupBy("category", order_month().alias("month")).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"),
        hll_sketch_agg("order_number", _HLL_LG_CONFIG_K).alias("orders"),
    )
    return sketches.dropna(subset=["month"])


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers and orders per category for each month, each year and ``all``."""
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_count"),
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate order value quantiles per country and year, without sorting the orders in each group."""
    group_keys = ["country", "order_year"]
    order_lines = with_order_year(
        sales.dropna(subset=["order_number", "order_date", "sales_amount"])
    )
    orders = order_lines.groupBy(*group_keys, "order_number").agg(
        F.sum("sales_amount").alias("value")
    )
    quantiles = percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy(*group_keys).agg(
        count("*").alias("order_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )
