"""Reconcile order line counts and revenue across the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, year

from cupel.functions.dates import parse_int_date
from cupel.functions.measures import total
from cupel.operators.checks import any_of
from cupel.operators.columns import union_all
from cupel.plans.gold import with_order_year
from cupel.plans.silver import sales_repair_expressions


def reconcile_layers(raw_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare the totals of raw sales, repaired sales and pre-aggregated ``sales`` by order year.

    Silver differs from bronze because of repairs, and gold from silver because of join fan-out.
    ``unlinked_amount`` is the revenue excluded from reports that require both a customer and a product match.
    """
    repairs = sales_repair_expressions()
    is_repaired = any_of(
        ~col(name).eqNullSafe(repair) for name, repair in repairs.items()
    )
    bronze_silver_totals = raw_sales.groupBy(
        year(parse_int_date(col("sls_order_dt"))).alias("order_year")
    ).agg(
        count("*").alias("bronze_lines"),
        F.sum("sls_sales").alias("bronze_amount"),
        count_if(is_repaired).alias("repaired_lines"),
        F.sum(repairs["sls_sales"]).alias("silver_amount"),
    )
    is_unmatched = col("customer_id").isNull() | col("product_number").isNull()
    gold_totals = (
        with_order_year(sales)
        .groupBy("order_year")
        .agg(
            F.sum("line_count").alias("gold_lines"),
            F.sum("sales_amount").alias("gold_amount"),
            F.sum(when(is_unmatched, col("sales_amount"))).alias("unlinked_amount"),
        )
    )
    combined = union_all([bronze_silver_totals, gold_totals])
    return combined.groupBy("order_year").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )
