"""Order fact table: one row per order, with its customer, size, value and fulfilment status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from cupel.functions.measures import total
from cupel.operators.joins import join
from cupel.operators.skew import detect_hot_keys
from cupel.storage.scratch import materialize


def fact_orders(sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Aggregate cleaned order lines by order number. Duplicate dimension rows do not cause join fan-out.

    Each order is assigned to the most frequent customer on its lines, using that customer's lowest surrogate key.
    An order is complete once every line has shipped.
    """
    orders = materialize(_aggregate_all_orders(sales.dropna(subset="sls_ord_num")))
    customer_keys = materialize(
        dim_customers.groupBy("customer_id").agg(
            F.min("customer_key").alias("customer_key")
        )
    )
    return join(orders, customer_keys, ["customer_id"]).selectExpr(
        "order_number",
        "customer_id",
        "customer_key",
        *orders.columns[2:],
        "completed_date <= due_date AS on_time",
    )


def _aggregate_all_orders(lines: DataFrame) -> DataFrame:
    """Repartition by order before aggregating, since map-side aggregation would use memory without reducing the shuffle.

    Only hot keys (orders too large for one partition) are aggregated map-side, so orders of any size are supported.
    """
    order_hash = xxhash64("sls_ord_num")
    hot_keys = list(detect_hot_keys([lines.select(order_hash.alias("order"))])["order"])
    # Pin the partition count: AQE would coalesce by compressed size, which is a poor estimate of aggregation memory.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unskewed = _aggregate_order_lines(
        lines.where(~order_hash.isin(hot_keys)).repartition(
            num_partitions, "sls_ord_num"
        )
    )
    return (
        unskewed.union(_aggregate_order_lines(lines.where(order_hash.isin(hot_keys))))
        if hot_keys
        else unskewed
    )


def _aggregate_order_lines(lines: DataFrame) -> DataFrame:
    """Aggregate each order's lines per customer and per product, then roll the partial aggregates up by order."""
    by_customer = col("by_customer")
    exploded = lines.withColumn("by_customer", explode(array(lit(True), lit(False))))
    partials = exploded.withColumns(
        {
            "sls_cust_id": when(by_customer, col("sls_cust_id")),
            "sls_prd_key": when(~by_customer, col("sls_prd_key")),
        }
    )
    partials = partials.groupBy(
        "sls_ord_num", "by_customer", "sls_cust_id", "sls_prd_key"
    ).agg(
        when(
            by_customer,
            struct(
                count("*").alias("lines"),
                count("sls_ship_dt").alias("shipped"),
                F.sum("sls_quantity").alias("quantity"),
                F.sum("sls_sales").alias("amount"),
                F.min("sls_order_dt").alias("ordered"),
                F.max("sls_due_dt").alias("due"),
                F.max("sls_ship_dt").alias("last_shipped"),
            ),
        ).alias("own")
    )
    customer_sort_key = when(
        col("sls_cust_id").isNotNull(), struct(-col("own.lines"), "sls_cust_id")
    )
    return partials.groupBy(col("sls_ord_num").alias("order_number")).agg(
        F.min(customer_sort_key)["sls_cust_id"].alias("customer_id"),
        F.min("own.ordered").alias("order_date"),
        F.max("own.due").alias("due_date"),
        when(
            F.sum("own.shipped") == F.sum("own.lines"), F.max("own.last_shipped")
        ).alias("completed_date"),
        F.sum("own.lines").alias("line_count"),
        F.sum("own.shipped").alias("shipped_lines"),
        count("sls_prd_key").alias("product_count"),
        total("own.quantity").alias("quantity"),
        total("own.amount").alias("sales_amount"),
    )
