"""Product reports: point-in-time margins, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
    when,
    year,
)

from cupel.functions.measures import compute_line_amount, safe_divide, total
from cupel.operators.columns import select_as
from cupel.operators.history import join_as_of
from cupel.operators.itemsets import find_frequent_itemsets
from cupel.operators.numbering import rank_with_running_total

# A product gets the first class for which higher-ranked products account for less than this percentage of revenue.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"

MIN_SHARED_ORDERS = 20
MAX_SET_SIZE = 4


def with_cost_and_margin(
    clean_sales: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Join each order line to the product version and cost valid on its order date, and compute its margin.

    In silver, a key's versions are contiguous and the last is open-ended. After excluding versions superseded
    on their start date, the latest version starting on or before the order date is therefore always valid.
    """
    order_lines = select_as(
        clean_sales,
        {
            "sls_ord_num": "order_number",
            "sls_prd_key": "product_number",
            "sls_order_dt": "order_date",
            "sls_sales": "sales_amount",
            "sls_quantity": "quantity",
        },
    )
    versions = select_as(
        clean_products.where("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"),
        {
            "prd_key": "product_number",
            "prd_id": "product_id",
            "prd_start_dt": "version_start",
            "prd_cost": "cost",
        },
    )
    tiebreakers = [desc_nulls_last("product_id"), desc("cost")]
    joined = join_as_of(
        order_lines,
        versions,
        "product_number",
        "order_date",
        "version_start",
        tiebreakers,
    )
    return joined.withColumn(
        "margin",
        col("sales_amount") - compute_line_amount(col("quantity"), col("cost")),
    )


def yearly_margins(sales_with_margin: DataFrame) -> DataFrame:
    """Aggregate ``with_cost_and_margin`` output per product and year. Null-margin lines are counted but not summed."""
    margin = col("margin")
    yearly_totals = (
        sales_with_margin.dropna(subset=["product_number", "order_date"])
        .groupBy("product_number", year("order_date").alias("order_year"))
        .agg(
            count(margin).alias("costed_lines"),
            count_if(margin.isNull()).alias("uncosted_lines"),
            total(when(margin.isNotNull(), col("sales_amount"))).alias("sales_amount"),
            total(margin).alias("margin"),
        )
    )
    return yearly_totals.withColumn(
        "margin_rate", safe_divide(margin, col("sales_amount"))
    )


def classify_products_abc(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue in pre-aggregated sales and assign ABC classes by cumulative share."""
    revenue = (
        sales.dropna(subset=["product_number"])
        .groupBy("product_number")
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )
    sort_order = [desc("sales_amount"), "product_number"]
    ranked = rank_with_running_total(
        revenue.where("sales_amount > 0"), sort_order, "sales_amount"
    )

    # Use decimals for an exact comparison: a bigint could overflow and a double could lose precision.
    scaled_prior_total = (col("running_total") - col("sales_amount")).cast(
        "decimal(20)"
    ) * 100
    grand_total = col("grand_total").cast("decimal(20)")
    class_exprs = [
        when(scaled_prior_total < grand_total * pct, name)
        for name, pct in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_number",
        "sales_amount",
        "position",
        try_divide("running_total", "grand_total").alias("cumulative_share"),
        coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def frequent_product_sets(
    sales: DataFrame, min_orders: int = MIN_SHARED_ORDERS, max_size: int = MAX_SET_SIZE
) -> DataFrame:
    """Find product itemsets that appear in at least ``min_orders`` orders, with their lift."""
    basket_items = (
        sales.where("sls_quantity > 0")
        .selectExpr("sls_ord_num AS basket", "sls_prd_key AS item")
        .dropna()
    )
    product_columns = [f"product_{index}" for index in range(1, max_size + 1)]
    return find_frequent_itemsets(basket_items, min_orders, max_size).toDF(
        *product_columns, "order_count", "lift"
    )
