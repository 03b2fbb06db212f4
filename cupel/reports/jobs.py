"""Report jobs that run against a snapshot directory or a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.inputs import Source, open_inputs
from cupel.reports import customers, fulfilment, products, sales


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, orders and customers for every combination of year, country and category."""
    return sales.sales_cube(
        open_inputs(spark, source).sales("customer_id", "country", "category")
    )


def monthly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly sales per category, with year-to-date totals and year-over-year growth."""
    return sales.monthly_trend(open_inputs(spark, source).sales("category"))


def top_products_by_market(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten products by revenue per country and year."""
    return sales.top_products(
        open_inputs(spark, source).sales("country", "product_number")
    )


def fact_sales_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Add cost and margin to each order line, using the product version valid on its order date."""
    silver = open_inputs(spark, source).silver
    return products.with_cost_and_margin(silver.sales, silver.products)


def product_margin_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate margin per product and year, using costs as of each order date."""
    return products.yearly_margins(fact_sales_as_of(spark, source))


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign products to ABC classes covering the top 80%, next 15% and last 5% of revenue."""
    return products.classify_products_abc(
        open_inputs(spark, source).sales("product_number")
    )


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find itemsets of two to four products that appear in at least twenty orders, with their lift."""
    return products.frequent_product_sets(open_inputs(spark, source).bronze.sales)


def customer_value_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's recency, order count and total spend, with RFM scores from 1 to 5."""
    inputs = open_inputs(spark, source)
    return customers.compute_rfm_scores(inputs.silver, inputs.today)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(open_inputs(spark, source).silver)


def shipping_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute shipping times and late shipment counts per country and order month."""
    return fulfilment.shipping_performance(open_inputs(spark, source).sales("country"))


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute and store the daily backlog of unshipped order lines per category."""
    inputs = open_inputs(spark, source)
    backlog = fulfilment.open_order_backlog(inputs.sales("category"), inputs.today)
    return inputs.store("gold", "open_order_backlog", backlog)
