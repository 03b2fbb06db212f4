"""Exploratory queries that inspect each join between the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel import schemas
from cupel.operators.checks import orphans
from cupel.plans import gold
from cupel.plans.inputs import Source, open_inputs


def versions_with_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Join category labels to all product versions, including historical ones."""
    silver = open_inputs(spark, source).silver
    return gold.with_categories(
        silver.products.drop(schemas.LOAD_TIME_COLUMN), silver.categories
    )


def customers_with_all_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Show customer attributes from all three sources, before the gold layer resolves gender conflicts."""
    customers = gold.integrate_customers(open_inputs(spark, source).silver)
    return customers.select("cst_id", "cst_key", "cst_gndr", "gen", "bdate", "cntry")


def natural_and_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Show each order line's natural keys alongside the surrogate keys that replace them in the fact table."""
    silver = open_inputs(spark, source).silver
    joined = gold.join_sales_to_dimensions(
        silver.sales, gold.build_dimensions(silver), "product_key", "customer_key"
    )
    return joined.select(
        "order_number", "sls_prd_key", "product_key", "sls_cust_id", "customer_key"
    )


def details_of_unknown_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleaned ERP customer details with no matching CRM customer, using null-aware (``NOT IN``) semantics."""
    silver = open_inputs(spark, source).silver
    details = silver.customer_details.drop(schemas.LOAD_TIME_COLUMN)
    return orphans(details, "cid", silver.customers, "cst_key", null_aware=True)


def sales_without_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Find the raw order lines whose customer id is null or has no matching customer record."""
    bronze = open_inputs(spark, source).bronze
    return orphans(bronze.sales, "sls_cust_id", bronze.customers, "cst_id")
