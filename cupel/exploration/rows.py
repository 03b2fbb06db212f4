"""Table-level profiling: anomalous rows, row counts and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    trim,
    upper,
    when,
)

from cupel import schemas
from cupel.functions.codes import COUNTRIES, UNKNOWN
from cupel.functions.keys import ERP_CUSTOMER_PREFIX
from cupel.functions.measures import compute_line_amount
from cupel.operators import checks, history
from cupel.operators.columns import select_as, union_all
from cupel.operators.numbering import add_row_numbers, sort_rows
from cupel.plans import silver
from cupel.plans.gold import SALES_COLUMN_MAP
from cupel.plans.inputs import Source, open_inputs
from cupel.sources.snapshot import read_sales_feed


def raw_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of each raw table."""
    bronze = open_inputs(spark, source).bronze
    return union_all(
        bronze[table].agg(lit(table).alias("table_name"), count("*").alias("row_count"))
        for table in schemas.TABLES
    )


def raw_sales_under_business_names(spark: SparkSession, source: Source) -> DataFrame:
    """Show the raw order lines with the fact table's column names, for side-by-side comparison."""
    return select_as(open_inputs(spark, source).bronze.sales, SALES_COLUMN_MAP)


def records_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of raw record counts per customer."""
    records = open_inputs(spark, source).bronze.customers.dropna(subset=["cst_id"])
    record_counts = records.groupBy("cst_id").agg(count("*").alias("records"))
    return record_counts.groupBy("records").agg(count("*").alias("customers"))


def returned_or_late_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find the raw order lines that shipped late, have not shipped, or have a non-positive quantity."""
    ship_date = col("sls_ship_dt")
    due_date = col("sls_due_dt")
    is_late = (ship_date > due_date) & (due_date != 0)
    return open_inputs(spark, source).bronze.sales.where(
        is_late | (ship_date == 0) | (col("sls_quantity") <= 0)
    )


def versions_open_at_source(spark: SparkSession, source: Source) -> DataFrame:
    """Find the product versions that are current in the source: those with a start date and no end date."""
    products = open_inputs(spark, source).bronze.products
    return products.where(col("prd_start_dt").isNotNull() & col("prd_end_dt").isNull())


def locations_with_country_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the raw locations that have a known country code instead of a country name."""
    known_codes = [code for code in COUNTRIES if code]
    return open_inputs(spark, source).bronze.locations.where(
        upper(trim("cntry")).isin(known_codes)
    )


def details_with_prefixed_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the raw customer details whose key starts with the ERP prefix."""
    return open_inputs(spark, source).bronze.customer_details.where(
        col("cid").ilike(f"{ERP_CUSTOMER_PREFIX}%")
    )


def lines_by_measure_fault(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw order lines by the first failed validation check on amount, quantity and price."""
    sales, quantity, price = map(col, schemas.SALES_MEASURES)
    failure_reason = (
        when(sales.isNull() | quantity.isNull() | price.isNull(), "missing")
        .when(least(sales, quantity, price) <= 0, "not positive")
        .when(sales != compute_line_amount(quantity, price), "mismatch")
        .otherwise("none")
    )
    return (
        open_inputs(spark, source)
        .bronze.sales.groupBy(failure_reason.alias("fault"))
        .agg(count("*").alias("row_count"))
    )


def changes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales change feed's rows by operation. As in the merge, ``change_type`` must match exactly."""
    label = expr(
        "CASE change_type WHEN 'I' THEN 'new' WHEN 'U' THEN 'corrected' WHEN 'D' THEN 'deleted' END"
    )
    operation = coalesce(label, lit(UNKNOWN))
    return (
        read_sales_feed(spark, data_dir)
        .groupBy(operation.alias("kind"))
        .agg(count("*").alias("row_count"))
    )


def orders_with_several_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines of each multi-line order, showing that the order number is not a unique key."""
    return checks.find_duplicate_keys(
        open_inputs(spark, source).bronze.sales, ["sls_ord_num"]
    )


def customer_code_combinations(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw marital status and gender codes that occur together."""
    return checks.get_distinct_values(
        open_inputs(spark, source).bronze.customers, ["cst_marital_status", "cst_gndr"]
    )


def newest_raw_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Show the latest raw record for each customer, as selected by silver deduplication."""
    return silver.get_latest_customer_records(
        open_inputs(spark, source).bronze.customers
    )


def redated_raw_products(spark: SparkSession, source: Source) -> DataFrame:
    """Show the product versions with recomputed end dates and unmodified raw keys."""
    return silver.rebuild_product_end_dates(open_inputs(spark, source).bronze.products)


def current_product_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Show the cleaned, current product versions that populate the product dimension."""
    return history.filter_current_versions(
        silver.clean_products(open_inputs(spark, source).bronze.products), "prd_end_dt"
    )


def numbered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a sequential surrogate key to each distinct order number, as in an order dimension."""
    orders = (
        open_inputs(spark, source)
        .bronze.sales.select("sls_ord_num")
        .dropna()
        .distinct()
    )
    return add_row_numbers(orders, ["sls_ord_num"], "order_key")


def product_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Sort the raw product versions by key and start date to show each product's history chronologically."""
    return sort_rows(
        open_inputs(spark, source).bronze.products,
        ["prd_key", "prd_start_dt", "prd_id"],
    )
