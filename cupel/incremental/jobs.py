"""Incremental jobs that run on a snapshot directory. Each writes to a scratch warehouse and returns the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.incremental import customers
from cupel.incremental.restatements import compute_restatements
from cupel.incremental.sales import CurrentSales
from cupel.incremental.star import run_incremental_load
from cupel.incremental.summary import RunningSummary
from cupel.operators.changes import compute_changes
from cupel.operators.columns import timestamp_ntz_literal
from cupel.plans import gold
from cupel.plans.inputs import SnapshotInputs, Source, open_inputs
from cupel.plans.silver import clean_customers, load_silver
from cupel.sources.snapshot import (
    SNAPSHOT_TIME,
    read_bronze,
    read_next_customers,
    read_sales_feed,
)
from cupel.storage.warehouse import Warehouse

# The summary is refreshed midway through the quarter covered by the feed, and again at quarter end.
MID_QUARTER = datetime(2025, 2, 15)
NEXT_LOAD_TIME = datetime(2025, 4, 1)


def customer_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts, updates and deletes between two full customer extracts, compared after cleaning."""
    old = clean_customers(read_bronze(spark, data_dir).customers)
    new = clean_customers(read_next_customers(spark, data_dir))
    return (
        Warehouse.scratch(spark)
        .table("silver", "customer_changes")
        .replace(compute_changes(old, new, "cst_id"))
    )


def customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write every version of each customer with its validity period (SCD Type 2)."""
    inputs = open_inputs(spark, source)
    return inputs.store(
        "silver",
        "customer_history",
        customers.customer_history(inputs.bronze.customers),
    )


def _load_customer_register(
    spark: SparkSession, data_dir: str
) -> customers.CustomerRegister:
    register = customers.CustomerRegister(Warehouse.scratch(spark))
    register.load(clean_customers(read_bronze(spark, data_dir).customers))
    return register


def merge_customers_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next customer extract into the register, preserving existing surrogate keys."""
    register = _load_customer_register(spark, data_dir)
    register.merge(
        clean_customers(read_next_customers(spark, data_dir)), "next extract"
    )
    return register.read().drop("placeholder")


def resolve_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create placeholders for late-arriving customers and resolve those found in the next extract."""
    register = _load_customer_register(spark, data_dir)
    sales = read_bronze(spark, data_dir).sales
    register.add_placeholders(sales, "sales")
    register.resolve_placeholders(
        clean_customers(read_next_customers(spark, data_dir)), "next extract"
    )
    return register.placeholders(sales)


def merge_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned order lines, apply the change feed, and return the result."""
    sales = CurrentSales(Warehouse.scratch(spark))
    sales.load(SnapshotInputs(spark, data_dir).silver.sales)
    sales.merge(read_sales_feed(spark, data_dir), "feed")
    return sales.read()


def refresh_sales_summary(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = (MID_QUARTER,)
) -> DataFrame:
    """Build the sales summary and refresh it from the change feed, split into batches at ``cutoffs``."""
    summary = RunningSummary(Warehouse.scratch(spark))
    feed = read_sales_feed(spark, data_dir)
    summary.load(SnapshotInputs(spark, data_dir).silver)
    period_index = sum(
        (
            (col("changed_at") >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    for period in range(len(cutoffs) + 1):
        summary.refresh(feed.where(period_index == period), f"period {period}")
    return summary.read()


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order month's revenue as of every date on which it was restated."""
    return compute_restatements(
        SnapshotInputs(spark, data_dir).silver.sales, read_sales_feed(spark, data_dir)
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and the star schema, apply the next extract and the change feed, and return denormalized sales."""
    warehouse = Warehouse.scratch(spark)
    load_silver(
        warehouse, SNAPSHOT_TIME, read_bronze(spark, data_dir)
    ).raise_if_failed()
    gold.publish_star(warehouse).raise_if_failed()
    run_incremental_load(
        warehouse,
        read_next_customers(spark, data_dir),
        read_sales_feed(spark, data_dir),
        NEXT_LOAD_TIME,
    )
    return gold.flatten_star(gold.read_star(warehouse))
