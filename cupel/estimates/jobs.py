"""Estimation jobs on a snapshot folder or a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.estimates import keys, sales
from cupel.plans.inputs import Source, open_inputs


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Store HLL sketches per category and month, then merge them to estimate distinct buyers and orders per period."""
    inputs = open_inputs(spark, source)
    sketches = sales.build_monthly_sketches(inputs.sales("customer_id", "category"))
    return sales.estimate_distinct_buyers(
        inputs.store("gold", "buyer_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per country and year."""
    return sales.estimate_order_value_quantiles(
        open_inputs(spark, source).sales("country")
    )


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: customers and products that appear in at least 1% of the raw order lines."""
    return keys.find_heavy_hitters(
        open_inputs(spark, source).bronze.sales, ["sls_cust_id", "sls_prd_key"]
    )


def approx_key_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the pairwise overlap of customer join keys across the CRM and the two ERP sources."""
    silver = open_inputs(spark, source).silver
    return keys.estimate_key_overlap(
        {
            "crm": silver.customers.select("cst_key"),
            "details": silver.customer_details.select("cid"),
            "location": silver.locations.select("cid"),
        }
    )
