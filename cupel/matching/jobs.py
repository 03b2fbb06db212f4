"""Customer matching jobs that run on a snapshot folder or a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.matching import duplicates, linkage
from cupel.plans.inputs import Source, open_inputs


def match_duplicate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer pairs with the same birth date and a name edit distance of at most 1."""
    return duplicates.find_duplicate_pairs(open_inputs(spark, source).silver)


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Write the duplicate cluster and survivor id for every customer id."""
    inputs = open_inputs(spark, source)
    clusters = duplicates.cluster_duplicates(inputs.silver)
    return inputs.store("silver", "customer_identity_groups", clusters)


def customer_golden_records(spark: SparkSession, source: Source) -> DataFrame:
    """Write one golden record per person, using the latest known value of each field across their ids."""
    inputs = open_inputs(spark, source)
    records = duplicates.build_golden_records(
        inputs.silver.customers, duplicates.cluster_duplicates(inputs.silver)
    )
    return inputs.store("silver", "customer_golden_records", records)


def link_customers_learned(spark: SparkSession, source: Source) -> DataFrame:
    """Score candidate customer pairs with an unsupervised record linkage model and write the results."""
    inputs = open_inputs(spark, source)
    return linkage.link_customers(inputs.warehouse, inputs.silver)
