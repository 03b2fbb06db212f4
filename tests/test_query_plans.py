"""Test the physical plan properties that determine whether a job scales to a large cluster."""

from __future__ import annotations

import re

import pytest

from cupel import schemas
from cupel.functions.keys import loose_key
from cupel.job_list import discover_jobs
from cupel.plans import gold
from cupel.plans.inputs import SnapshotInputs
from cupel.quality.quarantine import with_quarantine_reasons
from cupel.sources.snapshot import read_bronze
from cupel.storage.table import Table
from tests.support import get_physical_plan, get_sample_dir, settings


@pytest.fixture
def snapshot(spark):
    return SnapshotInputs(spark, get_sample_dir("sf0.01"))


@pytest.fixture
def large_dimensions(spark):
    """Lower the broadcast threshold so the sample customer and product tables exceed it."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sales_cleaning_uses_no_shuffle_or_python_udf(spark, monkeypatch, scale):
    monkeypatch.setattr(Table, "replace", lambda _, df: df)
    written_df = discover_jobs()["silver_crm_sales_details"](
        spark, get_sample_dir(scale)
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(written_df))


def count_table_scans(spark, monkeypatch, job_name, table_name):
    bronze = read_bronze(spark, get_sample_dir("sf0.001"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_bronze = bronze.with_table(
        table_name, bronze[table_name].mapInArrow(count_rows, bronze[table_name].schema)
    )
    monkeypatch.setattr(
        "cupel.plans.inputs.read_bronze", lambda *_: instrumented_bronze
    )
    discover_jobs()[job_name](spark, get_sample_dir("sf0.001"))
    return rows_read.value / bronze[table_name].count()


@pytest.mark.parametrize(
    "name",
    [
        "gold_fact_sales",
        "gold_sales_summary",
        "bronze_quality_report",
        "gold_quality_report",
    ],
)
def test_sales_are_scanned_at_most_twice(spark, monkeypatch, large_dimensions, name):
    assert 1 <= count_table_scans(spark, monkeypatch, name, schemas.SALES) <= 2


def test_gold_quality_report_scans_customers_once(spark, monkeypatch):
    assert (
        count_table_scans(spark, monkeypatch, "gold_quality_report", schemas.CUSTOMERS)
        == 1
    )


def test_superseded_customer_records_are_dropped_before_shuffle(snapshot):
    assert re.search(
        r"Exchange[\s\S]*WindowGroupLimit.*Partial",
        get_physical_plan(snapshot.silver.customers),
    )


def test_surrogate_key_generation_avoids_single_partition(snapshot):
    assert "SinglePartition" not in get_physical_plan(
        gold.dim_customers(snapshot.silver)
    )


def test_quality_check_uses_column_pruning_and_predicate_pushdown(spark):
    plan = get_physical_plan(
        discover_jobs()["check_sales_int_date"](spark, get_sample_dir("sf0.01"))
    )
    assert "ReadSchema: struct<sls_order_dt:int>" in plan
    assert "PushedFilters: [Or(LessThan(sls_order_dt" in plan


def test_quarantine_shuffles_sales_only_if_orphan_keys_exceed_broadcast_threshold(
    snapshot, large_dimensions
):
    silver = snapshot.silver
    assert set(get_shuffle_keys(with_quarantine_reasons(silver))) == {
        "sls_prd_key",
        "_table_sls_prd_key",
    }
    normalized_sales_df = silver.sales.withColumn(
        "sls_prd_key", loose_key(silver.sales.sls_prd_key)
    )
    assert (
        get_shuffle_keys(
            with_quarantine_reasons(
                silver.with_table(schemas.SALES, normalized_sales_df)
            )
        )
        == []
    )


def test_sales_are_shuffled_by_customer_only_when_customer_attributes_are_requested(
    snapshot, large_dimensions
):
    assert "sls_cust_id" in get_shuffle_keys(snapshot.sales("country"))
    assert "sls_cust_id" not in get_shuffle_keys(snapshot.sales("category"))


@pytest.mark.parametrize(
    "name", ["check_sales_product_fk", "fact_sales_as_of", "top_products_by_market"]
)
def test_no_cartesian_or_nested_loop_join_when_broadcast_is_disabled(
    spark, no_broadcasts, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_physical_plan(discover_jobs()[name](spark, get_sample_dir("sf0.001"))),
    )
