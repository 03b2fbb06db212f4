"""Tests that incremental merges match a full rebuild regardless of batching, replays or interruptions."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cupel import schemas
from cupel.incremental.customers import CustomerRegister
from cupel.incremental.products import ProductHistory
from cupel.incremental.sales import CurrentSales
from cupel.incremental.summary import RunningSummary
from cupel.plans.inputs import SnapshotInputs
from cupel.plans.silver import clean_products, clean_sales
from cupel.sources.snapshot import read_sales_feed
from cupel.sql_definitions import build_statement
from tests.support import (
    Stopped,
    assert_same_result,
    to_multiset,
    counting_written_rows,
    connect_duckdb,
    raw,
    stopping_after,
)


def test_sales_and_summary_handle_late_overlapping_and_interrupted_batches(
    spark, warehouse, odd_dir
):
    summary = RunningSummary(warehouse)
    feed_df = read_sales_feed(spark, odd_dir)
    summary.load(SnapshotInputs(spark, odd_dir).silver)
    # A merge commits the change log and quarantine table, then the summary, then the sales lines.
    for commits in (1, 2, 3):
        batch_df = feed_df.where(f"change_id % 3 = {3 - commits}")
        with stopping_after(commits), pytest.raises(Stopped):
            summary.merge(batch_df, f"batch {commits}")
        # A batch that is already logged needs no retry, because the next merge completes it.
        if commits != 2:
            summary.merge(batch_df, f"batch {commits}")
    invalid_condition = "change_type NOT IN ('I', 'U', 'D') OR sls_ord_num IS NULL OR sls_prd_key IS NULL"
    expected_quarantined_rows = (
        connect_duckdb(odd_dir)
        .table("crm_sales_feed")
        .filter(invalid_condition)
        .fetchall()
    )
    assert to_multiset(summary.sales.quarantine.read()) == to_multiset(
        expected_quarantined_rows
    )

    summary.merge(feed_df, "everything again")
    assert_same_result(
        summary.sales.read(), odd_dir, build_statement("merge_sales_changes")
    )
    assert_same_result(
        summary.read(), odd_dir, build_statement("refresh_sales_summary")
    )


def test_summary_refresh_defers_sales_table_rewrite(spark, warehouse, null_keys_dir):
    summary = RunningSummary(warehouse)
    feed_df = read_sales_feed(spark, null_keys_dir)
    summary.load(SnapshotInputs(spark, null_keys_dir).silver)
    original_files = set(summary.sales.read().inputFiles())
    for batch_index in range(2):
        summary.refresh(
            feed_df.where(f"change_id % 2 = {batch_index}"), f"half {batch_index}"
        )
    assert set(summary.sales.read().inputFiles()) == original_files
    assert_same_result(
        summary.read(), null_keys_dir, build_statement("refresh_sales_summary")
    )
    summary.sales.apply()
    assert_same_result(
        summary.sales.read(), null_keys_dir, build_statement("merge_sales_changes")
    )


def test_rows_written_by_merge_do_not_grow_with_table_size(spark, warehouse):
    changed_at = datetime(2025, 1, 5)
    column_names = schemas.BRONZE[schemas.SALES].names
    changes = [
        (n, changed_at, "U", str(n), "P", 1, 20240101 + n % 12 * 100, 0, 0, 9, 1, 9)
        for n in range(24)
    ]
    column_exprs = [
        "string(id)",
        "'P'",
        "1L",
        "int(20240101 + id % 12 * 100)",
        "0",
        "0",
        "5",
        "1",
        "5",
    ]
    rows_written = []
    for num_rows in (1000, 10_000):
        sales = CurrentSales(warehouse)
        sales.load(
            clean_sales(
                spark.range(0, num_rows, 1, 1)
                .selectExpr(column_exprs)
                .toDF(*column_names)
            )
        )
        with counting_written_rows() as row_counts:
            sales.merge(raw(spark, "crm_sales_feed", changes), f"on {num_rows}")
        rows_written.append(sum(row_counts))
        totals_df = spark.sql(
            f"SELECT count(*), sum(sls_sales) FROM {warehouse.name}_silver.current_sales"
        )
        assert totals_df.first() == (num_rows, 5 * num_rows + 4 * 24)
    assert rows_written == [48, 48]


def test_product_merge_is_idempotent_and_handles_out_of_order_versions(
    spark, warehouse, null_keys_dir
):
    versions_df = SnapshotInputs(spark, null_keys_dir).bronze.products
    history = ProductHistory(warehouse)
    history.load(versions_df.where("prd_id = 2"))
    history.merge(versions_df.where("prd_id != 2"), "numbered")
    for _ in range(2):
        history.merge(versions_df.where("prd_id IS NULL"), "unnumbered")
    assert to_multiset(history.read().drop("action")) == to_multiset(
        clean_products(versions_df)
    )


def test_customer_surrogate_keys_are_stable_across_updates_and_placeholder_resolution(
    spark, warehouse
):
    def make_customers_df(*records):
        return raw(
            spark,
            schemas.CUSTOMERS,
            [
                (customer_id, key, *[None] * 4, create_date)
                for customer_id, key, create_date in records
            ],
        )

    def read_register_rows():
        return to_multiset(
            register.read().select(
                "customer_key", "cst_id", "cst_key", "action", "placeholder"
            )
        )

    old_date = date(2020, 1, 1)
    new_date = date(2021, 1, 1)
    register = CustomerRegister(warehouse)
    register.load(
        make_customers_df(
            (30, "gone", old_date), (20, "kept", new_date), (10, "before", old_date)
        )
    )
    register.add_placeholders(
        spark.sql("SELECT explode(array(10L, 7L, 7L, -1L, NULL)) AS sls_cust_id"),
        "sales",
    )
    extract_df = make_customers_df(
        (5, "new", None),
        (7, "late", None),
        (10, "after", old_date),
        (20, "backdated", old_date),
    )
    register.merge(extract_df, "April")
    expected = [
        (1, 10, "after", "updated", None),
        (2, 20, "kept", "unchanged", None),
        (3, 30, "gone", "missing", None),
        (4, -1, None, "missing", "pending"),
        (5, 7, "late", "updated", "resolved"),
        (6, 5, "new", "inserted", None),
    ]
    assert read_register_rows() == to_multiset(expected)
    register.merge(extract_df, "May")
    assert {row[:3] for row in read_register_rows()} == {row[:3] for row in expected}
