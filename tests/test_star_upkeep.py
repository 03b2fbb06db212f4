"""Tests for incremental star schema loads with stable surrogate keys and for customer erasure, using synthetic data."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel import schemas
from cupel.incremental import jobs as incremental_jobs
from cupel.incremental.star import run_incremental_load
from cupel.plans import gold, jobs
from cupel.plans.erasure import erase_customers
from cupel.plans.freshness import find_stale_tables
from cupel.plans.full_load import load_typed_tables
from cupel.plans.run_log import LoadError
from cupel.sources.snapshot import SNAPSHOT_TIME
from cupel.sql_definitions import build_statement
from cupel.storage.warehouse import AUDIT, Warehouse
from tests.support import (
    Stopped,
    to_multiset,
    make_bronze_layer,
    connect_duckdb,
    raw,
    stopping_after,
    write_snapshot,
)

FEED_TABLE = "crm_sales_feed"
SAVED = date(2022, 1, 1)
CHANGED = datetime(2025, 2, 1)


def make_customer(customer_id, key, name, create_date=SAVED):
    return customer_id, key, name, None, None, None, create_date


def line(order_number, customer_id, amount):
    return order_number, "P1", customer_id, 20240101, 0, 0, amount, 1, amount


TABLES = {
    schemas.CUSTOMERS: [
        make_customer(5, "K5", "Ana"),
        make_customer(8, "K8", "Bo"),
        make_customer(None, "k5 ", "Ana"),
    ]
    + [make_customer(5, "K8", "Ana", date(2020, 1, 1))],
    schemas.CUSTOMER_DETAILS: [("NASK5", None, "F"), ("K8", None, "M")],
    schemas.LOCATIONS: [("k-5", "Peru"), ("K-8", "DE"), ("K9", "US"), ("K9", "Chad")],
    schemas.PRODUCTS: [(1, "SH-DT-P1", "Tent", 4, "M", SAVED, None)],
    schemas.SALES: [
        line("O1", 5, 10),
        line("O2", 8, 20),
        line(None, 2, 30),
        line("O4", 5, 40),
    ],
}


def test_incremental_load_preserves_keys_links_late_arriving_customers_and_recovers_from_failure(
    spark, warehouse
):
    load_typed_tables(warehouse, make_bronze_layer(spark, TABLES), SNAPSHOT_TIME)
    extract = [
        make_customer(2, "K2", "Cy"),
        make_customer(5, "K5", "Backdated", None),
        make_customer(8, "K9", "Bob"),
    ]
    changes = [
        (1, CHANGED, "U", *line("O1", 5, 11)),
        (2, CHANGED, "D", *line("O4", 5, 0)),
    ]
    changes.append((3, CHANGED, "?", *[None] * 9))
    load_args = (
        raw(spark, schemas.CUSTOMERS, extract),
        raw(spark, FEED_TABLE, changes),
        SNAPSHOT_TIME,
    )
    # The fourth commit is the last one in the silver layer.
    with stopping_after(4), pytest.raises(Stopped):
        run_incremental_load(warehouse, *load_args)
    for _ in range(2):
        run_incremental_load(warehouse, *load_args)
        flat_df = gold.flatten_star(gold.read_star(warehouse))
        assert to_multiset(
            flat_df.select(
                "order_number", "customer_key", "first_name", "country", "sales_amount"
            )
        ) == to_multiset(
            [
                ("O1", 1, "Ana", None, 11),
                ("O2", 2, "Bob", "Chad", 20),
                (None, 3, "Cy", None, 30),
            ]
            + [("O2", 4, "Bob", "United States", 20)]
        )
    assert warehouse.table(AUDIT, "unusable_sales_changes").read().count() == 1
    assert find_stale_tables(warehouse) == []

    products = warehouse.table("silver", schemas.PRODUCTS)
    products.replace(products.read())
    with pytest.raises(LoadError, match="refresh it first"):
        run_incremental_load(warehouse, *load_args)


def test_incremental_load_matches_full_rebuild_from_merged_tables(spark, null_keys_dir):
    rebuild_sql = f"""
        SELECT sls_ord_num, sls_sales, product_key, cst_id, cst_firstname, cntry, bdate
        FROM ({build_statement("merge_sales_changes")})
        LEFT JOIN ({build_statement("gold_dim_products")}) ON product_number = sls_prd_key
        LEFT JOIN ({build_statement("merge_customers_stable_keys")}) ON cst_id = sls_cust_id
        LEFT JOIN ({build_statement("silver_erp_loc_a101")}) AS locations ON locations.cid = cst_key
        LEFT JOIN ({build_statement("silver_erp_cust_az12")}) AS details ON details.cid = cst_key
    """
    columns = (
        "order_number",
        "sales_amount",
        "product_key",
        "customer_id",
        "first_name",
        "country",
        "birthdate",
    )
    actual_df = incremental_jobs.warehouse_incremental_load(
        spark, null_keys_dir
    ).select(*columns)
    assert to_multiset(actual_df) == to_multiset(
        connect_duckdb(null_keys_dir).sql(rebuild_sql).fetchall()
    )


def test_erasure_preserves_shared_customer_number_and_sales_rows(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path, TABLES | {"crm_cust_info_next": [make_customer(8, "K8", "Bo")]}
    )
    actual = to_multiset(jobs.erase_customers(spark, data_dir))
    assert len(actual) == 15 and set(actual) > {
        ("bronze", "crm_cust_info", 4, 1, None),
        ("bronze", "erp_cust_az12", 2, 1, None),
        ("bronze", "erp_loc_a101", 4, 3, None),
        ("bronze", "crm_sales_details", 4, 4, 2),
        ("silver", "crm_cust_info", 2, 1, None),
        ("gold", "dim_customers", 2, 1, None),
        ("gold", "fact_sales", 4, 4, 3),
    }


def test_interrupted_erasure_completes_on_retry_and_purges_pii_from_all_files(
    spark, warehouse
):
    load_typed_tables(warehouse, make_bronze_layer(spark, TABLES), SNAPSHOT_TIME)
    with stopping_after(2), pytest.raises(Stopped):
        erase_customers(warehouse, spark.range(5, 6), SNAPSHOT_TIME)
    reopened_table = Warehouse(spark, warehouse.folder.location, warehouse.name).table(
        "bronze", schemas.LOCATIONS
    )
    reopened_table.remove_own_unused_folders()
    assert len(reopened_table.unused_folders()) == 1

    assert erase_customers(warehouse, spark.range(5, 6), SNAPSHOT_TIME) == []
    files = Path(warehouse.folder.location.removeprefix("file:")).rglob("*.parquet")
    file_contents = str([pq.ParquetFile(file).read().to_pydict() for file in files])
    assert (
        "'Bo'" in file_contents
        and "Ana" not in file_contents
        and "Peru" not in file_contents
    )
