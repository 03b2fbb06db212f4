"""Test refreshing the silver layer, publishing and exporting the gold layer, and running quality check suites."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cupel import schemas
from cupel.plans import condensed, gold, jobs
from cupel.plans.inputs import SnapshotInputs
from cupel.plans.silver import build_silver_layer, with_normalized_keys
from cupel.quality.reports import CheckError, run_suite
from cupel.sources.snapshot import SNAPSHOT_TIME
from cupel.sql_definitions import build_statement
from cupel.storage.warehouse import AUDIT, Warehouse
from tests.support import (
    Stopped,
    to_multiset,
    make_bronze_layer,
    connect_duckdb,
    get_physical_plan,
    stopping_after,
)

# Synthetic values that exercise CSV edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#",
    "null",
    "\t𝒜 ",
]


def test_silver_reload_reports_row_counts_of_second_load(spark, odd_dir):
    connection, expected = connect_duckdb(odd_dir), []
    for name in schemas.TABLES:
        bronze_rows, silver_rows = (
            connection.table(name).fetchall(),
            connection.sql(build_statement(f"silver_{name}")).fetchall(),
        )
        null_count = sum(row.count(None) for row in silver_rows)
        expected.append(
            (
                name,
                "loaded",
                len(bronze_rows),
                len(silver_rows),
                null_count,
                datetime(2025, 1, 1, 6),
            )
        )
    assert to_multiset(
        jobs.load_silver(spark, odd_dir).where("seconds >= 0").drop("seconds")
    ) == to_multiset(expected)


def test_init_warehouse_rejects_snapshot_schema_mismatch(spark, odd_dir, tmp_path):
    assert jobs.init_warehouse(spark, odd_dir).count() == 71
    spark.range(1).write.parquet(f"{tmp_path}/{schemas.CUSTOMERS}.parquet")
    with pytest.raises(ValueError, match="not laid out as declared"):
        jobs.init_warehouse(spark, str(tmp_path))


def test_star_schema_is_published_atomically(spark, warehouse, odd_dir):
    silver = SnapshotInputs(spark, odd_dir).silver
    gold.publish_star(warehouse, silver).raise_if_failed()
    original_files = gold.read_star(warehouse).dim_customers.inputFiles()

    failing_silver = silver.with_table(
        schemas.SALES, silver.sales.where("raise_error('lost') IS NULL")
    )
    assert [
        table.status for table in gold.publish_star(warehouse, failing_silver).tables
    ] == ["skipped"] * 2 + ["failed"]
    assert gold.read_star(warehouse).dim_customers.inputFiles() == original_files

    def get_order_customers(name):
        join_clause = f"{name}_gold.fact_sales JOIN {name}_gold.dim_customers USING (customer_key)"
        return to_multiset(
            spark.sql(f"SELECT order_number, customer_id FROM {join_clause}")
        )

    expected = get_order_customers(warehouse.name)
    key_shifting_customers_df = silver.customers.union(
        silver.customers.limit(1).withColumn("cst_id", lit(-(10**9)))
    )
    with stopping_after(1), pytest.raises(Stopped):
        gold.publish_star(
            warehouse, silver.with_table(schemas.CUSTOMERS, key_shifting_customers_df)
        )
    reopened = Warehouse(spark, warehouse.folder.location, f"{warehouse.name}_again")
    reopened.publish()
    assert gold.read_star(reopened).dim_customers.inputFiles() != original_files
    assert expected and get_order_customers(
        warehouse.name
    ) == expected == get_order_customers(reopened.name)

    plan = get_physical_plan(
        spark.sql(
            f"SELECT price FROM {reopened.name}_gold.fact_sales WHERE quantity = 2"
        )
    )
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(quantity,2)" in plan
        and "struct<quantity:int,price:bigint>" in plan
    )


def test_load_report_has_counts_and_durations_at_every_scope(spark, odd_dir):
    report_df = jobs.load_report(spark, odd_dir).where(
        "seconds > 0 AND message IS NULL AND status = 'loaded'"
    )
    row_count = sum(len(connect_duckdb(odd_dir).table(name)) for name in schemas.TABLES)
    totals_df = report_df.groupBy("scope").agg(count("*"), F.sum("rows_in"))
    assert to_multiset(totals_df) == to_multiset(
        [("table", 6, row_count), ("source", 2, row_count), ("layer", 1, row_count)]
    )


def test_normalized_join_keys_ignore_case_and_trailing_spaces(spark):
    bronze = make_bronze_layer(
        spark,
        {
            schemas.CUSTOMERS: [(1, "k1", *[None] * 5)],
            schemas.CUSTOMER_DETAILS: [("nasK1 ", None, "F")],
            schemas.LOCATIONS: [("K-1", "DE")],
            schemas.PRODUCTS: [(1, "ab-cd-P1", *[None] * 5)],
            schemas.CATEGORIES: [("AB_CD ", "Tents", None, None)],
            schemas.SALES: [
                ("O1", "p1 ", 1, *[None] * 6),
                ("O2", " P1", None, *[None] * 6),
            ],
        },
    )
    silver = build_silver_layer(with_normalized_keys(bronze), SNAPSHOT_TIME)
    flat_df = gold.sales_flat(silver.sales, gold.build_dimensions(silver)).select(
        "gender", "country", "category"
    )
    assert to_multiset(flat_df) == to_multiset(
        [("Female", "Germany", "Tents"), (None, None, None)]
    )


def test_reports_count_join_fanout_without_materializing_duplicates(spark):
    num_copies = 2000
    bronze = make_bronze_layer(
        spark,
        {
            schemas.CUSTOMERS: [(1, "K1", *[None] * 5)],
            schemas.CUSTOMER_DETAILS: [("K1", None, None)] * num_copies,
            schemas.LOCATIONS: [("K1", "DE")] * num_copies,
            schemas.PRODUCTS: [(1, "AB-CD-P1", *[None] * 5)] * num_copies,
            schemas.SALES: [("O1", "P1", 1, 20240101, 0, 0, 6, 2, 3)] * num_copies,
        },
    )
    silver = build_silver_layer(bronze, SNAPSHOT_TIME)
    attributes = ("country", "category")
    sales_df = condensed.condense_sales(
        silver.sales,
        condensed.build_condensed_dimensions(silver, *attributes),
        *attributes,
    )
    line_count = num_copies**4
    assert to_multiset(condensed.sales_summary(sales_df)) == to_multiset(
        [(2024, "Germany", None, 6 * line_count, 2 * line_count, line_count)]
    )


def test_check_error_fails_suite_without_stopping_other_checks(spark, warehouse):
    suite = {
        "check_broken": lambda: spark.table("no_such_table"),
        "check_clean": lambda: spark.range(0),
        "check_dirty": lambda: spark.range(2),
        "profile_any": lambda: spark.range(3),
    }
    run_suite(warehouse, "bronze", {"check_broken": lambda: spark.range(1)})
    with pytest.raises(CheckError, match="check_broken"):
        run_suite(warehouse, "bronze", suite)
    assert not warehouse.table(AUDIT, "bronze_check_broken").exists()
    assert to_multiset(
        warehouse.table(AUDIT, "bronze_quality_report").read()
    ) == to_multiset(
        [
            ("check_broken", None, "error"),
            ("check_clean", 0, "pass"),
            ("check_dirty", 2, "fail"),
        ]
        + [("profile_any", 3, "info")]
    )
