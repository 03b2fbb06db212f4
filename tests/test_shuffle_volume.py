"""Test that sales jobs shuffle only the rows and columns they need. All test data is synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from cupel import schemas
from cupel.incremental.star import run_incremental_load
from cupel.incremental.summary import RunningSummary
from cupel.learning.repeat_purchase import order_days
from cupel.operators.checks import orphans
from cupel.operators.key_set import KeySet
from cupel.plans import gold
from cupel.plans.inputs import SnapshotInputs
from cupel.plans.orders import fact_orders
from cupel.plans.silver import load_silver
from cupel.reports.customers import cohort_retention
from cupel.session import get_broadcast_threshold
from cupel.sources.snapshot import SNAPSHOT_TIME
from cupel.sql_definitions import build_statement
from cupel.storage.scratch import materialize
from tests.support import (
    assert_same_result,
    to_multiset,
    get_physical_plan,
    raw,
    settings,
    write_snapshot,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
SAVED, LINES = date(2022, 1, 1), 3000


def line(number, amount=5):
    """Build a sales line with skewed keys: all even-numbered lines share one customer and one product."""
    product_id, customer_id = (number % 300, number % 20) if number % 2 else (0, 0)
    return (
        f"O{number // 2}",
        f"P{product_id}",
        customer_id,
        20240101 + number % 3 * 100,
        0,
        0,
        amount,
        1,
        amount,
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    tables = {
        schemas.CUSTOMERS: [
            (i, f"K{i}", "Ana", None, None, None, SAVED) for i in range(19)
        ],
        schemas.PRODUCTS: [
            (i, f"SH-DT-P{i}", "Tent", 4, "M", SAVED, None) for i in range(2000)
        ],
        schemas.SALES: [line(i) for i in range(LINES)],
    }
    return write_snapshot(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def shop(spark, shop_dir):
    return SnapshotInputs(spark, shop_dir)


@pytest.fixture
def feed(spark):
    return raw(
        spark,
        "crm_sales_feed",
        [(i, datetime(2025, 2, 1), "U", *line(i, 6)) for i in range(10)],
    )


@pytest.fixture
def written(monkeypatch):
    """Capture DataFrames written to Parquet, and disable cleanup so their scratch inputs stay readable."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    monkeypatch.setattr("cupel.storage.files.OwnFolder.remove", lambda _: None)
    return written_dfs


def collect_shuffle_metrics(df):
    """Execute the DataFrame and return the column names and row count of each shuffle in its plan."""

    def walk_plan(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk_plan(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        elif name == "Exchange":
            yield list(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def get_max_shuffle_rows(*dfs):
    joined_dfs = [df for df in dfs if "Join" in get_physical_plan(df)]
    return max(
        row_count for df in joined_dfs for _, row_count in collect_shuffle_metrics(df)
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", 0), ("77", 77), ("77b", 77), ("2k", 2048), ("10MB", 10 << 20)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size


@pytest.mark.parametrize("most_words", [1, 1000])
def test_key_set_is_exact_regardless_of_filter_saturation(
    spark, no_broadcasts, monkeypatch, most_words
):
    monkeypatch.setattr("cupel.operators.key_set._MOST_WORDS", most_words)
    df = spark.range(2000).selectExpr(
        "int(nullif(id % 500, 7)) AS a", "string(nullif(id % 5, 3)) AS b"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr(
        "nullif(id % 700, 7) AS a", "string(nullif(id % 5, 3)) AS b"
    )
    key_set = KeySet(lookup_df, ["a", "b"])
    assert to_multiset(key_set.matching(df)) == to_multiset(
        df.join(lookup_df, ["a", "b"], "left_semi")
    )
    assert to_multiset(key_set.others(df)) == to_multiset(
        df.join(lookup_df, ["a", "b"], "left_anti")
    )


def test_incremental_load_does_not_shuffle_unchanged_sales(
    spark, warehouse, shop, feed, written
):
    load_silver(warehouse, SNAPSHOT_TIME, shop.bronze).raise_if_failed()
    gold.publish_star(warehouse).raise_if_failed()
    written.clear()
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        run_incremental_load(warehouse, shop.bronze.customers, feed, SNAPSHOT_TIME)
        assert get_max_shuffle_rows(*written) < LINES - 100
    assert (
        gold.read_star(warehouse).fact_sales.groupBy().sum("sales_amount").first()[0]
        == 5 * LINES + 10
    )


def assert_popular_products_are_joined_last(spark, flatten):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        baseline_df = flatten()
        expected = to_multiset(baseline_df)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "24k"}):
        flat_df = flatten()
        sales_shuffles = [
            (columns, row_count)
            for columns, row_count in collect_shuffle_metrics(flat_df)
            if {"price", "sls_price"} & set(columns)
        ]
        assert sum(row_count for _, row_count in sales_shuffles) == LINES
        assert (
            sum(
                row_count
                for columns, row_count in sales_shuffles
                if "product_name" in columns
            )
            == 0
        )
        assert (flat_df.columns, to_multiset(flat_df)) == (
            baseline_df.columns,
            expected,
        )


@pytest.fixture(scope="module")
def large_dimensions(spark, shop_dir):
    """Pad both dimensions with members that have no sales, so neither can be broadcast."""
    dimensions = gold.build_dimensions(SnapshotInputs(spark, shop_dir).silver)
    padding_df = spark.range(10_000, 30_000)
    extra_customers_df = padding_df.selectExpr(
        "id AS customer_key", "id AS customer_id"
    )
    extra_products_df = padding_df.selectExpr(
        "id AS product_key", "string(id) AS product_number"
    )
    return gold.Dimensions(
        materialize(
            dimensions.customers.unionByName(
                extra_customers_df, allowMissingColumns=True
            )
        ),
        materialize(
            dimensions.products.unionByName(
                extra_products_df, allowMissingColumns=True
            ).coalesce(1)
        ),
    )


def test_flatten_star_shuffles_popular_product_sales_once(
    spark, shop, large_dimensions
):
    fact_df = materialize(gold.fact_sales(shop.silver.sales, large_dimensions))
    star = gold.StarSchema(
        large_dimensions.customers, large_dimensions.products, fact_df
    )
    assert_popular_products_are_joined_last(spark, lambda: gold.flatten_star(star))


def test_sales_flat_shuffles_popular_product_sales_once(spark, shop, large_dimensions):
    assert_popular_products_are_joined_last(
        spark, lambda: gold.sales_flat(shop.silver.sales, large_dimensions)
    )


def test_cohort_retention_shuffles_customer_months_not_sales_lines(shop, no_broadcasts):
    assert get_max_shuffle_rows(cohort_retention(shop.silver)) < 100


def test_summary_refresh_does_not_shuffle_unchanged_sales(
    spark, warehouse, shop, feed, written
):
    summary = RunningSummary(warehouse)
    summary.load(shop.silver)
    written.clear()
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        summary.refresh(feed, "February")
        assert get_max_shuffle_rows(*written) < LINES - 100
    assert to_multiset(
        summary.read().select("sales_amount", "line_count")
    ) == to_multiset([(5 * LINES + 10, LINES)])


def test_order_days_shuffles_customer_days_not_sales_lines(shop, no_broadcasts):
    assert get_max_shuffle_rows(order_days(shop.silver)) < 100


def test_fact_orders_shuffles_normal_orders_once_and_preaggregates_skewed_order(
    spark, tmp_path, written
):
    skewed_order_lines = [("huge", *line(i)[1:]) for i in range(LINES)]
    data_dir = write_snapshot(
        tmp_path, {schemas.SALES: [*skewed_order_lines, *map(line, range(LINES))]}
    )
    silver = SnapshotInputs(spark, data_dir).silver
    customers_df = gold.dim_customers(silver)
    written.clear()
    orders_df = fact_orders(silver.sales, customers_df)
    assert (
        LINES
        < sum(
            row_count
            for df in (*written, orders_df)
            for _, row_count in collect_shuffle_metrics(df)
        )
        < LINES + 200
    )
    assert_same_result(orders_df, data_dir, build_statement("gold_fact_orders"))


def test_orphan_check_shuffles_keys_not_sales_lines(shop, no_broadcasts, written):
    orphans_df = orphans(
        shop.bronze.sales, "sls_cust_id", shop.bronze.customers, "cst_id"
    )
    assert get_max_shuffle_rows(*written) < 100
    assert to_multiset(orphans_df.select("sls_cust_id")) == to_multiset(
        [(19,)] * (LINES // 20)
    )
