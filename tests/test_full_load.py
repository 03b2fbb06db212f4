"""End-to-end tests that load, query and incrementally update a warehouse through the CLI.

All customers, products and malformed lines are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cupel import cli, schemas
from cupel.job_list import discover_jobs
from cupel.plans import run_log
from cupel.plans.inputs import open_inputs
from cupel.storage.warehouse import AUDIT, Warehouse
from tests.support import SNAPSHOT_TABLES, to_multiset, raw, write_files, write_parquet

EXTRACTS = {
    "crm_cust_info/a.csv": "header\n7,K7,Old,Name,,,2020-01-01\n7,K7, Ana ,Orm,m,,2021-01-01\n3,K3,Bo,Ilv,S,M,\n",
    "crm_prd_info/a.csv": "header\r\n1,SH-DT-P1,Tent,4,M,2020-01-01,\r\n2,SH-DT-P1,Tent,6,M ,2024-01-01,2019-01-01\r\n",
    "crm_sales_details/a.csv": "header\nO1,P1,7,20230105,20230108,0,,2,10\nO2,P9,3,20230230,,,5,1,5\ndamaged\n",
    "crm_sales_details/b.csv": "header\nO3,P1,99,20240301,,,30,3,\n",
    "erp_cust_az12/a.csv": "header\nNASK7,1980-02-03,female\n",
    "erp_loc_a101/a.csv": "header\nK-7,DE\nK-7,USA\n",
    "erp_px_cat_g1v2/a.csv": "header\nSH_DT,Shelter,Dome,Yes",
}
EXPECTED_SUMMARY = [
    (2023, "Germany", "Shelter", 20, 2, 1),
    (2023, "United States", "Shelter", 20, 2, 1),
    (2024, None, "Shelter", 30, 3, 1),
    (None, None, None, 5, 1, 1),
]


def command(warehouse, *args):
    return cli.main(
        [
            *map(str, args),
            "--warehouse",
            warehouse.folder.location,
            "--name",
            warehouse.name,
        ]
    )


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("extracts"), EXTRACTS)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, source_dir):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), "shop")
    assert command(warehouse, "init") == 0
    assert (
        command(
            warehouse, "load", "--source", source_dir, "--load-time", "2025-01-01T06:00"
        )
        == 0
    )
    return warehouse


def test_star_schema_joins_cleaned_sources(spark, loaded):
    sales_flat_df = spark.table("shop_gold.sales_flat")
    assert to_multiset(
        sales_flat_df.select(
            "order_number",
            "customer_key",
            "first_name",
            "gender",
            "product_id",
            "price",
        )
    ) == to_multiset(
        [
            ("O1", 2, "Ana", "Female", 2, 10),
            ("O1", 3, "Ana", "Female", 2, 10),
            ("O2", 1, "Bo", "Male", None, 5),
            ("O3", None, None, None, 2, 10),
        ]
    )
    assert to_multiset(spark.table("shop_gold.sales_summary")) == to_multiset(
        EXPECTED_SUMMARY
    )
    assert loaded.layer("silver").categories.first()[
        schemas.LOAD_TIME_COLUMN
    ] == datetime(2025, 1, 1, 6)


def test_persists_quality_check_results_and_row_counts(spark, loaded):
    assert spark.table("shop_audit.bronze_quality_report").count() == 21
    assert ("check_customer_join_fanout", 1, "fail") in to_multiset(
        spark.table("shop_audit.gold_quality_report")
    )
    assert to_multiset(
        loaded.table(AUDIT, "bronze_check_customer_primary_key").read()
    ) == to_multiset([(7, 2)])
    sales_log_df = run_log.read(loaded).where(
        f"table_name = '{schemas.SALES}' AND status = 'loaded' AND seconds > 0"
    )
    row_counts = to_multiset(
        sales_log_df.select("layer", "rows_in", "rows_out", "rows_rejected")
    )
    assert set(row_counts) == {("bronze", 4, 3, 1), ("silver", 3, 3, None)}


def test_failed_load_leaves_gold_unchanged_and_restart_produces_same_rows(
    spark, loaded, source_dir
):
    sales_flat_table = loaded.table("gold", "sales_flat")
    original_df = sales_flat_table.read()
    assert command(loaded, "load", "--source", source_dir, "--strict-dates") == 1
    failure = (
        run_log.read(loaded).where("status = 'failed' AND scope = 'table'").first()
    )
    assert (failure.layer, failure.table_name, failure.sql_state) == (
        "silver",
        schemas.SALES,
        "P0001",
    )
    assert "impossible date: 20230230" in failure.message
    assert loaded.layer("silver").sales.count() == 3
    assert sales_flat_table.read().inputFiles() == original_df.inputFiles()

    restart_args = ("--restart", failure.run_id, "--load-time", "2025-01-01T06:00")
    assert command(loaded, "load", "--source", source_dir, *restart_args) == 0
    assert sales_flat_table.read().inputFiles() != original_df.inputFiles()
    assert to_multiset(sales_flat_table.read()) == to_multiset(original_df)


def test_jobs_read_warehouse_tables_and_write_to_warehouse_or_output_path(
    spark, loaded, tmp_path
):
    assert command(loaded, "run", "open_order_backlog") == 0
    assert ("Shelter", date(2023, 1, 7), 2, 40, 0) in to_multiset(
        spark.table("shop_gold.open_order_backlog")
    )
    assert (
        command(
            loaded,
            "run",
            "check_fact_product_orphans",
            "--output",
            tmp_path / "orphans",
        )
        == 0
    )
    assert [
        row.order_number
        for row in spark.read.parquet(str(tmp_path / "orphans")).collect()
    ] == ["O2"]


def test_as_of_date_defaults_to_load_date_and_can_be_overridden(
    spark, loaded, tmp_path
):
    assert open_inputs(spark, loaded).today == date(2025, 1, 1)
    assert (
        command(
            loaded,
            "run",
            "customer_value_report",
            "--as-of",
            "2023-01-15",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .where("customer_id = 7")
        .first()
        .recency_days
        == 10
    )


def test_batch_merge_is_idempotent(spark, loaded, tmp_path):
    batches = {
        "customers": (schemas.CUSTOMERS, (1, "K1", "Cy", "Ost", "S", "F", None)),
        "products": (
            schemas.PRODUCTS,
            (3, "SH-DT-P1", "Tent", 5, "M", date(2022, 1, 1), None),
        ),
        "sales": (
            "crm_sales_feed",
            (1, datetime(2025, 2, 1), "D", "O1", "P1", *[None] * 7),
        ),
    }
    for entity in (*batches, "products"):
        table, row = batches[entity]
        write_parquet(tmp_path / entity, [row], SNAPSHOT_TABLES[table])
        assert (
            command(
                loaded,
                "merge",
                entity,
                "--input",
                tmp_path / entity,
                "--batch",
                "February",
            )
            == 0
        )
    register_df = spark.table("shop_gold.customer_register")
    assert to_multiset(register_df.select("cst_id", "customer_key")) == to_multiset(
        [(3, 1), (7, 2), (1, 3)]
    )
    end_dates_df = spark.table("shop_silver.product_history").select(
        "prd_id", "prd_end_dt"
    )
    assert to_multiset(end_dates_df) == to_multiset(
        [(1, date(2021, 12, 31)), (3, date(2023, 12, 31)), (2, None)]
    )
    assert to_multiset(
        spark.table("shop_silver.current_sales").select("sls_ord_num")
    ) == to_multiset([("O2",), ("O3",)])


def test_bronze_appends_propagate_downstream_one_layer_at_a_time(spark, loaded, capsys):
    def get_stale_tables():
        capsys.readouterr()
        assert command(loaded, "stale") == 0
        return capsys.readouterr().out.split()

    assert get_stale_tables() == []
    unaffected_tables = [
        loaded.table("silver", schemas.SALES),
        loaded.table("gold", "dim_customers"),
    ]
    original_versions = [table.version() for table in unaffected_tables]
    new_products_df = raw(
        spark,
        schemas.PRODUCTS,
        [(9, "SH-DT-P9", "Tarp", 1, "M", date(2020, 1, 1), None)],
    )
    loaded.table("bronze", schemas.PRODUCTS).append(new_products_df, "landed")
    loaded.table("bronze", schemas.SALES).append(
        raw(spark, schemas.SALES, []), "landed"
    )
    stale_gold_tables = [
        "gold.dim_products",
        "gold.fact_sales",
        "gold.sales_flat",
        "gold.sales_summary",
    ]
    assert get_stale_tables() == ["silver.crm_prd_info", *stale_gold_tables]
    assert command(loaded, "load", "--layer", "silver") == 0
    assert get_stale_tables() == stale_gold_tables
    assert command(loaded, "load", "--layer", "gold") == 0
    assert (
        get_stale_tables() == []
        and [table.version() for table in unaffected_tables] == original_versions
    )
    assert (
        spark.table("shop_gold.sales_flat")
        .where("order_number = 'O2'")
        .first()
        .product_name
        == "Tarp"
    )


def test_job_on_empty_warehouse_reports_missing_table(spark, tmp_path, caplog):
    assert (
        command(Warehouse(spark, str(tmp_path), "never_loaded"), "run", "sales_cube")
        == 1
    )
    assert "there is no table never_loaded_gold.sales_flat" in caplog.text


def test_jobs_command_lists_every_job(capsys):
    assert cli.main(["jobs"]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == len(discover_jobs())
    assert any(
        line.startswith("load_silver (snapshot only): ") for line in output_lines
    )


@pytest.mark.parametrize(
    "arguments", [["load_silver"], ["sales_cube", "--cutoff", "2024-01-01"]]
)
def test_rejects_unsupported_job_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--warehouse", "anywhere"])
