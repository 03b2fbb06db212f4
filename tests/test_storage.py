"""Tests that table writes are atomic, batches are idempotent, and operations only delete files they own."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, nullif

from cupel import schemas
from cupel.plans import setup
from cupel.session import run_steps
from cupel.storage.scratch import materialize, scratch_step, get_checkpoint_location
from cupel.storage.table import ColumnWidthExceededError
from cupel.storage.warehouse import Warehouse
from tests.support import Stopped, to_multiset, stopping_after


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "numbers")


def exists(file):
    return Path(file.removeprefix("file:")).exists()


def ids(table):
    """Return the table's sorted IDs, asserting that direct and catalog reads match."""
    stored_ids = sorted(row.id for row in table.read().collect())
    assert stored_ids == sorted(
        row.id for row in table.spark.table(table.sql_name).collect()
    )
    return stored_ids


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, table):
    previous_df = table.replace(spark.range(3))
    table.replace(spark.range(5, 7))
    assert ids(table) == [5, 6]
    assert previous_df.count() == 3
    assert len(table.unused_folders()) == 1


def test_failed_replace_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('disk on fire')) AS id"
            )
        )
    assert ids(table) == [0, 1, 2]


def test_append_is_idempotent_when_job_fails_after_commit(spark, table):
    assert table.append(spark.range(2), "first")
    with stopping_after(1), pytest.raises(Stopped):
        table.append(spark.range(2, 4), "second")
    assert not table.append(spark.range(2, 4), "second")
    assert ids(table) == [0, 1, 2, 3]


def test_catalog_table_reflects_appends_overwrites_and_schema_changes(spark, table):
    for df in (spark.range(1).selectExpr("id", "'x' AS text"), spark.range(1)):
        table.replace(df)
        assert ids(table) == [0]
        for batch_id in ("second", "third"):
            table.append(df, batch_id)
        assert to_multiset(spark.table(table.sql_name)) == to_multiset(df.collect() * 3)
    table.replace(spark.range(7, 8))
    assert ids(table) == [7]
    assert [
        entry.name
        for entry in spark.catalog.listTables(table.sql_name.partition(".")[0])
    ] == ["numbers"]


def test_batch_series_tracks_only_its_high_water_mark(spark, table):
    table.append(spark.range(1), "stream#9")
    table.append(spark.range(1, 2), "stream#10")
    committed = {
        batch_id: table.holds(batch_id)
        for batch_id in ("stream#2", "stream#10", "stream#11", "other#0")
    }
    assert committed == {
        "stream#2": True,
        "stream#10": True,
        "stream#11": False,
        "other#0": False,
    }


def test_update_rewrites_only_specified_partitions(spark, table):
    partition_expr = nullif(floor(col("id") / 10), lit(2))
    table.replace(spark.range(0, 30, 5), partition_expr)
    unchanged_files = set(table.read(["0"]).inputFiles())
    table.update(
        spark.range(11, 12), "fix", partition=partition_expr, replacing=["1", "none"]
    )
    assert ids(table) == [0, 5, 11]
    assert unchanged_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="does not replace"):
        table.update(spark.range(1), "stray", partition=partition_expr, replacing=["1"])


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="does not have the columns"):
        table.append(spark.range(1).toDF("other"), "batch")


def test_compaction_merges_appended_files_and_preserves_rows_and_batch_ids(
    spark, table
):
    for batch_number in range(4):
        table.append(
            spark.range(batch_number, batch_number + 1, numPartitions=1),
            f"stream#{batch_number}",
        )
    table.compact()
    assert ids(table) == [0, 1, 2, 3]
    assert len(table.read().inputFiles()) == 2
    assert table.holds("stream#3")


def test_reopened_warehouse_discovers_tables_and_reads_later_commits(
    spark, warehouse, table
):
    table.replace(spark.range(2))
    reopened = Warehouse(spark, warehouse.folder.location, f"{warehouse.name}_again")
    reopened.publish()
    assert ids(reopened.table("silver", "numbers")) == [0, 1]
    table.replace(spark.range(5))
    assert reopened.table("silver", "numbers").read().count() == 5


def test_view_reflects_table_overwrites(spark, warehouse, table):
    table.replace(spark.range(2))
    warehouse.publish_view(
        "gold", "even", f"SELECT id FROM {table.sql_name} WHERE id % 2 = 0"
    )
    table.replace(spark.range(3, 7))
    assert to_multiset(spark.table(f"{warehouse.name}_gold.even")) == to_multiset(
        [(4,), (6,)]
    )
    Warehouse(spark, warehouse.folder.location, f"{warehouse.name}_again").publish()
    table.replace(spark.range(0))
    assert to_multiset(spark.table(f"{warehouse.name}_again_gold.even")) == to_multiset(
        [(4,), (6,)]
    )


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "taken")
    spark.sql(f"CREATE DATABASE taken_silver LOCATION '{tmp_path / 'theirs'}'")
    spark.range(3).write.saveAsTable("taken_silver.numbers")
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.table("silver", "numbers").replace(spark.range(1))
    assert spark.table("taken_silver.numbers").count() == 3


def test_setup_creates_twelve_empty_tables_and_drops_others_only_on_reset(
    spark, warehouse, table
):
    table.replace(spark.range(2))
    locations = warehouse.table("bronze", schemas.LOCATIONS)
    locations.replace(spark.sql("SELECT 'K1' AS cid, 'DE' AS cntry"))
    setup.create_layers(warehouse)
    setup.create_tables(warehouse)

    columns = to_multiset(setup.list_columns(warehouse))
    assert len(columns) == 32 + 39
    assert {
        ("bronze", "crm_cust_info", "cst_gndr", 6, "text", 10),
        ("bronze", "crm_sales_details", "sls_order_dt", 4, "int", None),
        ("silver", "crm_prd_info", "cat_id", 2, "text", 50),
        ("silver", "crm_sales_details", "sls_order_dt", 4, "date", None),
        ("silver", "crm_sales_details", "sls_price", 9, "bigint", None),
        ("silver", "erp_loc_a101", "dwh_create_date", 3, "timestamp", None),
    } <= set(columns)
    assert spark.table(locations.sql_name).isEmpty()
    assert table.exists()

    files = table.read().inputFiles()
    setup.create_layers(warehouse, reset=True)
    assert warehouse.tables() == []
    assert not spark.catalog.tableExists(table.sql_name)
    assert all(map(exists, files))


def test_setup_is_repeatable_and_column_widths_persist_across_write_modes(
    spark, warehouse
):
    setup.create_tables(warehouse)
    columns = to_multiset(setup.list_columns(warehouse))
    locations = warehouse.table("bronze", schemas.LOCATIONS)
    spark.sql(f"INSERT INTO {locations.sql_name} VALUES ('by', 'SQL')")
    setup.create_tables(warehouse)
    assert spark.table(locations.sql_name).isEmpty()

    valid_df = spark.sql("SELECT repeat('𝒜', 50) AS cid, string(NULL) AS cntry")
    locations.replace(valid_df)
    locations.append(valid_df, "more")
    too_wide_df = valid_df.union(spark.sql("SELECT 'K1', 'DE' || space(49)"))
    for write in (locations.replace, lambda df: locations.append(df, "wide")):
        with pytest.raises(ColumnWidthExceededError) as exc_info:
            write(too_wide_df)
        assert (exc_info.value.rows, exc_info.value.columns) == (1, ["cntry"])
    assert to_multiset(spark.table(locations.sql_name)) == to_multiset(
        valid_df.collect() * 2
    )
    assert to_multiset(setup.list_columns(warehouse)) == columns


def test_rejects_path_traversal_in_table_names(warehouse):
    with pytest.raises(ValueError, match="lower-case"):
        warehouse.table("silver", "../elsewhere")


def test_step_removes_only_its_own_scratch_files(spark):
    def create_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0]

    existing_file = create_scratch_file()
    with scratch_step(spark):
        step_files = [create_scratch_file(), *run_steps(spark, create_scratch_file)]
    assert [
        exists(file) for file in (existing_file, *step_files, create_scratch_file())
    ] == [True, False, False, True]


def test_cluster_requires_explicit_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///checkpoints"}
    )
    assert get_checkpoint_location(configured_spark) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_location(SimpleNamespace(sparkContext=context, conf={}))
