"""Load jobs that run on a snapshot folder. Each writes to a scratch warehouse and returns the result."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cupel import schemas
from cupel.functions.measures import total
from cupel.operators.columns import conform_to_schema, union_all, timestamp_ntz_literal
from cupel.plans import bronze, condensed, erasure, gold, run_log, setup, silver
from cupel.plans.export import export_sales
from cupel.plans.full_load import load_typed_tables
from cupel.plans.inputs import SnapshotInputs
from cupel.sources import extracts
from cupel.sources.snapshot import (
    SNAPSHOT_TIME,
    read_bronze,
    read_extract_lines,
    read_next_customers,
)
from cupel.storage.scratch import materialize, new_scratch_folder
from cupel.storage.warehouse import Warehouse

RELOAD_INTERVAL = timedelta(hours=6)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshot's schemas, create the layers and the twelve empty target tables, and list their columns."""
    for table_name, expected_schema in schemas.BRONZE.items():
        actual_schema = spark.read.parquet(
            f"{data_dir}/{table_name}.parquet"
        ).schema.simpleString()
        if (
            actual_schema.lower()
            != schemas.varchar_to_string(expected_schema).simpleString()
        ):
            raise ValueError(
                f"the snapshot's {table_name} is not laid out as declared: {actual_schema}"
            )
    warehouse = Warehouse.scratch(spark)
    setup.create_layers(warehouse)
    setup.create_tables(warehouse)
    return setup.list_columns(warehouse)


def bronze_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archived extract line that cannot be loaded, with its source file and rejection reason."""
    warehouse = Warehouse.scratch(spark)
    rejected = extracts.find_rejected_lines(read_extract_lines(spark, data_dir))
    bronze.quarantine_lines(warehouse, rejected, "archive")
    return bronze.read_quarantined_lines(warehouse).drop("batch")


def raw_sales_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw order lines to bronze and read them back by their qualified SQL table name."""
    table = Warehouse.scratch(spark).table("bronze", schemas.SALES)
    table.replace(read_bronze(spark, data_dir).sales)
    return spark.table(table.sql_name)


def refresh_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw customers, then fully overwrite them with the next extract."""
    table = Warehouse.scratch(spark).table("bronze", schemas.CUSTOMERS)
    table.replace(read_bronze(spark, data_dir).customers)
    return table.replace(read_next_customers(spark, data_dir))


def load_customers_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver customer table from a subset of its columns, leaving names null and defaulting the load time."""
    customers = silver.clean_customers(read_bronze(spark, data_dir).customers)
    defaults = {schemas.LOAD_TIME_COLUMN: timestamp_ntz_literal(SNAPSHOT_TIME)}
    conformed = conform_to_schema(
        customers.drop("cst_firstname", "cst_lastname"),
        schemas.SILVER[schemas.CUSTOMERS],
        defaults,
    )
    return (
        Warehouse.scratch(spark).table("silver", schemas.CUSTOMERS).replace(conformed)
    )


def stamped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to the raw locations, leaving the other columns unchanged."""
    return silver.stamp(
        read_bronze(spark, data_dir).locations, schemas.LOCATIONS, SNAPSHOT_TIME
    )


def _refresh_silver_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return (
        Warehouse.scratch(spark)
        .table("silver", table_name)
        .replace(SnapshotInputs(spark, data_dir).silver[table_name])
    )


def silver_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each customer, with names trimmed and codes mapped to labels."""
    return _refresh_silver_table(spark, data_dir, schemas.CUSTOMERS)


def silver_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product versions with split keys, defaults for missing costs, product line labels and derived end dates."""
    return _refresh_silver_table(spark, data_dir, schemas.PRODUCTS)


def silver_crm_sales_details(
    spark: SparkSession, data_dir: str, strict_dates: bool = False
) -> DataFrame:
    """Load order lines with parsed dates and corrected amounts and prices."""
    sales = silver.build_silver_layer(
        SnapshotInputs(spark, data_dir).bronze, SNAPSHOT_TIME, strict_dates
    ).sales
    return Warehouse.scratch(spark).table("silver", schemas.SALES).replace(sales)


def silver_erp_cust_az12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP customer details with CRM-format keys, no future birth dates and standardized gender values."""
    return _refresh_silver_table(spark, data_dir, schemas.CUSTOMER_DETAILS)


def silver_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP customer locations with CRM-format keys and standardized country names."""
    return _refresh_silver_table(spark, data_dir, schemas.LOCATIONS)


def silver_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP product categories with the load timestamp added."""
    return _refresh_silver_table(spark, data_dir, schemas.CATEGORIES)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, reload it with the load time advanced by ``RELOAD_INTERVAL``, and return per-table statistics."""
    warehouse = Warehouse.scratch(spark)
    raw = SnapshotInputs(spark, data_dir).bronze
    silver.load_silver(warehouse, SNAPSHOT_TIME, raw).raise_if_failed()
    reload_result = silver.load_silver(warehouse, SNAPSHOT_TIME + RELOAD_INTERVAL, raw)
    reload_result.raise_if_failed()
    silver_layer = warehouse.layer("silver")
    return union_all(
        _describe_stored(result, silver_layer[result.table])
        for result in reload_result.tables
    )


def _describe_stored(result: run_log.TableLoadResult, df: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(f"count_if({name} IS NULL)" for name in df.columns)
    return df.agg(
        lit(result.table).alias("table_name"),
        lit(result.status).alias("status"),
        lit(result.counts.rows_in).cast("long").alias("rows_in"),
        count("*").alias("rows_out"),
        expr(null_count_expr).alias("null_values"),
        F.min(schemas.LOAD_TIME_COLUMN).alias("loaded_at"),
        lit(result.seconds).alias("seconds"),
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and return its counts, durations and errors per table, per source system and for the layer."""
    warehouse = Warehouse.scratch(spark)
    silver.load_silver(warehouse, SNAPSHOT_TIME, SnapshotInputs(spark, data_dir).bronze)
    return run_log.read(warehouse).drop("run_id", "attempt", "logged_at_utc")


def current_products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a SQL view of the current product versions in silver, and return its rows."""
    warehouse = Warehouse.scratch(spark)
    products_table = warehouse.table("silver", schemas.PRODUCTS)
    products_table.replace(SnapshotInputs(spark, data_dir).silver.products)
    query = f"SELECT prd_id, cat_id, prd_key, prd_nm FROM {products_table.sql_name} WHERE prd_end_dt IS NULL"
    return warehouse.publish_view("gold", "current_products", query)


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension: CRM customers joined to both ERP sources, with dense surrogate keys."""
    dimension = gold.dim_customers(SnapshotInputs(spark, data_dir).silver)
    return Warehouse.scratch(spark).table("gold", "dim_customers").replace(dimension)


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension: current versions joined to their categories, with dense surrogate keys."""
    dimension = gold.dim_products(SnapshotInputs(spark, data_dir).silver)
    return Warehouse.scratch(spark).table("gold", "dim_products").replace(dimension)


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table and the dimensions it references."""
    warehouse = Warehouse.scratch(spark)
    gold.publish_star(
        warehouse, SnapshotInputs(spark, data_dir).silver
    ).raise_if_failed()
    return gold.read_star(warehouse).fact_sales


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table (one row per order) and the customer dimension it references."""
    warehouse = Warehouse.scratch(spark)
    table_names = ("dim_customers", "fact_orders")
    gold.publish_star(
        warehouse, SnapshotInputs(spark, data_dir).silver, wanted=table_names
    ).raise_if_failed()
    return warehouse.table("gold", "fact_orders").read()


def _build_sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    silver_layer = SnapshotInputs(spark, data_dir).silver
    return gold.sales_flat(silver_layer.sales, gold.build_dimensions(silver_layer))


def gold_sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one denormalized row per sale, with all customer and product attributes."""
    return (
        Warehouse.scratch(spark)
        .table("gold", "sales_flat")
        .replace(_build_sales_flat(spark, data_dir))
    )


def gold_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales, quantity and line count aggregated by order year, country and category."""
    summary = condensed.summarize_sales(SnapshotInputs(spark, data_dir).silver)
    return Warehouse.scratch(spark).table("gold", "sales_summary").replace(summary)


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema before and after the next customer extract, and summarize its SQL views each time."""
    warehouse = Warehouse.scratch(spark)
    silver.load_silver(
        warehouse, SNAPSHOT_TIME, SnapshotInputs(spark, data_dir).bronze
    ).raise_if_failed()
    gold.publish_star(warehouse).raise_if_failed()
    stats_before = _describe_published(warehouse, phase=1)

    customers = silver.clean_customers(read_next_customers(spark, data_dir))
    warehouse.table("silver", schemas.CUSTOMERS).replace(
        silver.stamp(customers, schemas.CUSTOMERS, SNAPSHOT_TIME)
    )
    gold.publish_star(warehouse).raise_if_failed()
    return stats_before.unionByName(_describe_published(warehouse, phase=2))


def _describe_published(warehouse: Warehouse, phase: int) -> DataFrame:
    """Return row counts and key sums per published view. Views are resolved eagerly, so later builds have no effect."""

    def summarize_view(name: str) -> DataFrame:
        df = warehouse.spark.sql(f"SELECT * FROM {warehouse.database('gold')}.{name}")
        key_columns = [
            key for key in ("customer_key", "product_key") if key in df.columns
        ]
        return df.agg(
            lit(phase).alias("phase"),
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            count(sum(col(key) for key in key_columns)).alias("keyed_rows"),
            sum(total(key) for key in key_columns).alias("key_sum"),
        )

    return union_all(summarize_view(name) for name in schemas.STAR_TABLES)


def export_gold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat sales table as CSV partitioned by order year, and return the control totals of the files."""
    return export_sales(
        _build_sales_flat(spark, data_dir), new_scratch_folder(spark, "exports")
    )


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers, erase customers missing from the next extract, and return row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    raw = read_bronze(spark, data_dir)
    load_typed_tables(warehouse, raw, SNAPSHOT_TIME)
    counts_before = materialize(
        _count_rows(warehouse).selectExpr(
            "layer", "table_name", "rows_after AS rows_before"
        )
    )
    deleted_ids = raw.customers.select("cst_id").subtract(
        read_next_customers(spark, data_dir).select("cst_id").distinct()
    )
    erasure.erase_customers(warehouse, deleted_ids, SNAPSHOT_TIME)
    return counts_before.join(_count_rows(warehouse), ["layer", "table_name"])


def _count_rows(warehouse: Warehouse) -> DataFrame:
    def count_table_rows(layer: str, name: str) -> DataFrame:
        customer_column = {
            schemas.SALES: "sls_cust_id",
            "fact_sales": "customer_key",
        }.get(name)
        null_count_expr = (
            f"count_if({customer_column} IS NULL)"
            if customer_column
            else "bigint(NULL)"
        )
        return (
            warehouse.table(layer, name)
            .read()
            .selectExpr(
                f"'{layer}' AS layer",
                f"'{name}' AS table_name",
                "count(*) AS rows_after",
                f"{null_count_expr} AS anonymous_rows",
            )
        )

    tables_by_layer = {
        "bronze": schemas.TABLES,
        "silver": schemas.TABLES,
        "gold": schemas.STAR_TABLES,
    }
    return union_all(
        count_table_rows(layer, name)
        for layer, names in tables_by_layer.items()
        for name in names
    )
