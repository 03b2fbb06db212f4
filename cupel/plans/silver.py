"""Silver layer: one cleaned table per bronze table.

Cleaning rules depend only on raw values, so each table is cleaned in a single projection. Rows are dropped
only from customers, and only customers and products require a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, trim

from cupel import schemas
from cupel.functions import codes, keys
from cupel.functions.dates import null_if_future, parse_int_date
from cupel.functions.measures import default_cost, repair_price, repair_sales
from cupel.layer import Layer
from cupel.operators.columns import conform_to_schema, timestamp_ntz_literal
from cupel.operators.history import derive_end_dates, latest_per_key
from cupel.plans.freshness import get_current_source_revisions
from cupel.plans.refresh import refresh_layer
from cupel.plans.run_log import RowCounts, LayerLoadResult, LoadRun
from cupel.storage.table import StagedWrite, Table
from cupel.storage.warehouse import Warehouse

# Sort columns that break ties between product versions with the same start date.
_VERSION_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")


def get_latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer id."""
    return latest_per_key(raw, "cst_id", "cst_create_date")


def standardize_customer_records(raw: DataFrame) -> DataFrame:
    """Trim customer names and map marital status and gender codes to labels."""
    return raw.withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": codes.marital_status(col("cst_marital_status")),
            "cst_gndr": codes.crm_gender(col("cst_gndr")),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by id and standardize their values."""
    return standardize_customer_records(get_latest_customer_records(raw))


def rebuild_product_end_dates(raw: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Derive end dates from each key's next start date, because source end dates often precede the start date.

    ``tiebreakers`` determine the order of versions whose raw values are identical.
    """
    return derive_end_dates(
        raw,
        ["prd_key"],
        "prd_start_dt",
        "prd_end_dt",
        [*_VERSION_TIEBREAKERS, *tiebreakers],
    )


def standardize_product_versions(raw: DataFrame) -> DataFrame:
    """Split the key into category and product number, fill in costs and spell out product lines."""
    standardized = raw.withColumns(
        {
            "cat_id": keys.category_id(col("prd_key")),
            "prd_key": keys.product_number(col("prd_key")),
            "prd_cost": default_cost(col("prd_cost")),
            "prd_line": codes.product_line(col("prd_line")),
        }
    )
    return standardized.select(
        "prd_id", "cat_id", *(name for name in raw.columns if name != "prd_id")
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Return all product versions with standardized values and rebuilt validity periods."""
    return standardize_product_versions(rebuild_product_end_dates(raw))


def sales_repair_expressions() -> dict[str, Column]:
    """Return the column expressions that repair the sales amount and price of a raw order line."""
    measures = [col(name) for name in schemas.SALES_MEASURES]
    return {"sls_sales": repair_sales(*measures), "sls_price": repair_price(*measures)}


def clean_sales(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse integer dates and repair amounts and prices. Also supports streaming DataFrames.

    With ``strict_dates``, an invalid eight-character date fails the job instead of becoming null.
    """
    parsed_dates = {
        name: parse_int_date(col(name), strict_dates) for name in schemas.SALES_DATES
    }
    return raw.withColumns(parsed_dates | sales_repair_expressions())


def clean_customer_details(raw: DataFrame, today: date) -> DataFrame:
    """Convert the join key to the CRM format, set future birth dates to null and standardize the gender."""
    return raw.withColumns(
        {
            "cid": keys.strip_prefix(col("cid")),
            "bdate": null_if_future(col("bdate"), today),
            "gen": codes.erp_gender(col("gen")),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert the join key to the CRM format and standardize the country."""
    return raw.withColumns(
        {"cid": keys.strip_separators(col("cid")), "cntry": codes.country(col("cntry"))}
    )


def with_normalized_keys(bronze: Layer) -> Layer:
    """Normalize string join keys so they match regardless of case and trailing spaces."""

    def normalize_key(table: str) -> DataFrame:
        key = schemas.TEXT_KEYS[table]
        return bronze[table].withColumn(key, keys.loose_key(col(key)))

    return Layer(normalize_key)


def stamp(df: DataFrame, table: str, load_time: datetime) -> DataFrame:
    """Conform cleaned rows to the silver table schema and add the load timestamp."""
    return conform_to_schema(
        df,
        schemas.SILVER[table],
        {schemas.LOAD_TIME_COLUMN: timestamp_ntz_literal(load_time)},
    )


def build_silver_layer(
    bronze: Layer, load_time: datetime, strict_dates: bool = False
) -> Layer:
    """Derive the six silver tables from bronze without writing them."""
    transforms = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: lambda raw: clean_sales(raw, strict_dates),
        schemas.CUSTOMER_DETAILS: lambda raw: clean_customer_details(
            raw, load_time.date()
        ),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: lambda raw: raw,
    }
    return Layer(
        lambda table: stamp(transforms[table](bronze[table]), table, load_time)
    )


def load_silver(
    warehouse: Warehouse,
    load_time: datetime,
    bronze: Layer | None = None,
    strict_dates: bool = False,
    run: LoadRun | None = None,
    kept: Collection[str] = (),
) -> LayerLoadResult:
    """Fully refresh the silver tables not in ``kept`` from ``bronze`` (default: the warehouse's bronze layer)."""
    raw = bronze or warehouse.layer("bronze")
    observations = {name: Observation() for name in schemas.TABLES}
    observed_bronze = Layer(
        lambda name: raw[name].observe(observations[name], count("*").alias("rows"))
    )
    silver = build_silver_layer(observed_bronze, load_time, strict_dates)

    def stage_table(name: str, table: Table) -> tuple[StagedWrite, RowCounts]:
        sources = get_current_source_revisions(warehouse, "silver", name)
        staged = table.draft(silver[name])
        # Spark prunes empty branches from the plan, including their observed metrics, so fall back to count().
        return staged.holding(*sources), RowCounts(
            observations[name].get["rows"] if staged.rows else raw[name].count()
        )

    return refresh_layer(
        warehouse, "silver", schemas.TABLES, stage_table, run or LoadRun(), kept
    )
