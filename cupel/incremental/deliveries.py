"""Merge batches from source systems into a loaded warehouse.

The first batch of each type initializes its target tables from the last full load. Later full loads do not affect them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.incremental.customers import CustomerRegister
from cupel.incremental.products import ProductHistory
from cupel.incremental.star import run_incremental_load
from cupel.incremental.summary import RunningSummary
from cupel.plans.silver import clean_customers
from cupel.storage.warehouse import Warehouse


def merge_customers(warehouse: Warehouse, location: str, batch: str) -> DataFrame:
    """Upsert a full extract of raw customers into the register and return row counts by merge action."""
    register = CustomerRegister(warehouse)
    if not register.table.exists():
        register.load(warehouse.layer("silver").customers)
    register.merge(
        clean_customers(
            _read_parquet(warehouse, location, schemas.BRONZE[schemas.CUSTOMERS])
        ),
        batch,
    )
    return register.read().groupBy("action").count()


def merge_products(warehouse: Warehouse, location: str, batch: str) -> DataFrame:
    """Merge new raw product versions into the history and return row counts by merge action."""
    history = ProductHistory(warehouse)
    if not history.table.exists():
        history.load(warehouse.layer("bronze").products)
    history.merge(
        _read_parquet(warehouse, location, schemas.BRONZE[schemas.PRODUCTS]), batch
    )
    return history.read().groupBy("action").count()


def merge_sales(warehouse: Warehouse, location: str, batch: str) -> DataFrame:
    """Apply a change feed batch to the current order lines and the sales summary, and return the summary."""
    summary = _get_or_init_summary(warehouse)
    summary.merge(_read_parquet(warehouse, location, schemas.SALES_FEED), batch)
    return summary.read()


def refresh_summary(warehouse: Warehouse, location: str, batch: str) -> DataFrame:
    """Apply a change feed batch to the summary only. The next ``merge_sales`` updates the order lines."""
    summary = _get_or_init_summary(warehouse)
    summary.refresh(_read_parquet(warehouse, location, schemas.SALES_FEED), batch)
    return summary.read()


def update_star(
    warehouse: Warehouse, extract_path: str, feed_path: str, load_time: datetime
) -> None:
    """Merge a full extract of raw customers and a change feed batch into silver and the star schema."""
    customers = _read_parquet(
        warehouse, extract_path, schemas.BRONZE[schemas.CUSTOMERS]
    )
    run_incremental_load(
        warehouse,
        customers,
        _read_parquet(warehouse, feed_path, schemas.SALES_FEED),
        load_time,
    )


def _get_or_init_summary(warehouse: Warehouse) -> RunningSummary:
    summary = RunningSummary(warehouse)
    if not summary.table.exists():
        summary.load(warehouse.layer("silver"))
    return summary


def _read_parquet(warehouse: Warehouse, location: str, schema: StructType) -> DataFrame:
    return warehouse.spark.read.schema(schemas.varchar_to_string(schema)).parquet(
        location
    )
