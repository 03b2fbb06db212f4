"""Quarantine order lines that still fail validation after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from cupel import schemas
from cupel.functions.measures import is_inconsistent
from cupel.layer import Layer
from cupel.operators.checks import is_out_of_order, mark_orphans
from cupel.session import run_concurrently
from cupel.storage.warehouse import AUDIT, Warehouse


def with_quarantine_reasons(silver: Layer) -> DataFrame:
    """Add a comma-separated ``reasons`` column listing each cleaned order line's failed rules; empty if valid."""
    parent_keys = {
        "sls_prd_key": silver.products.select("prd_key"),
        "sls_cust_id": silver.customers.select("cst_id"),
    }
    failure_conditions = {
        "missing_date": col("sls_order_dt").isNull(),
        "date_order": is_out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        "measures": is_inconsistent(*map(col, schemas.SALES_MEASURES)),
        "unknown_product": col("sls_prd_key_is_orphan"),
        "unknown_customer": col("sls_cust_id_is_orphan"),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    return mark_orphans(silver.sales, parent_keys).select(
        *schemas.BRONZE[schemas.SALES].names, reasons.alias("reasons")
    )


def quarantine_sales(warehouse: Warehouse, silver: Layer) -> DataFrame:
    """Overwrite ``silver.validated_sales`` and ``audit.quarantined_sales``, and return the quarantined rows."""
    order_lines = with_quarantine_reasons(silver)
    quarantine_table = warehouse.table(AUDIT, "quarantined_sales")
    outputs = {
        warehouse.table("silver", "validated_sales"): order_lines.where(
            "reasons = ''"
        ).drop("reasons"),
        quarantine_table: order_lines.where("reasons != ''"),
    }
    staged_writes = run_concurrently(
        warehouse.spark, lambda table: table.draft(outputs[table]), outputs
    )
    for table, staged in zip(outputs, staged_writes, strict=True):
        table.commit(staged)
    return quarantine_table.read()
