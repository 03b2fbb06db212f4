"""Refresh the stale tables of a single layer from the stored upstream layer."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from cupel import schemas
from cupel.plans import condensed, gold
from cupel.plans.freshness import is_stale, get_current_source_revisions
from cupel.plans.run_log import LayerLoadResult
from cupel.plans.silver import load_silver, with_normalized_keys
from cupel.storage.warehouse import Warehouse


def refresh_stale(
    warehouse: Warehouse,
    layer: str,
    load_time: datetime,
    strict_dates: bool = False,
    loose_keys: bool = False,
) -> LayerLoadResult:
    """Rebuild only the ``silver`` or ``gold`` tables that are missing or whose sources have changed."""
    if layer not in ("silver", "gold"):
        raise ValueError(f"{layer} is not built from a stored layer")
    table_names = schemas.TABLES if layer == "silver" else schemas.KEYED_TABLES
    fresh_tables = [
        name
        for name in table_names
        if not is_stale(warehouse, layer, name, directly=True)
    ]
    if layer == "silver":
        raw = warehouse.layer("bronze")
        return load_silver(
            warehouse,
            load_time,
            with_normalized_keys(raw) if loose_keys else raw,
            strict_dates,
            kept=fresh_tables,
        )
    result = gold.publish_star(warehouse, kept=fresh_tables)
    if not result.failure and warehouse.table("gold", "sales_flat").exists():
        refresh_wide_tables(warehouse)
    return result


def refresh_wide_tables(warehouse: Warehouse) -> None:
    """Rebuild the flat sales table and its summary from the published star schema if they are stale."""

    def rebuild_if_stale(name: str, build: Callable[[], DataFrame]) -> None:
        if is_stale(warehouse, "gold", name, directly=True):
            table = warehouse.table("gold", name)
            source_revisions = get_current_source_revisions(warehouse, "gold", name)
            table.commit(table.draft(build()).holding(*source_revisions))

    flat_table = warehouse.table("gold", "sales_flat")
    rebuild_if_stale("sales_flat", lambda: gold.flatten_star(gold.read_star(warehouse)))
    rebuild_if_stale(
        "sales_summary",
        lambda: condensed.sales_summary(condensed.from_flat(flat_table.read())),
    )
