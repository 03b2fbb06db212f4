"""Detect stale tables. Each table records the revisions of the source tables it was built from."""

from __future__ import annotations

from cupel import schemas
from cupel.storage.warehouse import Warehouse

TableRef = tuple[str, str]

_CUSTOMER_SOURCES = (schemas.CUSTOMERS, schemas.CUSTOMER_DETAILS, schemas.LOCATIONS)
TABLE_DEPENDENCIES: dict[TableRef, list[TableRef]] = {
    **{("silver", name): [("bronze", name)] for name in schemas.TABLES},
    ("gold", "dim_customers"): [("silver", name) for name in _CUSTOMER_SOURCES],
    ("gold", "dim_products"): [
        ("silver", schemas.PRODUCTS),
        ("silver", schemas.CATEGORIES),
    ],
    ("gold", "fact_sales"): [("silver", name) for name in schemas.TABLES],
    ("gold", "fact_orders"): [
        ("silver", name) for name in (schemas.SALES, *_CUSTOMER_SOURCES)
    ],
    ("gold", "sales_flat"): [
        ("gold", "dim_customers"),
        ("gold", "dim_products"),
        ("gold", "fact_sales"),
    ],
    ("gold", "sales_summary"): [("gold", "sales_flat")],
}


def get_current_source_revisions(
    warehouse: Warehouse, layer: str, name: str
) -> list[str]:
    """Return the current revisions of a table's sources as batch ids. Call this before reading the sources."""
    return [
        f"{_batch_series_name(source)}#{warehouse.table(*source).revision()}"
        for source in TABLE_DEPENDENCIES[layer, name]
    ]


def get_recorded_source_revisions(
    warehouse: Warehouse, layer: str, name: str
) -> list[str]:
    """Return the source revisions that the stored table was built from, as batch ids."""
    revisions = {
        source: get_recorded_revision(warehouse, (layer, name), source)
        for source in TABLE_DEPENDENCIES[layer, name]
    }
    return [
        f"{_batch_series_name(source)}#{revision}"
        for source, revision in revisions.items()
        if revision >= 0
    ]


def get_recorded_revision(
    warehouse: Warehouse, table: TableRef, source: TableRef
) -> int:
    """Return the revision of ``source`` that ``table`` was built from, or -1 if none is recorded."""
    return warehouse.table(*table).last_number(_batch_series_name(source))


def is_stale(
    warehouse: Warehouse, layer: str, name: str, directly: bool = False
) -> bool:
    """Return whether the table is missing any upstream change. With ``directly``, check only direct dependencies."""
    return any(
        get_recorded_revision(warehouse, (layer, name), source)
        != warehouse.table(*source).revision()
        or (not directly and is_stale(warehouse, *source))
        for source in TABLE_DEPENDENCIES.get((layer, name), ())
    )


def find_stale_tables(warehouse: Warehouse) -> list[TableRef]:
    """List the existing silver and gold tables that are stale, in dependency order."""
    return [
        ref
        for ref in TABLE_DEPENDENCIES
        if warehouse.table(*ref).exists() and is_stale(warehouse, *ref)
    ]


def _batch_series_name(source: TableRef) -> str:
    return ".".join(source)
