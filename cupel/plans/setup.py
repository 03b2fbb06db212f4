"""Create the warehouse layers and their declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cupel import schemas
from cupel.session import create_local_dataframe, run_concurrently
from cupel.storage import catalog
from cupel.storage.warehouse import DATA_LAYERS, Warehouse

_LAYER_SCHEMAS = {"bronze": schemas.BRONZE, "silver": schemas.SILVER}
_TABLES = [(layer, name) for layer, tables in _LAYER_SCHEMAS.items() for name in tables]
_TYPE_LABELS = {"string": "text", "timestamp_ntz": "timestamp"}
_COLUMN_LIST_SCHEMA = "layer string, table_name string, column_name string, position int, kind string, width int"


def create_layers(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the bronze, silver and gold databases. Existing data is dropped only if ``reset`` is set."""
    if reset:
        warehouse.reset()
    for layer in DATA_LAYERS:
        warehouse.database(layer)


def create_tables(warehouse: Warehouse, keep_existing: bool = False) -> None:
    """Create the twelve empty bronze and silver tables, replacing existing ones unless ``keep_existing`` is set."""

    def create_table(table_id: tuple[str, str]) -> None:
        layer, name = table_id
        table = warehouse.table(layer, name)
        if not (keep_existing and table.exists()):
            table.create(_LAYER_SCHEMAS[layer][name])

    run_concurrently(warehouse.spark, create_table, _TABLES)


def list_columns(warehouse: Warehouse) -> DataFrame:
    """Return the catalog's column metadata for the bronze and silver tables."""

    def describe_table(table_id: tuple[str, str]) -> list[tuple]:
        sql_name = warehouse.table(*table_id).sql_name
        varchar_lengths = catalog.read_varchar_lengths(warehouse.spark, sql_name)
        return [
            (
                *table_id,
                column,
                position,
                _TYPE_LABELS.get(sql_type, sql_type),
                varchar_lengths.get(column),
            )
            for position, (column, sql_type) in enumerate(
                warehouse.spark.table(sql_name).dtypes, start=1
            )
        ]

    tables = run_concurrently(warehouse.spark, describe_table, _TABLES)
    return create_local_dataframe(
        warehouse.spark,
        [column for table in tables for column in table],
        _COLUMN_LIST_SCHEMA,
    )
