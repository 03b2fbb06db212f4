"""Spark SQL catalog registration. Entries are external tables and views, so catalog operations never modify data files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cupel.schemas import get_varchar_lengths, varchar_to_string

# Spark loses VARCHAR(n) when a table's location changes, so each length is also stored as a property with this prefix.
_WIDTH_PROPERTY_PREFIX = "width."

# Cache of registered partitions, keyed by application ID and backing table name.
_known_partitions: dict[tuple[str, str], set[str]] = {}


@dataclass(frozen=True)
class CatalogEntry:
    """A table or view ``name`` and the data folders under ``location`` that back it."""

    name: str
    schema: StructType
    location: str
    parts: Sequence[str]


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )


def drop_views(spark: SparkSession, database: str) -> None:
    """Drop all non-temporary views in a database."""
    for view in (
        spark.sql(f"SHOW VIEWS IN {database}").where("NOT isTemporary").collect()
    ):
        spark.sql(f"DROP VIEW {database}.`{view.viewName}`")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop a table, or a view and its backing table, from the catalog."""
    table_type = _get_table_type(spark, name)
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
        unregister(spark, _partitions_table_name(name))
    elif table_type:
        spark.sql(f"DROP TABLE {name}")


def register_entry(spark: SparkSession, entry: CatalogEntry) -> None:
    """Register one folder as an external table, or several as a view. Updates are atomic unless the type changes."""
    current_type = _get_table_type(spark, entry.name)
    target_type = "EXTERNAL" if len(entry.parts) == 1 else "VIEW"
    query = _register_partitions(spark, entry) if target_type == "VIEW" else None
    if current_type not in (None, target_type):
        unregister(spark, entry.name)
    location = _quote_sql_string(f"{entry.location}/{entry.parts[0]}")
    if query:
        spark.sql(
            f"{'ALTER' if current_type == target_type else 'CREATE'} VIEW {entry.name} AS {query}"
        )
    elif current_type == target_type:
        spark.sql(f"ALTER TABLE {entry.name} SET LOCATION {location}")
    else:
        spark.sql(
            f"CREATE TABLE {entry.name} {_table_ddl(entry.schema)} LOCATION {location}"
        )


def register_entries_atomically(
    spark: SparkSession, switch_view: str, entries: Sequence[CatalogEntry]
) -> None:
    """Update several catalog entries atomically.

    Each entry is a static view over its own UNION ALL branch of ``switch_view``, the only view that references data
    folders. The optimizer prunes the other branches, so the indirection adds no read cost.
    """
    if not entries:
        spark.sql(f"DROP VIEW IF EXISTS {switch_view}")
        return
    members = {entry.name.rpartition(".")[2]: entry for entry in entries}
    null_structs = {
        name: f"CAST(NULL AS {varchar_to_string(entry.schema).simpleString()})"
        for name, entry in members.items()
    }
    new_members = [
        name
        for name, entry in members.items()
        if not _get_table_type(spark, entry.name)
    ]
    branches = []
    for member, entry in members.items():
        columns = ", ".join(
            f"{value} AS {name}"
            for name, value in (null_structs | {member: "struct(*)"}).items()
        )
        branches.append(
            f"SELECT '{member}' AS member, {columns} FROM ({_register_partitions(spark, entry)})"
        )
    command = "ALTER" if spark.catalog.tableExists(switch_view) else "CREATE"
    spark.sql(f"{command} VIEW {switch_view} AS {' UNION ALL '.join(branches)}")
    for member in new_members:
        spark.sql(
            f"CREATE VIEW {members[member].name} AS SELECT {member}.* FROM {switch_view} WHERE member = '{member}'"
        )


def read_varchar_lengths(spark: SparkSession, name: str) -> dict[str, int]:
    """Read the VARCHAR column lengths from the table properties."""
    table_name = (
        _partitions_table_name(name) if _get_table_type(spark, name) == "VIEW" else name
    )
    properties = spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
    return {
        key.removeprefix(_WIDTH_PROPERTY_PREFIX): int(value)
        for key, value in properties
        if key.startswith(_WIDTH_PROPERTY_PREFIX)
    }


def _register_partitions(spark: SparkSession, entry: CatalogEntry) -> str:
    """Register the entry's folders as partitions of a backing table and return a query that selects them.

    Partitions are added one at a time, but a view over the returned query can be updated atomically.
    """
    backing_table = _partitions_table_name(entry.name)
    registered_parts = _known_partitions.setdefault(
        (spark.sparkContext.applicationId, backing_table), set()
    )
    if not _get_table_type(spark, backing_table):
        ddl = f"{_table_ddl(entry.schema, '_part string')} PARTITIONED BY (_part)"
        spark.sql(
            f"CREATE TABLE {backing_table} {ddl} LOCATION {_quote_sql_string(entry.location)}"
        )
        registered_parts.clear()
    if new_parts := [part for part in entry.parts if part not in registered_parts]:
        partition_specs = (
            f"PARTITION (_part = {_quote_sql_string(part)}) LOCATION {_quote_sql_string(f'{entry.location}/{part}')}"
            for part in new_parts
        )
        spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        registered_parts.update(new_parts)
    return f"SELECT * EXCEPT (_part) FROM {backing_table} WHERE _part IN ({', '.join(map(_quote_sql_string, entry.parts))})"


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return the table type of ``name``, or None if it does not exist.

    Views without a backing table are rejected. So are managed tables, since dropping one would delete its files.
    """
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "EXTERNAL" or (
        table_type == "VIEW" and spark.catalog.tableExists(_partitions_table_name(name))
    ):
        return table_type
    raise ValueError(
        f"{name} is taken by a table or view that does not belong to this warehouse"
    )


def _partitions_table_name(name: str) -> str:
    return f"{name}__parts"


def _table_ddl(schema: StructType, *extra_columns: str) -> str:
    columns = ", ".join(
        [
            *(f"`{field.name}` {field.dataType.simpleString()}" for field in schema),
            *extra_columns,
        ]
    )
    properties = ", ".join(
        f"'{_WIDTH_PROPERTY_PREFIX}{name}' = '{length}'"
        for name, length in get_varchar_lengths(schema).items()
    )
    return f"({columns}) USING parquet" + (
        f" TBLPROPERTIES ({properties})" if properties else ""
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
