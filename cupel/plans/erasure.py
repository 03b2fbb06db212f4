"""Erase customers from bronze, silver and the star schema. Their sales are retained with a null customer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, every, lit, nullif, when

from cupel import schemas
from cupel.functions import keys
from cupel.operators.columns import union_all
from cupel.operators.joins import join
from cupel.plans.freshness import TABLE_DEPENDENCIES
from cupel.plans.layers import refresh_stale
from cupel.plans.refresh import refresh_layer
from cupel.plans.run_log import RowCounts, LoadError, LoadRun
from cupel.storage.scratch import materialize, scratch_step
from cupel.storage.table import StagedWrite, Table
from cupel.storage.warehouse import Warehouse

# Rewrite the customer table last, because a rerun needs it to look up the customer numbers to erase.
_ERASURE_ORDER = (
    schemas.CUSTOMER_DETAILS,
    schemas.LOCATIONS,
    schemas.SALES,
    schemas.CUSTOMERS,
)
_TABLE_REFS = [*(("bronze", name) for name in schemas.TABLES), *TABLE_DEPENDENCIES]
_ID_COLUMNS = ("cst_id", "sls_cust_id", "customer_id")
_NUMBER_COLUMNS = ("cst_key", "cid", "customer_number")
_KEY_NORMALIZERS = {
    schemas.CUSTOMER_DETAILS: keys.strip_prefix,
    schemas.LOCATIONS: keys.strip_separators,
}


def erase_customers(
    warehouse: Warehouse, ids: DataFrame, load_time: datetime, loose_keys: bool = False
) -> list[str]:
    """Erase the customers in the single-column ``ids``, and any of their numbers that no remaining customer shares.

    Rewrites bronze, rebuilds silver and gold from it, then verifies that no matching rows remain in any layer. An
    interrupted run is safe to rerun. Tables written by merges, streams, checks and models are not covered.

    Superseded table versions written by this run are deleted. Those from earlier runs are left in place and their
    folders are returned; the erasure is complete only once the storage retention job has deleted them.
    """
    with scratch_step(warehouse.spark):
        erased_ids = materialize(
            ids.toDF("id").dropna().distinct().withColumn("is_erased", lit(True))
        )
        erased_numbers = materialize(
            _find_numbers_to_erase(
                warehouse.table("bronze", schemas.CUSTOMERS).read(), erased_ids
            )
        )

        def stage_table(name: str, table: Table) -> tuple[StagedWrite, RowCounts]:
            flagged = _flag_erased_rows(table, "bronze", erased_ids, erased_numbers)
            if name == schemas.SALES:
                retained = flagged.withColumn(
                    "sls_cust_id", when(~col("is_erased"), col("sls_cust_id"))
                )
            else:
                retained = flagged.where("NOT is_erased")
            return table.draft(retained.select(schemas.BRONZE[name].names)), RowCounts()

        refresh_layer(
            warehouse, "bronze", _ERASURE_ORDER, stage_table, LoadRun()
        ).raise_if_failed()
        for layer in ("silver", "gold"):
            refresh_stale(
                warehouse, layer, load_time, loose_keys=loose_keys
            ).raise_if_failed()
        _verify_erasure(warehouse, erased_ids, erased_numbers)

    tables = [warehouse.table(*table_ref) for table_ref in _TABLE_REFS]
    for table in tables:
        table.remove_own_unused_folders()
    return [folder for table in tables for folder in table.unused_folders()]


def _number(raw_number: Column) -> Column:
    return nullif(keys.loose_key(raw_number), lit(""))


def _find_numbers_to_erase(customers: DataFrame, erased_ids: DataFrame) -> DataFrame:
    id_number_pairs = customers.select(
        col("cst_id").alias("id"), _number(col("cst_key")).alias("number")
    ).dropna()
    by_number = join(id_number_pairs, erased_ids, ["id"], stored=True).groupBy("number")
    return by_number.agg(
        every(col("is_erased").isNotNull()).alias("has_erased_number")
    ).where("has_erased_number")


def _flag_erased_rows(
    table: Table, layer: str, erased_ids: DataFrame, erased_numbers: DataFrame
) -> DataFrame:
    """Read the table and add an ``is_erased`` flag, matching on whichever customer id and number columns it has."""
    df, flag_columns = table.read(), []
    for name in set(_ID_COLUMNS) & set(df.columns):
        df = join(df.withColumn("id", col(name)), erased_ids, ["id"], stored=True)
        flag_columns.append("is_erased")
    for name in set(_NUMBER_COLUMNS) & set(df.columns):
        normalize = _KEY_NORMALIZERS.get(table.name) if layer == "bronze" else None
        number = _number(normalize(col(name)) if normalize else col(name))
        df = join(
            df.withColumn("number", number), erased_numbers, ["number"], stored=True
        )
        flag_columns.append("has_erased_number")
    return df.withColumn("is_erased", coalesce(*flag_columns, lit(False)))


def _verify_erasure(
    warehouse: Warehouse, erased_ids: DataFrame, erased_numbers: DataFrame
) -> None:
    existing_tables = [
        (layer, table)
        for layer, name in _TABLE_REFS
        if (table := warehouse.table(layer, name)).exists()
    ]
    remaining_matches = union_all(
        _flag_erased_rows(table, layer, erased_ids, erased_numbers)
        .where("is_erased")
        .select(lit(table.sql_name).alias("name"))
        for layer, table in existing_tables
    )
    if table_names := sorted(
        row.name for row in remaining_matches.distinct().collect()
    ):
        raise LoadError(f"erased customers remain in {', '.join(table_names)}")
