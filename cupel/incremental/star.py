"""Update silver and the star schema from a customer extract and the sales change feed, preserving surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    desc_nulls_last,
    lit,
    row_number,
    zeroifnull,
)

from cupel import schemas
from cupel.incremental.feed import (
    ChangeLog,
    get_latest_changes,
    is_valid_change,
    filter_out_deletes,
)
from cupel.operators.history import first_per_key
from cupel.operators.key_set import KeySet
from cupel.operators.numbering import add_row_numbers
from cupel.plans import freshness, gold
from cupel.plans.orders import fact_orders
from cupel.plans.refresh import refresh_layer
from cupel.plans.run_log import RowCounts, LoadError, LoadRun
from cupel.plans.silver import clean_customers, stamp
from cupel.session import memoize, run_steps
from cupel.storage.scratch import materialize, scratch_step
from cupel.storage.table import StagedWrite, Table
from cupel.storage.warehouse import AUDIT, Warehouse

# Batch series in which a merged silver table records the revision of its last full load.
_LOADED_REVISION_KEY = "loaded as"


def run_incremental_load(
    warehouse: Warehouse, extract: DataFrame, feed: DataFrame, load_time: datetime
) -> None:
    """Merge a full ``extract`` of raw customers and raw ``feed`` rows into silver, then update the star schema.

    Dimension keys are looked up again only for orders that appear in the feed or whose customer gains or loses a
    surrogate key. Dimension and fact tables are committed atomically. Feeds may overlap and arrive out of order,
    and an interrupted run is safe to retry.
    """
    _require_current_star(warehouse)
    run = LoadRun()
    log = ChangeLog(warehouse.table("silver", "merged_sales_changes"))
    if (
        log.table.exists()
        and warehouse.table("silver", schemas.SALES).last_number(_LOADED_REVISION_KEY)
        < 0
    ):
        log.table.drop()
    with scratch_step(warehouse.spark):
        run_steps(
            warehouse.spark,
            lambda: log.record(feed, run.batch),
            lambda: _quarantine_invalid_changes(warehouse, feed, run),
        )
        _merge_silver(warehouse, extract, log, load_time, run)
        _update_star(warehouse, log, run)


def _get_loaded_revision(table: Table) -> int:
    recorded_revision = table.last_number(_LOADED_REVISION_KEY)
    return recorded_revision if recorded_revision >= 0 else table.revision()


def _require_current_star(warehouse: Warehouse) -> None:
    """Raise if gold predates the last full load. Pending merges are allowed, as an interrupted run can leave them."""
    fact = ("gold", "fact_sales")
    for source in freshness.TABLE_DEPENDENCIES[fact]:
        if freshness.get_recorded_revision(
            warehouse, fact, source
        ) < _get_loaded_revision(warehouse.table(*source)):
            raise LoadError(
                f"gold is older than the last load of {'.'.join(source)}; refresh it first"
            )


def _quarantine_invalid_changes(
    warehouse: Warehouse, feed: DataFrame, run: LoadRun
) -> None:
    table = warehouse.table(AUDIT, "unusable_sales_changes")
    invalid_changes = feed.where(~is_valid_change())
    table.append(
        invalid_changes.exceptAll(table.read()) if table.exists() else invalid_changes,
        run.batch,
    )


def _merge_silver(
    warehouse: Warehouse,
    extract: DataFrame,
    log: ChangeLog,
    load_time: datetime,
    run: LoadRun,
) -> None:
    def stage_write(name: str, table: Table) -> tuple[StagedWrite, RowCounts]:
        batches = [
            *freshness.get_recorded_source_revisions(warehouse, "silver", name),
            f"{_LOADED_REVISION_KEY}#{_get_loaded_revision(table)}",
        ]
        if name == schemas.CUSTOMERS:
            incoming = extract
            merged = _upsert_customers(
                table.read(), stamp(clean_customers(extract), name, load_time)
            )
        else:
            incoming, batch = log.unseen_by(table)
            batches.append(batch)
            upserts = filter_out_deletes(get_latest_changes(incoming)).select(
                schemas.BRONZE[name].names
            )
            unaffected = KeySet(incoming, schemas.SALES_LINE_KEY).others(table.read())
            merged = unaffected.unionByName(stamp(upserts, name, load_time))
        return table.draft(merged).holding(*batches), RowCounts(
            rows_in=incoming.count()
        )

    refresh_layer(
        warehouse, "silver", (schemas.CUSTOMERS, schemas.SALES), stage_write, run
    ).raise_if_failed()


def _upsert_customers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming customers, except where the existing record is newer."""
    combined = existing.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumn("is_stored", lit(False))
    )
    return first_per_key(
        combined, ["cst_id"], [desc_nulls_last("cst_create_date"), "is_stored"]
    ).drop("is_stored")


def _update_star(warehouse: Warehouse, log: ChangeLog, run: LoadRun) -> None:
    table_names = [
        name
        for name in gold.list_tables_to_publish(warehouse)
        if name != "dim_products"
    ]
    source_revisions = {
        name: freshness.get_current_source_revisions(warehouse, "gold", name)
        for name in table_names
    }
    silver = warehouse.layer("silver")
    existing_star = gold.read_star(warehouse)
    changes, batch = log.unseen_by(warehouse.table("gold", "fact_sales"))
    get_customers = memoize(
        lambda: materialize(
            _assign_stable_surrogate_keys(
                gold.build_customer_rows(silver), existing_star.dim_customers
            )
        )
    )
    builders = {
        "dim_customers": get_customers,
        "fact_sales": lambda: _replace_affected_orders(
            existing_star, get_customers(), silver.sales, changes
        ),
        "fact_orders": lambda: fact_orders(silver.sales, get_customers()),
    }

    def stage_write(name: str, table: Table) -> tuple[StagedWrite, RowCounts]:
        return (
            table.draft(builders[name]()).holding(*source_revisions[name], batch),
            RowCounts(),
        )

    refresh_layer(
        warehouse, "gold", table_names, stage_write, run, all_or_nothing=True
    ).raise_if_failed()


def _assign_stable_surrogate_keys(
    customers: DataFrame, existing: DataFrame
) -> DataFrame:
    """Reuse surrogate keys by customer ID and row number. Unmatched rows get new keys after the current maximum."""
    customer_window = Window.partitionBy("customer_id")
    keys = existing.select("customer_id", "customer_key")
    keys = keys.withColumn(
        "nth", row_number().over(customer_window.orderBy("customer_key"))
    )
    ranked = customers.withColumn(
        "nth", row_number().over(customer_window.orderBy(*gold.CUSTOMER_SORT_COLUMNS))
    )
    joined = materialize(
        ranked.join(keys, ["customer_id", "nth"], "left").select(existing.columns)
    )
    (max_key,) = existing.agg(zeroifnull(F.max("customer_key"))).first()
    unmatched = joined.where("customer_key IS NULL").drop("customer_key")
    new_rows = add_row_numbers(
        unmatched, gold.CUSTOMER_SORT_COLUMNS, "customer_key", first=max_key + 1
    )
    return joined.dropna(subset="customer_key").union(new_rows)


def _replace_affected_orders(
    existing_star: gold.StarSchema,
    customers: DataFrame,
    sales: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Rebuild affected orders in full, because fact rows do not retain the product and customer natural keys."""

    def null_safe_order_key(column: str) -> Column:
        return coalesce(concat(lit("no. "), column), lit("none")).alias("order")

    key_counts = (
        existing_star.dim_customers.union(customers)
        .groupBy("customer_id", "customer_key")
        .count()
    )
    rekeyed_customers = key_counts.where("count = 1").selectExpr(
        "customer_id AS sls_cust_id"
    )
    rekeyed_lines = KeySet(rekeyed_customers, ["sls_cust_id"]).matching(sales)
    order_numbers = rekeyed_lines.select("sls_ord_num").union(
        changes.select("sls_ord_num")
    )
    affected_orders = KeySet(
        order_numbers.select(null_safe_order_key("sls_ord_num")), ["order"]
    )
    unaffected_facts = affected_orders.others(
        existing_star.fact_sales.select("*", null_safe_order_key("order_number"))
    )
    affected_lines = affected_orders.matching(
        sales.select("*", null_safe_order_key("sls_ord_num"))
    )
    return unaffected_facts.drop("order").union(
        gold.fact_sales(
            affected_lines, gold.Dimensions(customers, existing_star.dim_products)
        )
    )
