"""Gold layer: a star schema of customers, products and sales, and the denormalized table built from it.

The sources enforce no key constraints. A customer with two ERP rows appears twice in the dimension, which duplicates
their sales in the fact table. These duplicates are deliberately left for the integration checks to report.

Surrogate keys are dense and are reassigned on every build, so fact tables and their dimensions are always
committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from cupel.functions.codes import prefer_source
from cupel.layer import Layer
from cupel.operators.checks import mark_orphans
from cupel.operators.columns import select_as
from cupel.operators.history import filter_current_versions
from cupel.operators.joins import Lookup, join, join_all, join_wide
from cupel.operators.numbering import add_row_numbers
from cupel.plans.freshness import get_current_source_revisions
from cupel.plans.orders import fact_orders
from cupel.plans.refresh import refresh_layer
from cupel.plans.run_log import RowCounts, LayerLoadResult, LoadRun
from cupel.schemas import KEYED_TABLES, STAR_TABLES
from cupel.session import memoize, run_concurrently, run_steps
from cupel.storage.scratch import materialize, scratch_step
from cupel.storage.table import StagedWrite, Table
from cupel.storage.warehouse import Warehouse

# Map silver columns to their business names in gold, in gold's column order.
_CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "new_gen": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
_PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

CUSTOMER_COLUMNS = tuple(_CUSTOMER_COLUMN_MAP.values())
PRODUCT_COLUMNS = tuple(_PRODUCT_COLUMN_MAP.values())
FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)
SUMMARY_GROUP_COLUMNS = ("order_year", "country", "category")

# Sort orders for surrogate keys. They break all ties between distinct rows, so key assignment is deterministic.
CUSTOMER_SORT_COLUMNS = ("customer_id", "country", "gender", "birthdate")
_PRODUCT_SORT_COLUMNS = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


@dataclass(frozen=True)
class Dimensions:
    """The customer and product dimensions that order lines are joined to."""

    customers: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class StarSchema:
    """The sales fact table and the dimensions it references."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def integrate_customers(silver: Layer) -> DataFrame:
    """Join CRM customers to both ERP sources. ``new_gen`` is the resolved gender, with the CRM taking precedence."""
    details = select_as(
        silver.customer_details, {"cid": "cst_key", "bdate": "bdate", "gen": "gen"}
    )
    locations = select_as(silver.locations, {"cid": "cst_key", "cntry": "cntry"})
    joined = join_all(
        silver.customers, Lookup(details, ["cst_key"]), Lookup(locations, ["cst_key"])
    )
    return joined.withColumn("new_gen", prefer_source(col("cst_gndr"), col("gen")))


def with_categories(versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Join ERP category labels to product versions, keeping products that have no matching category."""
    labels = categories.selectExpr("id AS cat_id", "cat", "subcat", "maintenance")
    return join(versions, labels, ["cat_id"], stored=True)


def build_customer_rows(silver: Layer) -> DataFrame:
    """Return the customer dimension without its surrogate key."""
    return select_as(integrate_customers(silver), _CUSTOMER_COLUMN_MAP)


def build_product_rows(silver: Layer) -> DataFrame:
    """Return the product dimension (current versions only) without its surrogate key."""
    current_products = filter_current_versions(silver.products, "prd_end_dt")
    return select_as(
        with_categories(current_products, silver.categories), _PRODUCT_COLUMN_MAP
    )


def dim_customers(silver: Layer) -> DataFrame:
    """Build the customer dimension."""
    return add_row_numbers(
        build_customer_rows(silver), CUSTOMER_SORT_COLUMNS, "customer_key"
    )


def dim_products(silver: Layer) -> DataFrame:
    """Build the product dimension."""
    return add_row_numbers(
        build_product_rows(silver), _PRODUCT_SORT_COLUMNS, "product_key"
    )


def build_dimensions(silver: Layer) -> Dimensions:
    """Build both dimensions concurrently."""
    builders = (dim_customers, dim_products)
    return Dimensions(
        *run_concurrently(
            silver.categories.sparkSession, lambda build: build(silver), builders
        )
    )


def join_sales_to_dimensions(
    sales: DataFrame, dimensions: Dimensions, *attributes: str
) -> DataFrame:
    """Join cleaned order lines to the given ``attributes`` of the materialized dimensions, and apply business names.

    The result has the same grain as the fact table regardless of the requested attributes: one row per order line
    and matching pair of dimension rows. The current product version is used regardless of the order date.
    """
    return join_all(
        sales, *_dimension_lookups(dimensions, attributes)
    ).withColumnsRenamed(SALES_COLUMN_MAP)


def _dimension_lookups(
    dimensions: Dimensions, attributes: Collection[str]
) -> tuple[Lookup, Lookup]:
    def build_lookup(dimension: DataFrame, natural_key: str, join_key: str) -> Lookup:
        columns = [name for name in attributes if name in dimension.columns]
        return Lookup(
            dimension.selectExpr(f"{natural_key} AS {join_key}", *columns),
            [join_key],
            stored=True,
        )

    products = build_lookup(dimensions.products, "product_number", "sls_prd_key")
    customers = build_lookup(dimensions.customers, "customer_id", "sls_cust_id")
    return products, customers


def fact_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace the natural keys of cleaned order lines with surrogate keys. Unmatched lines get a null key."""
    return join_sales_to_dimensions(
        sales, dimensions, "product_key", "customer_key"
    ).select(*FACT_COLUMNS)


def build_orphan_star(silver: Layer) -> StarSchema:
    """Build both dimensions and only the orphan fact rows, with the same flag columns that ``mark_orphans`` adds."""
    product_numbers = filter_current_versions(silver.products, "prd_end_dt").select(
        "prd_key"
    )
    customer_ids = silver.customers.select("cst_id")
    dimensions, flagged = run_steps(
        customer_ids.sparkSession,
        lambda: build_dimensions(silver),
        lambda: mark_orphans(
            silver.sales, {"sls_prd_key": product_numbers, "sls_cust_id": customer_ids}
        ),
    )
    orphans = fact_sales(
        flagged.where("sls_prd_key_is_orphan OR sls_cust_id_is_orphan"), dimensions
    )
    orphan_flags = {
        f"{key}_is_orphan": col(key).isNull() for key in ("product_key", "customer_key")
    }
    return StarSchema(
        dimensions.customers,
        dimensions.products,
        materialize(orphans.withColumns(orphan_flags)),
    )


def filter_star_to_orphans(star: StarSchema) -> StarSchema:
    """Filter a stored star schema's fact table to its flagged orphan rows, like ``build_orphan_star``."""
    dimensions_by_key = {
        "product_key": star.dim_products,
        "customer_key": star.dim_customers,
    }
    flagged = mark_orphans(
        star.fact_sales,
        {key: dimension.select(key) for key, dimension in dimensions_by_key.items()},
    )
    return replace(
        star,
        fact_sales=materialize(
            flagged.where("product_key_is_orphan OR customer_key_is_orphan")
        ),
    )


def flatten_star(star: StarSchema) -> DataFrame:
    """Denormalize a stored star schema by joining all customer and product attributes to the fact table."""
    products = Lookup(star.dim_products, ["product_key"], stored=True)
    customers = Lookup(star.dim_customers, ["customer_key"], stored=True)
    columns = dict.fromkeys(
        [
            *star.fact_sales.columns,
            *star.dim_customers.columns,
            *star.dim_products.columns,
        ]
    )
    return join_wide(star.fact_sales, products, customers).select(*columns)


def sales_flat(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the same rows as ``flatten_star`` directly from cleaned order lines, using two joins instead of four."""
    attributes = (*CUSTOMER_COLUMNS, *PRODUCT_COLUMNS)
    joined = join_wide(
        sales,
        *_dimension_lookups(dimensions, ("product_key", "customer_key", *attributes)),
    )
    return joined.withColumnsRenamed(SALES_COLUMN_MAP).selectExpr(
        *FACT_COLUMNS, *attributes
    )


def with_order_year(flat_sales: DataFrame) -> DataFrame:
    """Add the calendar year of the order."""
    return flat_sales.withColumn("order_year", year("order_date"))


def list_tables_to_publish(
    warehouse: Warehouse, wanted: Collection[str] = ()
) -> list[str]:
    """List the tables with surrogate keys that are requested in ``wanted`` or already exist."""
    return [
        name
        for name in KEYED_TABLES
        if name in wanted or warehouse.table("gold", name).exists()
    ]


def publish_star(
    warehouse: Warehouse,
    silver: Layer | None = None,
    run: LoadRun | None = None,
    wanted: Collection[str] = STAR_TABLES,
    kept: Collection[str] = (),
) -> LayerLoadResult:
    """Build the ``wanted`` tables and any existing tables that share their surrogate keys, and commit them atomically.

    Tables in ``kept`` are read from storage instead of being rebuilt.
    """
    silver_layer = silver or warehouse.layer("silver")
    table_names = list_tables_to_publish(warehouse, wanted)
    source_revisions = {
        name: get_current_source_revisions(warehouse, "gold", name)
        for name in table_names
    }

    def make_loader(
        name: str, build: Callable[[Layer], DataFrame]
    ) -> Callable[[], DataFrame]:
        return memoize(
            lambda: (
                warehouse.table("gold", name).read()
                if name in kept
                else build(silver_layer)
            )
        )

    get_customers = make_loader("dim_customers", dim_customers)
    get_products = make_loader("dim_products", dim_products)
    builders = {
        "dim_customers": get_customers,
        "dim_products": get_products,
        "fact_sales": lambda: fact_sales(
            silver_layer.sales, Dimensions(get_customers(), get_products())
        ),
        "fact_orders": lambda: fact_orders(silver_layer.sales, get_customers()),
    }

    def stage_table(name: str, table: Table) -> tuple[StagedWrite, RowCounts]:
        return (
            table.draft(builders[name]()).holding(*source_revisions[name]),
            RowCounts(),
        )

    with scratch_step(warehouse.spark):
        return refresh_layer(
            warehouse,
            "gold",
            table_names,
            stage_table,
            run or LoadRun(),
            kept,
            all_or_nothing=True,
        )


def read_star(warehouse: Warehouse) -> StarSchema:
    """Read a consistent snapshot of the published star schema, with all tables from the same build."""
    tables = [warehouse.table("gold", name) for name in STAR_TABLES]
    while True:
        versions = [table.version() for table in tables]
        star = StarSchema(*(table.read() for table in tables))
        if versions == [table.version() for table in tables]:
            return star
