"""A condensed form of the flat sales table for reporting, with few columns and no join fan-out.

Duplicate dimension rows fan out order lines in the flat table. Reports need only the multiplicity, so duplicates
are counted rather than materialized: each row represents ``line_count`` rows of the flat table, and its
``sales_amount`` and ``quantity`` are their totals.

A dimension with no requested attributes is reduced to its few duplicate keys, which avoids shuffling the sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc

from cupel.layer import Layer
from cupel.operators.joins import Lookup, join, join_all
from cupel.plans import gold
from cupel.session import run_steps
from cupel.storage.scratch import materialize

CUSTOMER_ATTRIBUTES = ("customer_id", "country")

_MEASURES = ("sales_amount", "quantity", "line_count")
_NATURAL_KEYS = {"sls_prd_key": "product_number", "sls_cust_id": "customer_id"}


def customer_copies(silver: Layer, by_country: bool = False) -> DataFrame:
    """Count the dimension rows for each ``customer_id`` as ``customer_copies``, optionally per ``country``."""

    def build_count_lookup(
        source: DataFrame, count_col: str, *group_cols: Column
    ) -> Lookup:
        counts = source.groupBy(col("cid").alias("cst_key"), *group_cols).agg(
            count("*").alias(count_col)
        )
        return Lookup(
            counts if group_cols else counts.where(col(count_col) > 1),
            ["cst_key"],
            reduced=True,
        )

    country_cols = [col("cntry").alias("country")] if by_country else []
    match_counts = join_all(
        silver.customers.selectExpr("cst_id AS customer_id", "cst_key"),
        build_count_lookup(silver.customer_details, "details"),
        build_count_lookup(silver.locations, "locations", *country_cols),
    )
    multiplicity = _at_least_one("details") * _at_least_one("locations")
    return match_counts.withColumn("customer_copies", multiplicity).drop(
        "cst_key", "details", "locations"
    )


def build_condensed_dimensions(silver: Layer, *attributes: str) -> gold.Dimensions:
    """Materialize both dimensions with only their natural key, the requested ``attributes`` and a row count."""
    if unknown := sorted(
        set(attributes) - {*CUSTOMER_ATTRIBUTES, *gold.PRODUCT_COLUMNS}
    ):
        raise ValueError(f"sales cannot be condensed by {unknown}")

    def materialize_dim(counts: DataFrame) -> DataFrame:
        has_attributes = not set(attributes).isdisjoint(counts.columns)
        return materialize(
            counts if has_attributes else counts.where(col(counts.columns[-1]) > 1)
        )

    product_cols = [
        name for name in gold.PRODUCT_COLUMNS if name in ("product_number", *attributes)
    ]
    customers, products = run_steps(
        silver.categories.sparkSession,
        lambda: materialize_dim(customer_copies(silver, "country" in attributes)),
        lambda: materialize_dim(
            gold.build_product_rows(silver)
            .groupBy(*product_cols)
            .agg(count("*").alias("product_copies"))
        ),
    )
    return gold.Dimensions(customers, products)


def condense_sales(
    sales: DataFrame, dims: gold.Dimensions, *attributes: str
) -> DataFrame:
    """Join cleaned order lines to the output of ``build_condensed_dimensions``, adding the requested ``attributes``."""
    lines = _join_dimension(
        from_flat(sales.withColumnsRenamed(gold.SALES_COLUMN_MAP)),
        dims.products,
        "sls_prd_key",
        attributes,
    )
    return _join_dimension(lines, dims.customers, "sls_cust_id", attributes)


def summarize_sales(silver: Layer) -> DataFrame:
    """Compute the ``sales_summary`` from the silver tables.

    Order lines are pre-aggregated by customer, year and category to eliminate hot keys in the customer join.
    """
    dims = build_condensed_dimensions(silver, "country", "category")
    lines = from_flat(silver.sales.withColumnsRenamed(gold.SALES_COLUMN_MAP))
    year = trunc("order_date", "year").alias("order_date")
    grouped = _join_dimension(
        lines, dims.products, "sls_prd_key", ["category"]
    ).groupBy("sls_cust_id", year, "category")
    return sales_summary(
        _join_dimension(
            grouped.agg(*_sum_measures()), dims.customers, "sls_cust_id", ["country"]
        )
    )


def from_flat(flat_df: DataFrame) -> DataFrame:
    """Convert a flat sales table to the condensed format by setting ``line_count`` to 1 on every row."""
    return flat_df.withColumn("line_count", lit(1).cast("long"))


def sales_summary(sales: DataFrame) -> DataFrame:
    """Aggregate condensed sales by order year, country and category."""
    return (
        gold.with_order_year(sales)
        .groupBy(*gold.SUMMARY_GROUP_COLUMNS)
        .agg(*_sum_measures())
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _join_dimension(
    lines: DataFrame, dimension: DataFrame, sales_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Join one dimension's attributes, and multiply each line's measures by the number of matching dimension rows."""
    attribute_cols = [name for name in attributes if name in dimension.columns]
    key_expr = f"{_NATURAL_KEYS[sales_key]} AS {sales_key}"
    count_col = dimension.columns[-1]
    joined = join(
        lines,
        dimension.selectExpr(key_expr, *attribute_cols, count_col),
        [sales_key],
        stored=True,
    )
    return joined.withColumns(
        {name: col(name) * _at_least_one(count_col) for name in _MEASURES}
    ).drop(count_col)


def _at_least_one(count_col: str) -> Column:
    """Return the match count, defaulting to 1 because a left join keeps unmatched rows."""
    return coalesce(count_col, lit(1))
