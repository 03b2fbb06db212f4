"""Data quality checks for the CRM and ERP tables. Each returns the failing rows and passes if there are none.

Bronze and silver share their column names, so the single-table checks run on either layer.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cupel import schemas
from cupel.functions.dates import EARLIEST_BIRTHDATE, is_eight_digit_number
from cupel.functions.keys import strip_separators
from cupel.functions.measures import is_inconsistent
from cupel.layer import Layer
from cupel.operators import checks
from cupel.operators.columns import union_all
from cupel.operators.joins import Lookup, join, join_all
from cupel.operators.quantiles import exact_quantiles, value_counts
from cupel.plans.condensed import customer_copies
from cupel.plans.gold import StarSchema
from cupel.storage.scratch import materialize

# A price is an outlier if it is above or below its product's median by more than this factor.
OUTLIER_FACTOR = 10


def find_duplicate_or_null_ids(customers: DataFrame) -> DataFrame:
    """Find duplicate or null values in the ``cst_id`` primary key."""
    return checks.find_duplicate_keys(customers, ["cst_id"], include_null=True)


def find_untrimmed_first_names(customers: DataFrame) -> DataFrame:
    """Find customer records whose first name has leading or trailing spaces."""
    return checks.find_untrimmed_values(customers, ["cst_firstname"])


def find_untrimmed_product_names(products: DataFrame) -> DataFrame:
    """Find product names with leading or trailing spaces."""
    return checks.find_untrimmed_values(products.select("prd_nm"), ["prd_nm"])


def find_null_or_negative_costs(products: DataFrame) -> DataFrame:
    """Find null or negative product costs."""
    return checks.find_out_of_range(
        products.select("prd_cost"), "prd_cost", low=0, include_null=True
    )


def find_versions_ending_before_start(products: DataFrame) -> DataFrame:
    """Find product versions whose end date precedes their start date."""
    return checks.find_out_of_order(products, "prd_start_dt", ["prd_end_dt"])


def materialize_suspect_sales(sales: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Materialize the few order lines that could fail a row-level check, to avoid a full scan per check."""
    flagged = checks.mark_orphans(
        sales, {"sls_prd_key": clean_products.select("prd_key")}
    )
    failure_conditions = [
        col("sls_prd_key_is_orphan"),
        checks.is_out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        is_inconsistent(*map(col, schemas.SALES_MEASURES)),
    ]
    if dict(sales.dtypes)["sls_order_dt"] == "int":
        failure_conditions.append(~is_eight_digit_number(col("sls_order_dt")))
    return materialize(flagged.where(checks.any_of(failure_conditions)))


def find_sales_with_unknown_products(
    sales: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Find order lines whose product key matches no product version, using null-aware matching."""
    return checks.orphans(
        sales, "sls_prd_key", clean_products, "prd_key", null_aware=True
    )


def find_malformed_order_dates(raw_sales: DataFrame) -> DataFrame:
    """Find raw order dates that are not positive eight-digit numbers."""
    return checks.find_invalid_int_dates(
        raw_sales.select("sls_order_dt"), "sls_order_dt"
    )


def find_sales_with_dates_out_of_order(sales: DataFrame) -> DataFrame:
    """Find order lines whose order date is after the ship date or due date."""
    return checks.find_out_of_order(
        sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]
    )


def find_inconsistent_sales_measures(sales: DataFrame) -> DataFrame:
    """Find sales measures that are null, are not positive or violate ``amount = quantity * price``."""
    measures = schemas.SALES_MEASURES
    return checks.find_inconsistent_measures(sales.select(*measures), *measures)


def find_implausible_birthdates(customer_details: DataFrame, today: date) -> DataFrame:
    """Find distinct birth dates that are implausibly old or in the future."""
    return checks.get_distinct_values(
        checks.find_out_of_range(customer_details, "bdate", EARLIEST_BIRTHDATE, today),
        ["bdate"],
    )


def find_orphan_locations(
    locations: DataFrame, clean_customers: DataFrame
) -> DataFrame:
    """Find locations whose key matches no customer, and flag those that match once the key is cleaned."""
    crm_keys = materialize(clean_customers.select("cst_key").distinct()).withColumn(
        "is_known", lit(True)
    )
    flagged = join(
        locations.select("cid", "cntry"),
        crm_keys.toDF("cid", "is_found"),
        ["cid"],
        stored=True,
    )
    flagged = flagged.selectExpr("cid", "cntry", "is_found IS NULL AS cid_is_orphan")
    unmatched = checks.orphans(flagged, "cid", crm_keys, "cst_key", null_aware=True)
    rejoined = join(
        unmatched.withColumn("cst_key", strip_separators(col("cid"))),
        crm_keys,
        ["cst_key"],
        stored=True,
    )
    return rejoined.select(
        "cid", "cntry", col("is_known").isNotNull().alias("matches_when_cleaned")
    )


def find_unused_categories(
    categories: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Find category ids that no product version references, using null-aware matching."""
    return checks.orphans(
        categories.select("id"), "id", clean_products, "cat_id", null_aware=True
    )


def find_untrimmed_categories(categories: DataFrame) -> DataFrame:
    """Find categories with leading or trailing spaces in any label."""
    return checks.find_untrimmed_values(categories, ["cat", "subcat", "maintenance"])


def find_customer_join_fanout(silver: Layer) -> DataFrame:
    """Find customers that fan out in the two ERP joins. Matches are counted without producing the joined rows."""
    return (
        customer_copies(silver).where("customer_copies > 1").toDF("cst_id", "row_count")
    )


def find_duplicate_erp_keys(silver: Layer) -> DataFrame:
    """Find duplicate keys in the ERP tables, which fan out a customer's sales when joined.

    If ``distinct_rows`` is 1, the extra rows are exact duplicates and can be dropped. Otherwise the rows
    conflict and need manual resolution.
    """

    def find_duplicates(table: str) -> DataFrame:
        row_counts = (
            silver[table]
            .dropna(subset=["cid"])
            .groupBy(*schemas.BRONZE[table].names)
            .count()
        )
        by_key = row_counts.groupBy(lit(table).alias("table_name"), "cid")
        return by_key.agg(
            F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
        ).where("row_count > 1")

    return union_all(
        map(find_duplicates, (schemas.CUSTOMER_DETAILS, schemas.LOCATIONS))
    )


def find_duplicate_product_numbers(dim_products: DataFrame) -> DataFrame:
    """Find the product numbers that stand in the dimension more than once, and so multiply their sales."""
    return checks.find_duplicate_keys(
        dim_products.selectExpr("product_number AS prd_key"), ["prd_key"]
    )


def find_facts_without_customer(star: StarSchema) -> DataFrame:
    """Find fact rows with no match in the customer dimension."""
    return checks.orphans(
        star.fact_sales, "customer_key", star.dim_customers, "customer_key"
    )


def find_facts_without_product(star: StarSchema) -> DataFrame:
    """Find fact rows with no match in the product dimension."""
    return checks.orphans(
        star.fact_sales, "product_key", star.dim_products, "product_key"
    )


def find_duplicate_order_lines(sales: DataFrame) -> DataFrame:
    """Find duplicate order lines; ``distinct_rows`` above 1 means their values conflict.

    Duplicates are rare, so only the two key columns are shuffled for the whole table, and full rows are
    shuffled only for duplicate keys.
    """
    key = list(schemas.SALES_LINE_KEY)
    keyed_sales = sales.dropna(subset=key)
    variants = join(
        keyed_sales,
        checks.find_duplicate_keys(keyed_sales, key),
        key,
        "inner",
        reduced=True,
    ).distinct()
    return variants.groupBy(*key, "row_count").agg(count("*").alias("distinct_rows"))


def find_inconsistent_orders(clean_sales: DataFrame) -> DataFrame:
    """Find orders whose lines have different customers or order dates. Nulls are ignored."""
    orders = clean_sales.dropna(subset=["sls_ord_num"]).groupBy("sls_ord_num")
    return orders.agg(
        count("*").alias("line_count"),
        (~F.min("sls_cust_id").eqNullSafe(F.max("sls_cust_id"))).alias(
            "several_customers"
        ),
        (~F.min("sls_order_dt").eqNullSafe(F.max("sls_order_dt"))).alias(
            "several_dates"
        ),
    ).where("several_customers OR several_dates")


def find_price_outliers(
    clean_sales: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Find order lines priced above or below their product's exact median by more than ``factor``.

    These lines pass the other checks because amount still equals quantity times price. Outliers are detected
    among each product's distinct prices, and only that small result is joined back to the order lines.
    """
    priced_sales = clean_sales.where("sls_price > 0").select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price"
    )
    prices = materialize(value_counts(priced_sales, ["sls_prd_key"], "sls_price"))
    medians = exact_quantiles(
        prices, ["sls_prd_key"], "sls_price", {"median_price": Fraction(1, 2)}
    )
    price = col("sls_price")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    outliers = join_all(
        prices.drop("count"),
        Lookup(medians, ["sls_prd_key"], "inner", where=is_outlier, reduced=True),
    )
    return join(
        priced_sales, outliers, ["sls_prd_key", "sls_price"], "inner", reduced=True
    )
