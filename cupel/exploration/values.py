"""Column-level profiling: formats, lengths, signs, and consistency of dates and amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_sub,
    datediff,
    ifnull,
    lit,
    nullif,
    replace,
    substring,
    translate,
    trim,
    upper,
)

from cupel.functions.codes import UNKNOWN
from cupel.functions.dates import EARLIEST_BIRTHDATE, parse_int_date, seconds_between
from cupel.functions.keys import CATEGORY_CODE_LENGTH
from cupel.functions.measures import compute_line_amount, integer_divide
from cupel.functions.text import unpadded_length
from cupel.operators.columns import timestamp_ntz_literal
from cupel.plans.inputs import Source, open_inputs
from cupel.sources.snapshot import SNAPSHOT_TIME, read_bronze, read_sales_feed


def count_frequencies(df: DataFrame, **exprs: Column) -> DataFrame:
    """Count the rows per combination of the named expressions."""
    return df.groupBy(*(expr.alias(name) for name, expr in exprs.items())).agg(
        count("*").alias("row_count")
    )


def _select_sales_line_columns(
    spark: SparkSession, source: Source, **exprs: Column
) -> DataFrame:
    return (
        open_inputs(spark, source)
        .bronze.sales.withColumns(exprs)
        .select("sls_ord_num", "sls_prd_key", *exprs)
    )


def countries_without_padding(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw locations per trimmed country value."""
    return count_frequencies(
        open_inputs(spark, source).bronze.locations, country=trim("cntry")
    )


def genders_without_case(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw ERP customer details per gender value, ignoring case."""
    return count_frequencies(
        open_inputs(spark, source).bronze.customer_details, gender=upper("gen")
    )


def location_key_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the location keys by format pattern, masking digits as 9 and spaces as underscores."""
    pattern = replace(translate("cid", "012345678", "999999999"), lit(" "), lit("_"))
    return count_frequencies(
        open_inputs(spark, source).bronze.locations, pattern=pattern
    )


def category_codes_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Count the product versions per category code, as it appears in the raw key."""
    code = substring("prd_key", 1, CATEGORY_CODE_LENGTH)
    return count_frequencies(
        open_inputs(spark, source).bronze.products, category_code=code
    )


def sales_field_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines by the lengths of their product number and integer order date."""
    return count_frequencies(
        open_inputs(spark, source).bronze.sales,
        product_length=unpadded_length(col("sls_prd_key")),
        date_length=unpadded_length(col("sls_order_dt")),
    )


def product_version_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each product version with its name and id, for reporting to the source system's owner."""
    label = concat("prd_nm", lit(" #"), col("prd_id").cast("string"))
    return open_inputs(spark, source).bronze.products.select(
        "prd_key", label.alias("label")
    )


def lines_by_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines per quantity, treating null as 0."""
    return count_frequencies(
        open_inputs(spark, source).bronze.sales, quantity=ifnull("sls_quantity", lit(0))
    )


def customer_display_names(spark: SparkSession, source: Source) -> DataFrame:
    """Derive a display name for each raw customer record by coalescing last name, first name and customer key."""
    display_name = coalesce("cst_lastname", "cst_firstname", "cst_key", lit(UNKNOWN))
    return open_inputs(spark, source).bronze.customers.select(
        "cst_id", display_name.alias("display_name")
    )


def lines_by_ship_date(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines per raw ship date, treating the sentinel 0 (not yet shipped) as null."""
    return count_frequencies(
        open_inputs(spark, source).bronze.sales, ship_date=nullif("sls_ship_dt", lit(0))
    )


def lines_by_price_size(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines per absolute price."""
    return count_frequencies(
        open_inputs(spark, source).bronze.sales,
        price_size=F.abs(col("sls_price").cast("long")),
    )


def implied_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Show each order line's raw amount alongside the amount derived from its quantity and price."""
    implied_amount = compute_line_amount(col("sls_quantity"), col("sls_price"))
    return _select_sales_line_columns(
        spark, source, stated=col("sls_sales"), implied=implied_amount
    )


def implied_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Show each order line's raw price alongside the price derived from its amount and quantity."""
    implied_price = integer_divide(col("sls_sales"), col("sls_quantity"))
    return _select_sales_line_columns(
        spark, source, stated=col("sls_price"), implied=implied_price
    )


def lines_by_order_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines per order date to detect missing or duplicated days in an extract."""
    return count_frequencies(
        open_inputs(spark, source).bronze.sales,
        order_date=parse_int_date(col("sls_order_dt")),
    )


def version_cutover_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count the product versions by cutover date: the day before the start date, when any previous version ends."""
    return count_frequencies(
        open_inputs(spark, source).bronze.products, cutover=date_sub("prd_start_dt", 1)
    )


def customer_record_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw customer records by record age in days at load time."""
    load_time = timestamp_ntz_literal(SNAPSHOT_TIME)
    age_days = datediff(load_time.cast("date"), "cst_create_date")
    return count_frequencies(
        read_bronze(spark, data_dir).customers, load_time=load_time, age_days=age_days
    )


def seconds_from_load_to_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the seconds from load time to each change. A negative value means the load already includes the change."""
    seconds = seconds_between(timestamp_ntz_literal(SNAPSHOT_TIME), col("changed_at"))
    return read_sales_feed(spark, data_dir).select(
        "change_id", seconds.alias("seconds")
    )


def birthdates_by_plausibility(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw birth dates that are too old, in the future, plausible or missing."""
    inputs = open_inputs(spark, source)
    birthdate = col("bdate")
    details = inputs.bronze.customer_details
    return count_frequencies(
        details,
        too_old=birthdate < EARLIEST_BIRTHDATE,
        in_future=birthdate > inputs.today,
    )
