"""Profile each cleansing rule in isolation: every distinct raw input, its cleaned value and its row count."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, trim

from cupel import schemas
from cupel.functions import codes, dates, keys, measures
from cupel.plans.gold import integrate_customers
from cupel.plans.inputs import Source, open_inputs


def profile_cleaning_rule(
    df: DataFrame, input_cols: Sequence[str], rule: Callable[..., Column]
) -> DataFrame:
    """Count the rows per combination of ``input_cols`` and add the output of ``rule`` as ``cleaned``."""
    counts = df.groupBy(*input_cols).agg(count("*").alias("row_count"))
    return counts.select(
        *input_cols, rule(*map(col, input_cols)).alias("cleaned"), "row_count"
    )


def effect_on_names(spark: SparkSession, source: Source) -> DataFrame:
    """Show how the customers' first and last names are trimmed."""
    names = open_inputs(spark, source).bronze.customers.selectExpr(
        "stack(2, cst_firstname, cst_lastname) AS name"
    )
    return profile_cleaning_rule(names, ["name"], trim)


def effect_on_marital_status(spark: SparkSession, source: Source) -> DataFrame:
    """Show how marital status codes are spelled out."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.customers,
        ["cst_marital_status"],
        codes.marital_status,
    )


def effect_on_crm_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Show how CRM gender codes map to labels."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.customers, ["cst_gndr"], codes.crm_gender
    )


def effect_on_category_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Show the category id extracted from each product key."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.products, ["prd_key"], keys.category_id
    )


def effect_on_product_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Show which product number each product key gives."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.products, ["prd_key"], keys.product_number
    )


def effect_on_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Show which product costs are replaced with the default."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.products, ["prd_cost"], measures.default_cost
    )


def effect_on_product_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Show how product line codes map to labels."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.products, ["prd_line"], codes.product_line
    )


def effect_on_sales_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Show the date parsed from each integer in the three sales date columns, or null if it is invalid."""
    int_dates = open_inputs(spark, source).bronze.sales.select(
        explode(array(*schemas.SALES_DATES)).alias("number")
    )
    return profile_cleaning_rule(int_dates, ["number"], dates.parse_int_date)


def effect_on_sales_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Show the cleaned amount for each combination of raw amount, quantity and price."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.sales,
        schemas.SALES_MEASURES,
        measures.repair_sales,
    )


def effect_on_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Show the cleaned price for each combination of raw amount, quantity and price."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.sales,
        schemas.SALES_MEASURES,
        measures.repair_price,
    )


def effect_on_detail_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Show how the prefix is stripped from ERP customer detail keys."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.customer_details, ["cid"], keys.strip_prefix
    )


def effect_on_birthdates(spark: SparkSession, source: Source) -> DataFrame:
    """Show which birth dates are set to null because they are in the future."""
    inputs = open_inputs(spark, source)
    details = inputs.bronze.customer_details
    return profile_cleaning_rule(
        details,
        ["bdate"],
        lambda birthdate: dates.null_if_future(birthdate, inputs.today),
    )


def effect_on_erp_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Show how ERP gender values are standardised."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.customer_details, ["gen"], codes.erp_gender
    )


def effect_on_location_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Show how hyphens are stripped from ERP location keys."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.locations, ["cid"], keys.strip_separators
    )


def effect_on_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Show how country codes and names are standardised."""
    return profile_cleaning_rule(
        open_inputs(spark, source).bronze.locations, ["cntry"], codes.country
    )


def effect_of_gender_precedence(spark: SparkSession, source: Source) -> DataFrame:
    """Show how many dimension rows use the CRM gender and how many fall back to the ERP gender."""
    return profile_cleaning_rule(
        integrate_customers(open_inputs(spark, source).silver),
        ["cst_gndr", "gen"],
        codes.prefer_source,
    )
