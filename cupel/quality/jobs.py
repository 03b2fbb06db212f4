"""Data quality jobs. ``check_`` jobs return failing rows and ``profile_`` jobs summarize the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel import schemas
from cupel.operators.numbering import sort_rows
from cupel.plans import gold
from cupel.plans.inputs import Source, open_inputs
from cupel.quality import checks, profiles, quarantine, reconciliation, reports
from cupel.sources.snapshot import read_extract_lines


def check_customer_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate or null raw customer ids."""
    return checks.find_duplicate_or_null_ids(
        open_inputs(spark, source).bronze.customers
    )


def check_customer_name_spaces(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw customer records whose first name has leading or trailing spaces."""
    return checks.find_untrimmed_first_names(
        open_inputs(spark, source).bronze.customers
    )


def check_product_name_spaces(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw product names with leading or trailing spaces."""
    return checks.find_untrimmed_product_names(
        open_inputs(spark, source).bronze.products
    )


def check_product_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or negative raw product costs."""
    return checks.find_null_or_negative_costs(
        open_inputs(spark, source).bronze.products
    )


def check_product_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw product versions whose end date precedes their start date."""
    return checks.find_versions_ending_before_start(
        open_inputs(spark, source).bronze.products
    )


def check_sales_product_fk(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw order lines whose product key matches no cleaned product version."""
    inputs = open_inputs(spark, source)
    return checks.find_sales_with_unknown_products(
        inputs.bronze.sales, inputs.silver.products
    )


def check_sales_int_date(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw order dates that are not in the eight-digit ``yyyyMMdd`` format."""
    return checks.find_malformed_order_dates(open_inputs(spark, source).bronze.sales)


def check_sales_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw order lines whose order date is after the ship date or due date."""
    return checks.find_sales_with_dates_out_of_order(
        open_inputs(spark, source).bronze.sales
    )


def check_sales_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw sales measures that are null, are not positive or violate ``amount = quantity * price``."""
    invalid_rows = checks.find_inconsistent_sales_measures(
        open_inputs(spark, source).bronze.sales
    )
    return sort_rows(invalid_rows, schemas.SALES_MEASURES)


def check_birthdate_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw birth dates that are implausibly old or in the future."""
    inputs = open_inputs(spark, source)
    return checks.find_implausible_birthdates(
        inputs.bronze.customer_details, inputs.today
    )


def check_location_customer_fk(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw locations that match no cleaned customer, and flag those that match once hyphens are removed."""
    inputs = open_inputs(spark, source)
    return checks.find_orphan_locations(
        inputs.bronze.locations, inputs.silver.customers
    )


def check_category_unused(spark: SparkSession, source: Source) -> DataFrame:
    """Find category ids that no product references."""
    inputs = open_inputs(spark, source)
    return checks.find_unused_categories(
        inputs.bronze.categories, inputs.silver.products
    )


def check_category_spaces(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw categories with leading or trailing spaces in any label."""
    return checks.find_untrimmed_categories(
        open_inputs(spark, source).bronze.categories
    )


def check_customer_join_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers that fan out into multiple dimension rows because of duplicate ERP keys."""
    return checks.find_customer_join_fanout(open_inputs(spark, source).silver)


def check_repeated_erp_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleaned ERP keys that cause customer fan-out, distinguishing exact duplicates from conflicting rows."""
    return checks.find_duplicate_erp_keys(open_inputs(spark, source).silver)


def check_product_key_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find product numbers that have several rows in the product dimension."""
    return checks.find_duplicate_product_numbers(
        gold.build_product_rows(open_inputs(spark, source).silver)
    )


def check_fact_customer_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales facts with no match in the customer dimension."""
    return checks.find_facts_without_customer(
        open_inputs(spark, source).star_to_check()
    )


def check_fact_product_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales facts with no match in the product dimension."""
    return checks.find_facts_without_product(open_inputs(spark, source).star_to_check())


def check_repeated_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate order lines, whether their values are identical or conflicting."""
    return checks.find_duplicate_order_lines(open_inputs(spark, source).bronze.sales)


def check_order_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose cleaned lines differ in customer or order date, which causes double counting in reports."""
    return checks.find_inconsistent_orders(open_inputs(spark, source).silver.sales)


def check_price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleaned order lines priced above or below their product's median by more than a factor of ten."""
    return checks.find_price_outliers(open_inputs(spark, source).silver.sales)


def profile_crm_gender(spark: SparkSession, source: Source) -> DataFrame:
    """List the CRM's raw gender codes."""
    return profiles.spellings(open_inputs(spark, source).bronze, "cst_gndr")


def profile_product_line(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw product line codes."""
    return profiles.spellings(open_inputs(spark, source).bronze, "prd_line")


def profile_erp_gender(spark: SparkSession, source: Source) -> DataFrame:
    """List the ERP's raw gender values."""
    return profiles.spellings(open_inputs(spark, source).bronze, "gen")


def profile_country(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw country values, sorted so that spelling variants appear together."""
    return profiles.spellings(open_inputs(spark, source).bronze, "cntry").orderBy(
        "cntry"
    )


def profile_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count product versions per raw category name."""
    return profiles.count_label_usage(open_inputs(spark, source).bronze, "cat")


def profile_subcategory(spark: SparkSession, source: Source) -> DataFrame:
    """Count product versions per raw subcategory name."""
    return profiles.count_label_usage(open_inputs(spark, source).bronze, "subcat")


def profile_maintenance(spark: SparkSession, source: Source) -> DataFrame:
    """Count product versions per raw maintenance flag."""
    return profiles.count_label_usage(open_inputs(spark, source).bronze, "maintenance")


def profile_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived extract file's size and line endings, and whether its header matches the schema."""
    return profiles.describe_extract_files(read_extract_lines(spark, data_dir))


def profile_code_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw value counts for all categorical columns."""
    return profiles.count_code_values(open_inputs(spark, source).bronze)


def profile_sales_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the repaired values for each invalid combination of amount, quantity and price."""
    return profiles.preview_sales_repairs(open_inputs(spark, source).bronze.sales)


def profile_gender_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Compare CRM and ERP gender values and show the resolved value used in gold."""
    return profiles.compare_gender_sources(open_inputs(spark, source).silver)


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the null count, distinct count, min, max and mode of every raw column."""
    bronze = open_inputs(spark, source).bronze
    return profiles.compute_column_statistics(
        {table: bronze[table] for table in schemas.TABLES}
    )


def profile_link_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """For each string join key, count the rows that match exactly, only after normalization, or not at all."""
    return profiles.measure_join_coverage(open_inputs(spark, source).silver)


def bronze_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run the 21 bronze checks and profiles, and persist their findings and statuses."""
    inputs = open_inputs(spark, source)
    return reports.run_bronze_report(
        inputs.warehouse, inputs.bronze, inputs.silver, inputs.today
    )


def silver_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count each check's findings in bronze and silver, and persist the comparison."""
    inputs = open_inputs(spark, source)
    return reports.run_silver_report(
        inputs.warehouse, inputs.bronze, inputs.silver, inputs.today
    )


def gold_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run the five integration checks on a single build of the star schema, and persist findings and statuses."""
    inputs = open_inputs(spark, source)
    return reports.run_gold_report(
        inputs.warehouse, inputs.silver_to_check(), inputs.star_to_check
    )


def quarantine_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Split cleaned order lines into validated and quarantined rows, and return the latter with all reasons."""
    inputs = open_inputs(spark, source)
    return quarantine.quarantine_sales(inputs.warehouse, inputs.silver)


def reconcile_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile yearly order line counts and revenue from bronze to gold."""
    inputs = open_inputs(spark, source)
    return reconciliation.reconcile_layers(
        inputs.bronze.sales, inputs.sales("customer_id", "product_number")
    )
