"""Run a layer's data quality checks as one job and write the findings and statuses to the audit layer.

A check passes if it returns no rows; a profile is reported as ``info``. A check that raises does not stop the
others. Its previous findings are dropped, the stored report marks it ``error``, and the job then fails.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.layer import Layer
from cupel.plans.gold import StarSchema
from cupel.quality import checks, profiles
from cupel.session import create_local_dataframe, memoize, run_concurrently
from cupel.storage.warehouse import AUDIT, Warehouse

CheckSuite = dict[str, Callable[[], DataFrame]]

logger = logging.getLogger(__name__)


class CheckError(RuntimeError):
    """Raised when one or more checks in a report could not run."""


def build_table_suite(
    layer: Layer, silver: Layer, today: date, is_raw: bool = False
) -> CheckSuite:
    """Build the checks shared by bronze and silver, plus the raw order line checks if ``is_raw`` is set.

    Foreign keys are always validated against ``silver``. The order line checks share a single scan.
    """
    flagged_sales = memoize(
        lambda: checks.materialize_suspect_sales(layer.sales, silver.products)
    )

    def get_suspect_sales() -> DataFrame:
        return flagged_sales().select(layer.sales.columns)

    raw_sales_checks = {
        "check_sales_int_date": lambda: checks.find_malformed_order_dates(
            get_suspect_sales()
        ),
        "profile_sales_repair": lambda: profiles.preview_sales_repairs(
            get_suspect_sales()
        ),
    }
    return {
        "check_customer_primary_key": lambda: checks.find_duplicate_or_null_ids(
            layer.customers
        ),
        "check_customer_name_spaces": lambda: checks.find_untrimmed_first_names(
            layer.customers
        ),
        "check_product_name_spaces": lambda: checks.find_untrimmed_product_names(
            layer.products
        ),
        "check_product_cost": lambda: checks.find_null_or_negative_costs(
            layer.products
        ),
        "check_product_date_order": lambda: checks.find_versions_ending_before_start(
            layer.products
        ),
        "check_sales_product_fk": lambda: checks.find_sales_with_unknown_products(
            flagged_sales(), silver.products
        ),
        "check_sales_date_order": lambda: checks.find_sales_with_dates_out_of_order(
            get_suspect_sales()
        ),
        "check_sales_measures": lambda: checks.find_inconsistent_sales_measures(
            get_suspect_sales()
        ),
        "check_birthdate_range": lambda: checks.find_implausible_birthdates(
            layer.customer_details, today
        ),
        "check_location_customer_fk": (
            lambda: checks.find_orphan_locations(layer.locations, silver.customers)
        ),
        "check_category_spaces": lambda: checks.find_untrimmed_categories(
            layer.categories
        ),
        **(raw_sales_checks if is_raw else {}),
    }


def build_bronze_suite(bronze: Layer, silver: Layer, today: date) -> CheckSuite:
    """Build all checks and profiles for the bronze layer."""
    return {
        **build_table_suite(bronze, silver, today, is_raw=True),
        "check_category_unused": lambda: checks.find_unused_categories(
            bronze.categories, silver.products
        ),
        **{
            f"profile_{name}": partial(profiles.spellings, bronze, name)
            for name in profiles.CODED_COLUMNS
        },
    }


def build_gold_suite(silver: Layer, load_star: Callable[[], StarSchema]) -> CheckSuite:
    """Build the source integration checks. Checks that only read silver do not wait for the star schema."""
    get_star = memoize(load_star)
    return {
        "check_customer_join_fanout": lambda: checks.find_customer_join_fanout(silver),
        "profile_gender_sources": lambda: profiles.compare_gender_sources(silver),
        "check_product_key_unique": lambda: checks.find_duplicate_product_numbers(
            get_star().dim_products
        ),
        "check_fact_customer_orphans": lambda: checks.find_facts_without_customer(
            get_star()
        ),
        "check_fact_product_orphans": lambda: checks.find_facts_without_product(
            get_star()
        ),
    }


def run_bronze_report(
    warehouse: Warehouse, bronze: Layer, silver: Layer, today: date
) -> DataFrame:
    """Run, store and return the bronze quality report."""
    return run_suite(warehouse, "bronze", build_bronze_suite(bronze, silver, today))


def run_gold_report(
    warehouse: Warehouse, silver: Layer, load_star: Callable[[], StarSchema]
) -> DataFrame:
    """Run, store and return the gold integration report."""
    return run_suite(warehouse, "gold", build_gold_suite(silver, load_star))


def run_silver_report(
    warehouse: Warehouse, bronze: Layer, silver: Layer, today: date
) -> DataFrame:
    """Count each check's findings before and after cleaning to show which issues remain."""
    suites = {
        "bronze": build_table_suite(bronze, silver, today),
        "silver": build_table_suite(silver, silver, today),
    }
    all_checks = {
        f"{layer}_{name}": check
        for layer, suite in suites.items()
        for name, check in suite.items()
    }
    counts = _count_findings(
        warehouse.spark, all_checks, lambda _, findings: findings.count()
    )
    rows = [
        (
            name,
            counts[f"bronze_{name}"],
            counts[f"silver_{name}"],
            _get_check_status(name, counts[f"silver_{name}"]),
        )
        for name in suites["silver"]
    ]
    schema = "check_name string, bronze_rows bigint, silver_rows bigint, status string"
    return _store_report(warehouse, "silver", rows, schema)


def run_suite(warehouse: Warehouse, layer: str, suite: CheckSuite) -> DataFrame:
    """Write each check's findings to ``<layer>_<check>`` and the statuses to ``<layer>_quality_report``."""

    def write_findings(name: str, findings: DataFrame) -> int:
        table = warehouse.table(AUDIT, f"{layer}_{name}")
        staged = table.draft(findings)
        table.commit(staged)
        return staged.rows

    counts = _count_findings(warehouse.spark, suite, write_findings)
    for name, count in counts.items():
        if count is None:
            warehouse.table(AUDIT, f"{layer}_{name}").drop()
    rows = [
        (name, count, _get_check_status(name, count)) for name, count in counts.items()
    ]
    return _store_report(
        warehouse, layer, rows, "check_name string, result_rows bigint, status string"
    )


def _count_findings(
    spark: SparkSession, suite: CheckSuite, count_fn: Callable[[str, DataFrame], int]
) -> dict[str, int | None]:
    def try_run_check(name: str) -> int | None:
        try:
            return count_fn(name, suite[name]())
        except Exception:
            logger.exception("%s could not run", name)
            return None

    return dict(zip(suite, run_concurrently(spark, try_run_check, suite), strict=True))


def _get_check_status(name: str, finding_count: int | None) -> str:
    if finding_count is None:
        return "error"
    if name.startswith("profile_"):
        return "info"
    return "fail" if finding_count else "pass"


def _store_report(
    warehouse: Warehouse, layer: str, rows: list[tuple], schema: str
) -> DataFrame:
    report = create_local_dataframe(warehouse.spark, rows, schema).coalesce(1)
    stored_report = warehouse.table(AUDIT, f"{layer}_quality_report").replace(report)
    if errored_checks := [row[0] for row in rows if None in row]:
        raise CheckError(
            f"these checks on {layer} could not run: {', '.join(errored_checks)}"
        )
    return stored_report
