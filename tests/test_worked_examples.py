"""Tests for each data quality check and report against hand-computed results on small synthetic datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from cupel import schemas
from cupel.job_list import discover_jobs
from tests.support import to_multiset, write_snapshot

DAY, EARLIER = date(2024, 1, 1), date(2023, 1, 1)
NOV = date(2024, 11, 1)
DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)

PADDED_RECORD = (1, "K1", "Ana ", "Orm", "S", "F", DAY)
INVERTED_DATES_VERSION = (2, "BO-KA-P1", " Kayak", -1, None, DAY, EARLIER)
UNSHIPPED_LINE = ("O1", "P1", 2, 20240105, 0, 20240109, 10, 2, 5)
UNKNOWN_PRODUCT_LINE = ("O2", "p1", 2, 20230230, None, None, 30, 2, -10)
PADDED_CATEGORY = ("XX_YY", "Spare", "Unused ", "No")
DIRTY_TABLES = {
    schemas.CUSTOMERS: [
        PADDED_RECORD,
        (1, "K1", "\tAna", " Orm", "S", "f", EARLIER),
        (2, "K2", "Bo", *[None] * 4),
    ]
    + [(None, "K3", "", *[None] * 4)],
    schemas.PRODUCTS: [
        (1, "SH-DT-P1", "Tent", 0, "M ", DAY, DAY),
        INVERTED_DATES_VERSION,
        (3, "SH-DT-P3", *[None] * 5),
    ],
    schemas.SALES: [
        UNSHIPPED_LINE,
        UNKNOWN_PRODUCT_LINE,
        ("O3", None, 9, 2024, 2024, 2024, 7, 1, 7),
    ],
    schemas.CUSTOMER_DETAILS: [
        ("NASK1", date(1923, 12, 31), "M"),
        ("K1", date(1924, 1, 1), " "),
        ("K8", JAN, "M"),
    ]
    + [("K9", date(2025, 1, 2), None)],
    schemas.LOCATIONS: [("K-1", "DE"), ("K1", "US"), ("K-7", "DE"), (None, None)],
    schemas.CATEGORIES: [("SH_DT", "Shelter", "Dome", "Yes"), PADDED_CATEGORY],
    "crm_sales_feed": [
        (n, datetime(2025, 1, 2), op, *[None] * 9)
        for n, op in enumerate(["I", "D", "d", " U"])
    ],
}
EXPECTED_FINDINGS = {
    "check_customer_primary_key": [(1, 2), (None, 1)],
    "check_customer_name_spaces": [PADDED_RECORD],
    "profile_crm_gender": [("F",), ("f",), (None,)],
    "check_product_name_spaces": [(" Kayak",)],
    "check_product_cost": [(-1,), (None,)],
    "profile_product_line": [("M ",), (None,)],
    "check_product_date_order": [INVERTED_DATES_VERSION],
    "check_sales_product_fk": [UNKNOWN_PRODUCT_LINE],
    "check_sales_int_date": [(2024,)],
    "check_sales_date_order": [UNSHIPPED_LINE],
    "check_sales_measures": [(30, 2, -10)],
    "profile_sales_repair": [(30, 2, -10, 20, 15)],
    "check_birthdate_range": [(date(1923, 12, 31),), (date(2025, 1, 2),)],
    "profile_erp_gender": [("M",), (" ",), (None,)],
    "check_location_customer_fk": [("K-1", "DE", True), ("K-7", "DE", False)],
    "profile_country": [("DE",), ("US",), (None,)],
    "check_category_unused": [("XX_YY",)],
    "check_category_spaces": [PADDED_CATEGORY],
    "profile_category": [("Shelter", 2), ("Spare", 0)],
    "profile_subcategory": [("Dome", 2), ("Unused ", 0)],
    "profile_maintenance": [("Yes", 2), ("No", 0)],
    "check_customer_join_fanout": [(1, 4)],
    "profile_gender_sources": [
        ("Female", "Male", "Female"),
        ("Female", "n/a", "Female"),
        ("n/a", None, "n/a"),
    ],
    "check_product_key_unique": [("P1", 2)],
    "check_fact_customer_orphans": [("O3", *[None] * 5, 7, 1, 7)],
    "check_fact_product_orphans": [
        ("O2", None, 5, None, None, None, 20, 2, 15),
        ("O3", *[None] * 5, 7, 1, 7),
    ],
    "changes_by_type": [("new", 1), ("deleted", 1), ("n/a", 2)],
}

# Customer 1 buys a tent in November 2023 and another a year later.
# Customer 2 orders a tarp and a peg in late December 2024.
SHOP_TABLES = {
    schemas.CUSTOMERS: [
        (customer_id, f"K{customer_id}", *[None] * 5) for customer_id in (1, 2, 3)
    ],
    schemas.LOCATIONS: [("K1", "DE"), ("K2", "DE")],
    schemas.CATEGORIES: [("SH_DT", "Shelter", "Dome", "Yes")],
    schemas.PRODUCTS: [
        (1, "SH-DT-TENT", "Tent", 30, "M", EARLIER, None),
        (2, "SH-DT-TENT", "Tent", 45, "M", DAY, None),
    ]
    + [
        (3, "SH-DT-TARP", "Tarp", 5, "M", DAY, None),
        (4, "SH-DT-PEG", "Peg", 1, "M", JAN, None),
    ],
    schemas.SALES: [
        ("O1", "TENT", 1, 20231110, 20231111, 20231120, 40, 1, 40),
        ("O2", "TENT", 1, 20241105, 20241105, 20241120, 60, 1, 60),
        ("O3", "TARP", 2, 20241229, 20241231, 20241230, 20, 2, 10),
        ("O3", "PEG", 2, 20241230, 0, 20241230, 5, 1, 5),
    ],
    "crm_sales_feed": [
        (1, datetime(2025, 1, 2, 9), "U", "O2", "TENT", 1, 20241205, 0, 0, 70, 1, 70),
        (2, datetime(2025, 1, 9, 9), "D", "O2", "TENT", *[None] * 7),
    ],
}
EXPECTED_REPORTS = {
    "sales_cube": [
        (grouping_id + 4 * (year is None), year, country, category, *metrics)
        for grouping_id, country, category in [
            (0, "Germany", "Shelter"),
            (1, "Germany", None),
            (2, None, "Shelter"),
        ]
        + [(3, None, None)]
        for year, *metrics in [
            (2023, 1, 40, 1, 1),
            (2024, 3, 85, 2, 2),
            (None, 4, 125, 3, 2),
        ]
    ],
    "monthly_sales_trend": [
        ("Shelter", date(2023, 11, 1), 40, 40, None, None),
        ("Shelter", date(2023, 12, 1), 0, 40, None, None),
        *(
            ("Shelter", date(2024, month, 1), 0, 0, None, None)
            for month in range(1, 11)
        ),
        ("Shelter", NOV, 60, 60, 40, 0.5),
        ("Shelter", DEC, 25, 85, 0, None),
    ],
    "top_products_by_market": [
        ("Germany", 2023, 1, "TENT", 40, 1),
        ("Germany", 2024, 1, "TENT", 60, 1),
        ("Germany", 2024, 2, "TARP", 20, 1),
        ("Germany", 2024, 3, "PEG", 5, 1),
    ],
    "fact_sales_as_of": [
        ("O1", "TENT", date(2023, 11, 10), 40, 1, 1, EARLIER, 30, 10),
        ("O2", "TENT", date(2024, 11, 5), 60, 1, 2, DAY, 45, 15),
        ("O3", "TARP", date(2024, 12, 29), 20, 2, 3, DAY, 5, 10),
        ("O3", "PEG", date(2024, 12, 30), 5, 1, None, None, None, None),
    ],
    "product_margin_by_year": [
        ("TENT", 2023, 1, 0, 40, 10, 0.25),
        ("TENT", 2024, 1, 0, 60, 15, 0.25),
        ("TARP", 2024, 1, 0, 20, 10, 0.5),
        ("PEG", 2024, 0, 1, 0, 0, None),
    ],
    "product_abc_classes": [
        ("TENT", 100, 1, 0.8, "A"),
        ("TARP", 20, 2, 0.96, "B"),
        ("PEG", 5, 3, 1.0, "C"),
    ],
    "customer_value_report": [
        (1, 2, 100, date(2023, 11, 10), date(2024, 11, 5), 57, 1, 3, 3),
        (2, 1, 25, date(2024, 12, 29), date(2024, 12, 30), 2, 3, 1, 1),
        (3, 0, 0, *[None] * 6),
    ],
    "cohort_retention": [
        (date(2023, 11, 1), 0, 1, 1, 1.0),
        (date(2023, 11, 1), 12, 1, 1, 1.0),
        (DEC, 0, 1, 1, 1.0),
    ],
    "shipping_performance": [
        ("Germany", date(2023, 11, 1), 1, 1, 0, 1.0, 1, 1),
        ("Germany", NOV, 1, 1, 0, 0.0, 0, 0),
        ("Germany", DEC, 2, 1, 1, 2.0, 2, 2),
    ],
    "open_order_backlog": [
        ("Shelter", date(2023, 11, 10), 1, 40, 0),
        ("Shelter", date(2024, 12, 29), 1, 20, 0),
        ("Shelter", date(2024, 12, 30), 2, 25, 0),
        ("Shelter", date(2024, 12, 31), 1, 5, 1),
    ],
    "gold_sales_summary": [
        (2023, "Germany", "Shelter", 40, 1, 1),
        (2024, "Germany", "Shelter", 85, 4, 3),
    ],
    "gold_fact_orders": [
        (
            "O1",
            1,
            1,
            date(2023, 11, 10),
            date(2023, 11, 20),
            date(2023, 11, 11),
            1,
            1,
            1,
            1,
            40,
            True,
        ),
        (
            "O2",
            1,
            1,
            date(2024, 11, 5),
            date(2024, 11, 20),
            date(2024, 11, 5),
            1,
            1,
            1,
            1,
            60,
            True,
        ),
        (
            "O3",
            2,
            2,
            date(2024, 12, 29),
            date(2024, 12, 30),
            None,
            2,
            1,
            2,
            3,
            25,
            None,
        ),
    ],
    "sales_restatements": [
        (date(2025, 1, 2), NOV, 0, 0, -1, -60),
        (date(2025, 1, 2), DEC, 3, 95, 1, 70),
        (date(2025, 1, 9), DEC, 2, 25, -1, -70),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since query planning dominates the runtime of small jobs."""
    dirty_dir, shop_dir = (
        write_snapshot(tmp_path_factory.mktemp("example"), tables)
        for tables in (DIRTY_TABLES, SHOP_TABLES)
    )

    def run_job(name):
        return to_multiset(
            discover_jobs()[name](
                spark, dirty_dir if name in EXPECTED_FINDINGS else shop_dir
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in EXPECTED_FINDINGS | EXPECTED_REPORTS
        }


@pytest.mark.parametrize("name", EXPECTED_FINDINGS | EXPECTED_REPORTS)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(
        (EXPECTED_FINDINGS | EXPECTED_REPORTS)[name]
    )
