"""Tests for the cleansing rules, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct

from cupel.functions import codes, dates, keys, measures, text
from cupel.session import create_local_dataframe
from tests.odd_snapshot import INT_MAX, INT_MIN

TODAY = date(2025, 1, 1)

# Cases for single-column rules: name -> (rule, input type, {input: expected output}).
RULE_CASES = {
    "marital status": (
        codes.marital_status,
        "string",
        {" s": "Single", "M": "Married", "Single": "n/a", None: "n/a"},
    ),
    "CRM gender": (
        codes.crm_gender,
        "string",
        {"f ": "Female", "Female": "n/a", "\tM": "n/a", None: "n/a"},
    ),
    "ERP gender": (
        codes.erp_gender,
        "string",
        {" female": "Female", "m ": "Male", "": "n/a", None: "n/a"},
    ),
    "product line": (
        codes.product_line,
        "string",
        {"S ": "Other Sale", "r": "Road", "X": "n/a", None: "n/a"},
    ),
    "country": (
        codes.country,
        "string",
        {
            " de ": "Germany",
            "USA": "United States",
            " ": "n/a",
            None: "n/a",
            " fRance ": "fRance",
        },
    ),
    "category id": (
        keys.category_id,
        "string",
        {"AB-CD-EF-12": "AB_CD", "AB-C": "AB_C", None: None},
    ),
    "product number": (
        keys.product_number,
        "string",
        {"AB-CD-EF-12 ": "EF-12 ", "AB-C": "", None: None},
    ),
    "prefix": (
        keys.strip_prefix,
        "string",
        {"nasK1": "K1", "NASNAS1": "NAS1", "NAS": "", " NAS1": " NAS1"},
    ),
    "separators": (keys.strip_separators, "string", {"k-1- ": "k1 ", None: None}),
    "loose key": (keys.loose_key, "string", {" k1  ": " K1", None: None}),
    "cost": (measures.default_cost, "int", {None: 0, -5: -5}),
    "padding": (
        text.is_padded,
        "string",
        {" a": True, "a ": True, " ": True, "": False, "\ta": False, None: None},
    ),
    "leading padding": (
        partial(text.is_padded, sides="leading"),
        "string",
        {" a": True, "a ": False},
    ),
    "length of text": (text.unpadded_length, "string", {" é  ": 2, None: None}),
    "length of a number": (text.unpadded_length, "int", {-2020013: 8}),
    "future date": (
        partial(dates.null_if_future, today=TODAY),
        "date",
        {TODAY: TODAY, date(2025, 1, 2): None, date(1910, 1, 1): date(1910, 1, 1)},
    ),
}

# Raw (amount, quantity, price) -> expected (amount, price) after repair.
REPAIR_CASES = {
    (20, 2, 10): (20, 10),
    (None, 2, 10): (20, 10),
    (25, 2, 10): (20, 10),
    (25, 2, None): (25, 12),
    (-25, 2, None): (None, -12),
    (30, 2, -10): (20, 15),
    (None, 2, -10): (20, None),
    (20, 2, 0): (0, 10),
    (20, 0, None): (20, None),
    (20, None, 10): (20, 10),
    (20, -2, 10): (-20, 10),
    (1, INT_MAX, INT_MIN): (INT_MAX * -INT_MIN, 0),
    (INT_MIN, -1, None): (None, -INT_MIN),
}


def evaluate_rule(spark, rule, schema, inputs):
    df = create_local_dataframe(spark, inputs, schema)
    return [result for (result,) in df.select(rule(*map(col, df.columns))).collect()]


def parse_int_date(value):
    try:
        return date.fromisoformat(str(value)) if len(str(value)) == 8 else None
    except ValueError:
        return None


@pytest.mark.parametrize("name", RULE_CASES)
def test_rule_returns_expected_values(spark, name):
    rule, data_type, cases = RULE_CASES[name]
    assert evaluate_rule(
        spark, rule, f"value {data_type}", [(value,) for value in cases]
    ) == list(cases.values())


def test_sales_and_price_repairs_use_only_raw_values(spark):
    def repair_sales_and_price(*raw_columns):
        return struct(
            measures.repair_sales(*raw_columns), measures.repair_price(*raw_columns)
        )

    assert evaluate_rule(
        spark,
        repair_sales_and_price,
        "sales int, quantity int, price int",
        REPAIR_CASES,
    ) == list(REPAIR_CASES.values())


def test_parse_int_date_matches_python_date_parsing(spark):
    values = [
        year * 10_000 + month_day
        for year in (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999)
        for month_day in range(1340)
    ]
    actual = evaluate_rule(
        spark, dates.parse_int_date, "number int", [(value,) for value in values]
    )
    assert actual == [parse_int_date(value) for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.integers(INT_MIN, INT_MAX) | st.integers(20_000_000, 20_251_300),
        min_size=50,
    )
)
def test_parse_int_date_handles_arbitrary_integers(spark, numbers):
    actual = evaluate_rule(
        spark, dates.parse_int_date, "number int", [(number,) for number in numbers]
    )
    assert actual == [parse_int_date(number) for number in numbers]


@pytest.mark.parametrize("impossible", [20230230, -2020013])
def test_strict_parsing_raises_only_for_invalid_eight_character_dates(
    spark, impossible
):
    parse_strict = partial(dates.parse_int_date, strict=True)
    accepted_inputs = [(0,), (None,), (12345,), (20240229,)]
    assert evaluate_rule(spark, parse_strict, "number int", accepted_inputs) == [
        None,
        None,
        None,
        date(2024, 2, 29),
    ]
    with pytest.raises(PySparkException, match=f"impossible date: {impossible}"):
        evaluate_rule(spark, parse_strict, "number int", [(impossible,)])


def test_seconds_between_counts_second_boundaries_crossed(spark):
    timestamps = [
        (
            datetime(2024, 12, 31, 23, 59, 59, 900_000),
            datetime(2025, 1, 1, 0, 0, 0, 100_000),
        )
    ]
    assert evaluate_rule(
        spark,
        dates.seconds_between,
        "start timestamp_ntz, end timestamp_ntz",
        timestamps,
    ) == [1]


def test_get_month_start_before_handles_year_boundaries():
    assert dates.get_month_start_before(date(2025, 1, 31), 18) == date(2023, 7, 1)
    assert dates.get_month_start_before(date(2025, 12, 5), 0) == date(2025, 12, 1)
