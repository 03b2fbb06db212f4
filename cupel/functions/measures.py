"""Functions for amounts and quantities. Monetary values are integers, and multiplication uses 64 bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullifzero,
    when,
    zeroifnull,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Division by zero returns null."""
    safe_divisor = (
        nullifzero(divisor) if isinstance(divisor, Column) else lit(divisor or None)
    )
    return call_function("div", dividend, safe_divisor)


def compute_line_amount(quantity: Column, unit_value: Column) -> Column:
    """Multiply a quantity by a unit price or cost, casting to long to avoid overflow."""
    return quantity.cast("long") * unit_value


def default_cost(cost: Column) -> Column:
    """Default a null cost to 0. Negative costs are left for the data quality checks to flag."""
    return zeroifnull(cost)


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Recompute sales as ``quantity * abs(price)``. If either is null, keep the original amount if positive."""
    return coalesce(
        compute_line_amount(quantity, F.abs(price.cast("long"))), when(sales > 0, sales)
    )


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Keep a positive price; otherwise derive it from the original sales amount, not the repaired one."""
    return coalesce(when(price > 0, price), integer_divide(sales, quantity))


def is_inconsistent(sales: Column, quantity: Column, price: Column) -> Column:
    """Return true unless ``sales = quantity * price`` and all three are positive. Never returns null."""
    is_consistent = (
        (quantity > 0) & (price > 0) & (sales == compute_line_amount(quantity, price))
    )
    return ~is_consistent.eqNullSafe(True)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zeroifnull(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide by ``denominator`` if it is positive; otherwise return null."""
    return when(denominator > 0, numerator / denominator)
