"""Functions that normalize CRM and ERP join keys to a common format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, rtrim, substr, substring, upper, when

# A CRM product key consists of a category code of this length, one separator, and the product number.
CATEGORY_CODE_LENGTH = 5
# Prefix on most ERP customer numbers.
ERP_CUSTOMER_PREFIX = "NAS"


def category_id(product_key: Column) -> Column:
    """Extract the category code from a product key, in the ERP's underscore format: ``SH-DT-Q1`` -> ``SH_DT``."""
    return replace(substring(product_key, 1, CATEGORY_CODE_LENGTH), lit("-"), lit("_"))


def product_number(product_key: Column) -> Column:
    """Extract the product number used in sales records from a product key: ``SH-DT-Q1`` -> ``Q1``."""
    return substr(product_key, lit(CATEGORY_CODE_LENGTH + 2))


def strip_prefix(key: Column, prefix: str = ERP_CUSTOMER_PREFIX) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    has_prefix = upper(substring(key, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(key, lit(len(prefix) + 1))).otherwise(key)


def strip_separators(key: Column) -> Column:
    """Remove all hyphens."""
    return replace(key, lit("-"))


def loose_key(key: Column) -> Column:
    """Normalize a key so that comparisons ignore case and trailing spaces, as in many relational databases."""
    return upper(rtrim(key))
