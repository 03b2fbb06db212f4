"""Mappings from source system codes to warehouse labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim

from cupel.functions.text import map_codes

# Default label for a missing or unknown code.
UNKNOWN = "n/a"

# Lookups from trimmed, uppercase source codes to labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sale", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}


def marital_status(code: Column) -> Column:
    """Spell out the CRM's one-letter marital status."""
    return map_codes(code, MARITAL_STATUSES, UNKNOWN)


def crm_gender(code: Column) -> Column:
    """Map a CRM gender code to its label. The CRM only uses one-letter codes, so full words map to ``UNKNOWN``."""
    return map_codes(code, CRM_GENDERS, UNKNOWN)


def erp_gender(text: Column) -> Column:
    """Standardise an ERP gender value, which may be a one-letter code or a full word."""
    return map_codes(text, ERP_GENDERS, UNKNOWN)


def product_line(code: Column) -> Column:
    """Map a one-letter CRM product line code to its label."""
    return map_codes(code, PRODUCT_LINES, UNKNOWN)


def country(text: Column) -> Column:
    """Map country codes to names, and null or blank values to ``UNKNOWN``. Other values are only trimmed."""
    return map_codes(text, COUNTRIES, coalesce(trim(text), lit(UNKNOWN)))


def prefer_source(master: Column, fallback: Column) -> Column:
    """Return ``master`` unless it is null or ``UNKNOWN``; otherwise use ``fallback``, defaulting to ``UNKNOWN``."""
    unknown = lit(UNKNOWN)
    return coalesce(nullif(master, unknown), fallback, unknown)
