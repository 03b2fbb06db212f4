"""Cleansing rules and predicates as ``Column -> Column`` functions, using only Spark built-ins."""
