"""Operators for selecting, renaming and casting DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cupel.schemas import varchar_to_string


def select_as(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using the old-to-new name mapping ``aliases``, in mapping order."""
    return df.selectExpr(*(f"`{old}` AS `{new}`" for old, new in aliases.items()))


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match ``schema``, like an ``INSERT`` with a column list.

    Missing columns are filled with their default, or null. Columns that are not in the schema raise an error.
    """
    input_cols, defaults = set(df.columns), defaults or {}
    if extra_cols := sorted(input_cols - set(schema.names)):
        raise ValueError(f"the table has no columns {extra_cols}")
    missing_cols = {
        name: defaults.get(name, lit(None))
        for name in schema.names
        if name not in input_cols
    }
    types = {
        field.name: field.dataType.simpleString() for field in varchar_to_string(schema)
    }
    return df.withColumns(missing_cols).selectExpr(
        *(f"CAST(`{name}` AS {types[name]}) AS `{name}`" for name in types)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal that is unaffected by the session or system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
