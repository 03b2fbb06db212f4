"""Incremental updates to aggregate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.functions.measures import total
from cupel.storage.table import Table


def add_to_totals(
    table: Table,
    deltas: DataFrame,
    group_columns: Sequence[str],
    count_column: str,
    batch: str,
) -> bool:
    """Add signed ``deltas`` to the stored totals by ``group_columns``. Drop groups whose ``count_column`` reaches 0."""
    if table.exists():
        deltas = table.read().unionByName(deltas)
    sums = [
        total(name).alias(name) for name in deltas.columns if name not in group_columns
    ]
    return table.update(
        deltas.groupBy(*group_columns).agg(*sums).where(col(count_column) != 0), batch
    )
