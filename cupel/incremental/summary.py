"""The sales summary, maintained incrementally by subtracting each batch's retracted lines and adding its new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cupel.incremental.feed import to_signed_deltas
from cupel.incremental.sales import CurrentSales
from cupel.incremental.totals import add_to_totals
from cupel.layer import Layer
from cupel.operators.columns import union_all
from cupel.plans import gold
from cupel.plans.condensed import condense_sales, build_condensed_dimensions
from cupel.session import run_steps
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse

_ATTRIBUTES = ("country", "category")


class RunningSummary:
    """Manages the ``gold.running_sales_summary`` table and the order lines it aggregates.

    Countries and categories are snapshotted at ``load``, so a line is always retracted from the group it was added to.
    """

    def __init__(self, warehouse: Warehouse):
        self.sales = CurrentSales(warehouse)
        self.table = warehouse.table("gold", "running_sales_summary")
        self._countries = warehouse.table("gold", "running_sales_summary_customers")
        self._categories = warehouse.table("gold", "running_sales_summary_products")

    def load(self, silver: Layer) -> None:
        """Rebuild the summary from the silver tables. This is the only step that aggregates all order lines."""
        if self.table.exists():
            self.table.drop()
        dimensions = build_condensed_dimensions(silver, *_ATTRIBUTES)
        run_steps(
            self.table.spark,
            lambda: self.sales.load(silver.sales),
            lambda: self._countries.replace(dimensions.customers),
            lambda: self._categories.replace(dimensions.products),
        )
        self._add(self.sales.read().withColumn("sign", lit(1)), "load")

    def refresh(self, feed: DataFrame, batch: str) -> None:
        """Apply a batch of raw feed rows to the summary. The stored order lines are read but not rewritten.

        A line's first change retracts the base rows with the same key. Each later change retracts the previous one.
        """
        self.sales.record(feed, batch)
        changes, log_batch = self.sales.log.unseen_by(self.table)
        base_lines = materialize(
            self.sales.lines_named_by(changes.where("superseded IS NULL"))
        )
        self._add(
            union_all(
                [to_signed_deltas(changes), base_lines.withColumn("sign", lit(-1))]
            ),
            log_batch,
        )

    def merge(self, feed: DataFrame, batch: str) -> None:
        """Refresh the summary, then apply all pending changes to the order lines.

        The summary must be refreshed first, while the rows it needs to retract still exist.
        """
        self.refresh(feed, batch)
        self.sales.apply()

    def read(self) -> DataFrame:
        """Return the summary. Sums with no non-null inputs are null, matching a full rebuild."""
        return self.table.read().selectExpr(
            *gold.SUMMARY_GROUP_COLUMNS,
            "IF(amount_count > 0, sales_amount, NULL) AS sales_amount",
            "IF(quantity_count > 0, quantity, NULL) AS quantity",
            "line_count",
        )

    def _add(self, signed_lines: DataFrame, batch: str) -> None:
        dimensions = gold.Dimensions(self._countries.read(), self._categories.read())
        deltas = gold.with_order_year(
            condense_sales(signed_lines, dimensions, *_ATTRIBUTES)
        ).selectExpr(
            *gold.SUMMARY_GROUP_COLUMNS,
            "sign * sales_amount AS sales_amount",
            "sign * quantity AS quantity",
            "sign * line_count AS line_count",
            "nvl2(sales_amount, sign * line_count, 0) AS amount_count",
            "nvl2(quantity, sign * line_count, 0) AS quantity_count",
        )
        add_to_totals(
            self.table, deltas, gold.SUMMARY_GROUP_COLUMNS, "line_count", batch
        )
