"""Cleaned order lines, updated incrementally from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from cupel import schemas
from cupel.incremental.feed import (
    DELETE,
    ChangeLog,
    get_latest_changes,
    is_valid_change,
    filter_out_deletes,
)
from cupel.operators.joins import join
from cupel.operators.key_set import KeySet
from cupel.session import run_steps
from cupel.storage.scratch import materialize, scratch_step
from cupel.storage.table import format_partition_label
from cupel.storage.warehouse import AUDIT, Warehouse

# A monthly partition is compacted once changes add or remove this fraction of its rows.
REWRITE_THRESHOLD = 0.1

_KEY_COLUMNS = list(schemas.SALES_LINE_KEY)
_LINE_COLUMNS = [*schemas.BRONZE[schemas.SALES].names, "change_id"]
_MERGE_ON_READ_SQL = f"""
    SELECT {", ".join(_LINE_COLUMNS)} FROM {{base}} LEFT ANTI JOIN {{overlay}} USING ({", ".join(_KEY_COLUMNS)})
    UNION ALL
    SELECT {", ".join(_LINE_COLUMNS)} FROM (
        SELECT *, row_number() OVER (PARTITION BY {", ".join(_KEY_COLUMNS)} ORDER BY changed_at DESC, change_id DESC) AS age
        FROM {{overlay}}
    )
    WHERE age = 1 AND change_type != '{DELETE}'
"""


class CurrentSales:
    """The view ``silver.current_sales``. ``change_id`` is null on lines that no change has touched.

    Corrections reach far back, so rewriting all that a batch touches would rewrite everything. Instead the lines are
    stored by order month, and changes are appended to an overlay that is read with them. A month takes its changes
    in only when they are many, so what is written follows the changes and not the size of the table.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.base = warehouse.table("silver", "current_sales_base")
        self.overlay = warehouse.table("silver", "current_sales_overlay")
        self.log = ChangeLog(warehouse.table("silver", "current_sales_changes"))
        self.quarantine = warehouse.table(AUDIT, "unusable_sales_changes")

    def load(self, clean_sales: DataFrame) -> None:
        """Overwrite the base table with cleaned order lines and discard all previous changes."""
        if self.log.table.exists():
            self.log.table.drop()
        lines = clean_sales.withColumn("change_id", lit(None).cast("long")).select(
            _LINE_COLUMNS
        )
        self.overlay.create(
            lines.selectExpr(
                "*", "localtimestamp() AS changed_at", "'' AS change_type"
            ).schema
        )
        self.base.replace(lines, _order_year_month())
        query = _MERGE_ON_READ_SQL.format(
            base=self.base.sql_name, overlay=self.overlay.sql_name
        )
        self.warehouse.publish_view("silver", "current_sales", query)

    def read(self) -> DataFrame:
        """Return the order lines as of the last applied changes."""
        return self._overlaid(self.base.read())

    def merge(self, feed: DataFrame, batch: str) -> None:
        """Record a batch of raw feed rows and apply it immediately."""
        self.record(feed, batch)
        self.apply()

    def record(self, feed: DataFrame, batch: str) -> None:
        """Log a batch and quarantine its invalid rows. Batches may overlap and arrive out of order."""
        run_steps(
            feed.sparkSession,
            lambda: self.log.record(feed, batch),
            lambda: self.quarantine.append(feed.where(~is_valid_change()), batch),
        )

    def lines_named_by(self, changes: DataFrame) -> DataFrame:
        """Return the base table rows whose key appears in ``changes``, ignoring the overlay."""
        return KeySet(changes, _KEY_COLUMNS).matching(self.base.read())

    def apply(self) -> None:
        """Apply all pending logged changes to the order lines atomically."""
        changes, batch = self.log.unseen_by(self.overlay)
        self.overlay.append(
            changes.select(*_LINE_COLUMNS, "changed_at", "change_type"), batch
        )
        if self.overlay.read().count() > REWRITE_THRESHOLD * self.base.read().count():
            with scratch_step(self.warehouse.spark):
                self._rewrite_busy_months()

    def _overlaid(self, base: DataFrame) -> DataFrame:
        return self.warehouse.spark.sql(
            _MERGE_ON_READ_SQL, base=base, overlay=self.overlay.read()
        )

    def _rewrite_busy_months(self) -> None:
        """Compact the overlay into heavily changed base partitions. Reads stay correct while a change is in both."""
        changes = get_latest_changes(self.overlay.read())
        month = format_partition_label(_order_year_month())
        affected = self.lines_named_by(changes).union(
            filter_out_deletes(changes).select(_LINE_COLUMNS)
        )
        affected = materialize(affected.select(*_KEY_COLUMNS, month.alias("month")))
        base_counts = dict(self.base.read().groupBy(month).count().collect())
        change_counts = affected.groupBy("month").count().collect()
        months_to_compact = [
            label
            for label, count in change_counts
            if count >= REWRITE_THRESHOLD * base_counts.get(label, 0)
        ]

        compacted = self._overlaid(self.base.read(months_to_compact)).where(
            month.isin(months_to_compact)
        )
        self.base.update(
            compacted,
            f"rewrite#{self.base.version()}",
            partition=_order_year_month(),
            replacing=months_to_compact,
        )
        remaining = join(
            changes,
            affected.where(~col("month").isin(months_to_compact)),
            _KEY_COLUMNS,
            "left_semi",
            reduced=True,
        )
        self.overlay.update(remaining, f"rewrite#{self.overlay.version()}")


def _order_year_month() -> Column:
    return year("sls_order_dt") * 100 + F.month("sls_order_dt")
