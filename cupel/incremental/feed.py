"""The CRM's change data capture (CDC) feed for order lines: ``I`` is an insert, ``U`` an update and ``D`` a delete.

Each change contains the full row, so only the latest change per line matters. Changes can be late or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from cupel import schemas
from cupel.operators.history import first_per_key
from cupel.operators.joins import join
from cupel.plans.silver import clean_sales
from cupel.storage.table import Table

CHANGE_TYPES = ("I", "U", "D")
DELETE = "D"

_KEY_COLUMNS = list(schemas.SALES_LINE_KEY)
_FEED_COLUMNS = schemas.SALES_FEED.names
_SERIES = "change log"


def is_valid_change() -> Column:
    """Check whether a feed row has a complete order line key and a known change type. Never returns null."""
    has_line_key = col("sls_ord_num").isNotNull() & col("sls_prd_key").isNotNull()
    return has_line_key & col("change_type").isin(*CHANGE_TYPES).eqNullSafe(True)


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per order line and any ``extra_keys``, breaking ties by highest ``change_id``."""
    return first_per_key(
        changes, [*_KEY_COLUMNS, *extra_keys], [desc("changed_at"), desc("change_id")]
    )


def filter_out_deletes(changes: DataFrame) -> DataFrame:
    """Drop deletes, keeping inserts and updates."""
    return changes.where(col("change_type") != DELETE)


def to_signed_deltas(logged_changes: DataFrame) -> DataFrame:
    """Convert logged changes to deltas, with a ``sign`` of 1 for added rows and -1 for retracted rows."""
    additions = filter_out_deletes(
        logged_changes.selectExpr(*_FEED_COLUMNS, "1 AS sign")
    )
    return additions.union(
        filter_out_deletes(logged_changes.selectExpr("superseded.*", "-1 AS sign"))
    )


class ChangeLog:
    """An append-only log of cleaned changes, each of which was the latest for its order line when recorded.

    ``superseded`` holds the previous change for the line, if any. Deletes are logged as tombstones, so an older,
    late-arriving change cannot restore a deleted line. Downstream tables consume the log, each with its own offset.
    """

    def __init__(self, table: Table):
        self.table = table

    def record(self, feed: DataFrame, batch: str) -> None:
        """Append each order line's latest valid change if it is newer than all changes logged for that line."""
        if not self.table.holds(batch):
            new_changes = self._news(feed.where(is_valid_change()))
            self.table.append(
                new_changes.withColumn("log_version", lit(self.table.version() + 1)),
                batch,
            )

    def unseen_by(self, consumer: Table) -> tuple[DataFrame, str]:
        """Return the changes that ``consumer`` has not processed yet, and the batch name to commit them under."""
        pending_changes = self.table.read().where(
            col("log_version") > consumer.last_number(_SERIES)
        )
        return pending_changes, f"{_SERIES}#{self.table.version()}"

    def _news(self, valid_changes: DataFrame) -> DataFrame:
        incoming = clean_sales(get_latest_changes(valid_changes))
        logged = (
            self.table.read().select(*_FEED_COLUMNS)
            if self.table.exists()
            else incoming.where(lit(False))
        )
        latest_logged = get_latest_changes(
            join(logged, valid_changes, _KEY_COLUMNS, "left_semi", reduced=True)
        )
        joined = incoming.join(
            latest_logged.select(
                *_KEY_COLUMNS, struct(*_FEED_COLUMNS).alias("superseded")
            ),
            _KEY_COLUMNS,
            "left",
        )
        is_newer = (
            "(changed_at, change_id) > (superseded.changed_at, superseded.change_id)"
        )
        return joined.where(f"superseded IS NULL OR {is_newer}").select(
            *_FEED_COLUMNS, "superseded"
        )
