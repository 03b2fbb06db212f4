"""Structured Streaming pipelines for order lines and their change feed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    current_timestamp,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.functions.dates import is_eight_digit_number, hour_start
from cupel.functions.measures import is_inconsistent
from cupel.incremental.feed import DELETE, is_valid_change
from cupel.incremental.totals import add_to_totals
from cupel.operators.checks import any_of, is_out_of_order
from cupel.operators.joins import join
from cupel.plans import gold
from cupel.plans.silver import clean_sales
from cupel.session import run_steps
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import AUDIT, Warehouse
from cupel.streaming.landing import LandingZone, start


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``change_id``, with no watermark to expire the state."""
    return changes.dropDuplicates(["change_id"])


def to_signed_line_deltas(feed: DataFrame) -> DataFrame:
    """Convert the raw change feed into order line deltas, with ``sign`` 1 for additions and -1 for retractions.

    The stream must run in update mode. Each line's state holds the candidates for its latest change, tagged with the
    micro-batch timestamp, which is stable across replays. This gives the line's value before and after the batch.
    A micro-batch updates state only for its own lines, and adds at most one candidate per line and Arrow batch.
    """
    key_columns = list(schemas.SALES_LINE_KEY)

    def keep_latest_per_line(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(
                [("changed_at", "descending"), ("change_id", "descending")]
            )
            yield ordered.filter(
                ~ordered.select(key_columns).to_pandas().duplicated().to_numpy()
            )

    line_values = struct("sls_order_dt", "sls_sales", "sls_quantity")
    line = when(col("change_type") != DELETE, line_values).alias("line")
    changes = clean_sales(feed.where(is_valid_change())).select(
        *key_columns, "changed_at", "change_id", line
    )
    candidates = changes.mapInArrow(keep_latest_per_line, changes.schema).select(
        *key_columns,
        struct("changed_at", "change_id", "line").alias("change"),
        current_timestamp().alias("arrived"),
    )
    line_state = candidates.groupBy(*key_columns).agg(
        collect_list(struct("change", "arrived")).alias("seen")
    )
    prior_candidates = F.filter(
        "seen", lambda candidate: candidate.arrived != col("now")
    )
    before_after = line_state.withColumn("now", current_timestamp()).select(
        array_max(prior_candidates.change).line.alias("before"),
        array_max("seen.change").line.alias("after"),
    )
    deltas = before_after.where("NOT before <=> after").selectExpr(
        "stack(2, -1L, before, 1L, after) AS (sign, line)"
    )
    return deltas.where("line IS NOT NULL").select("sign", "line.*")


class SalesChangesStream:
    """Maintains ``silver.sales_changes``, the deduplicated and cleaned change feed.

    Previously seen change IDs are kept in Spark's state store, distributed across the executors.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("silver", "sales_changes")

    def start(self, landing: LandingZone) -> StreamingQuery:
        """Start or resume the streaming query on the change feed."""
        feed = landing.read_parquet(self.warehouse.spark, schemas.SALES_FEED)
        changes = clean_sales(deduplicate_changes(feed))
        self.table.create_if_missing(changes.schema)
        return start(
            changes, self.warehouse, landing, "sales_changes", self.table.append
        )

    def read(self) -> DataFrame:
        """Return the changes ingested so far."""
        return self.table.read()


class FactAppender:
    """Appends arriving order lines to the published ``gold.fact_sales``.

    Keys come from the stored dimensions, so they are the same before and after a restart.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("gold", "fact_sales")

    def start(self, landing: LandingZone) -> StreamingQuery:
        """Start or resume the streaming query on raw order lines. The star schema must be published first."""
        lines = clean_sales(
            landing.read_parquet(self.warehouse.spark, schemas.BRONZE[schemas.SALES])
        )
        return start(lines, self.warehouse, landing, "fact_sales", self._append)

    def read(self) -> DataFrame:
        """Return the current fact table."""
        return self.table.read()

    def _append(self, lines: DataFrame, batch_id: str) -> bool:
        def prune_dimension(
            dimension: DataFrame, join_key: str, sales_key: str
        ) -> DataFrame:
            """Filter a dimension to the keys in this batch, so that it is scanned but not shuffled."""
            batch_keys = lines.select(col(sales_key).alias(join_key))
            return materialize(
                join(dimension, batch_keys, [join_key], "left_semi", reduced=True)
            )

        star = gold.read_star(self.warehouse)
        dimensions = run_steps(
            lines.sparkSession,
            lambda: prune_dimension(
                star.dim_customers.select("customer_id", "customer_key"),
                "customer_id",
                "sls_cust_id",
            ),
            lambda: prune_dimension(
                star.dim_products.select("product_number", "product_key"),
                "product_number",
                "sls_prd_key",
            ),
        )
        return self.table.append(
            gold.fact_sales(lines, gold.Dimensions(*dimensions)), batch_id
        )


class DailySalesStream:
    """Maintains ``gold.daily_sales``: totals per order date over the latest version of each non-deleted line.

    An update or delete retracts the contribution of the line's previous version.
    """

    _SCHEMA = "order_date date, line_count bigint, sales_amount bigint, quantity bigint"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("gold", "daily_sales")

    def start(self, landing: LandingZone) -> StreamingQuery:
        """Start or resume the streaming query on the change feed."""
        self.table.create_if_missing(StructType.fromDDL(self._SCHEMA))
        feed = landing.read_parquet(self.warehouse.spark, schemas.SALES_FEED)
        return start(
            to_signed_line_deltas(feed),
            self.warehouse,
            landing,
            "daily_sales",
            self._update,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the current daily totals."""
        return self.table.read()

    def _update(self, deltas: DataFrame, batch_id: str) -> bool:
        amounts = deltas.selectExpr(
            "sls_order_dt AS order_date",
            "sign AS line_count",
            "sign * sls_sales AS sales_amount",
            "sign * bigint(sls_quantity) AS quantity",
        )
        return add_to_totals(
            self.table, amounts, ["order_date"], "line_count", batch_id
        )


class HourlyQualityStream:
    """Maintains ``audit.hourly_feed_quality``: hourly counts of inserts and updates that fail quality checks."""

    _SCHEMA = """
        hour_start timestamp_ntz, change_count bigint,
        bad_measures bigint, bad_order_dates bigint, misordered_dates bigint, bad_changes bigint
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(AUDIT, "hourly_feed_quality")

    def start(self, landing: LandingZone) -> StreamingQuery:
        """Start or resume the streaming query on the change feed."""
        self.table.create_if_missing(StructType.fromDDL(self._SCHEMA))
        violations = {
            "bad_measures": is_inconsistent(*map(col, schemas.SALES_MEASURES)),
            "bad_order_dates": ~is_eight_digit_number(col("sls_order_dt")),
            "misordered_dates": is_out_of_order(
                "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]
            ),
        }
        violations["bad_changes"] = any_of(violations.values())
        feed = landing.read_parquet(self.warehouse.spark, schemas.SALES_FEED)
        flagged = feed.where("change_type IN ('I', 'U')").select(
            "change_id",
            hour_start(col("changed_at")).alias("hour_start"),
            lit(1).alias("change_count"),
            *(
                condition.cast("int").alias(name)
                for name, condition in violations.items()
            ),
        )
        deduplicated = deduplicate_changes(flagged).drop("change_id")
        return start(
            deduplicated, self.warehouse, landing, "hourly_feed_quality", self._update
        )

    def read(self) -> DataFrame:
        """Return the current hourly metrics, with the fraction of changes that fail any check."""
        bad_share = col("bad_changes") / col("change_count")
        return self.table.read().withColumn("bad_share", bad_share).drop("bad_changes")

    def _update(self, flagged: DataFrame, batch_id: str) -> bool:
        return add_to_totals(
            self.table, flagged, ["hour_start"], "change_count", batch_id
        )
