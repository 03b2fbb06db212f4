"""Maintain the latest cleaned record for each customer from a stream of out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cupel import schemas
from cupel.plans.silver import standardize_customer_records
from cupel.storage.warehouse import Warehouse
from cupel.streaming.landing import LandingZone, start

_RAW_SCHEMA = schemas.BRONZE[schemas.CUSTOMERS]
_NEWEST_FIRST = "struct(raw.cst_create_date IS NULL AS undated, -unix_date(raw.cst_create_date) AS age, raw)"
_LATEST_CUSTOMERS_SQL = f"""
    SELECT cst_id, latest.*, record_count FROM (
        SELECT cst_id, min_by(struct({", ".join(_RAW_SCHEMA.names[1:])}), {_NEWEST_FIRST}) AS latest,
            sum(record_count) AS record_count
        FROM {{winners}} GROUP BY cst_id
    )
"""
# Batch series that records the table's row count after it was last compacted to one row per customer ID.
_COMPACTED_SIZE_KEY = "reduced to"


class LatestCustomers:
    """Maintains the ``silver.latest_customers`` view, including the ``record_count`` for each customer ID.

    Each micro-batch appends its latest record per ID, and the table is deduplicated whenever its row count has more
    than doubled. Write volume is therefore proportional to input volume, regardless of key distribution. Ties are
    broken on raw values, so each row stores the raw record alongside the cleaned one.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("silver", "latest_customers_by_batch")

    def start(self, landing: LandingZone) -> StreamingQuery:
        """Start or resume the stream of raw customer records."""
        raw_df = landing.read_parquet(self.warehouse.spark, _RAW_SCHEMA).dropna(
            subset=["cst_id"]
        )
        self.table.create_if_missing(
            _select_latest_records(_to_candidate_records(raw_df)).schema
        )
        self.warehouse.publish_view(
            "silver",
            "latest_customers",
            _LATEST_CUSTOMERS_SQL.format(winners=self.table.sql_name),
        )
        return start(raw_df, self.warehouse, landing, "latest_customers", self._upsert)

    def read(self) -> DataFrame:
        """Return the latest record for each customer ingested so far."""
        return self.warehouse.spark.sql(
            _LATEST_CUSTOMERS_SQL, winners=self.table.read()
        )

    def _upsert(self, batch_df: DataFrame, batch_id: str) -> bool:
        is_new_batch = self.table.append(
            _select_latest_records(_to_candidate_records(batch_df)), batch_id
        )
        stored_df = self.table.read()
        if is_new_batch and stored_df.count() > 2 * self.table.last_number(
            _COMPACTED_SIZE_KEY
        ):
            staged = self.table.draft(_select_latest_records(stored_df))
            self.table.commit(
                staged.holding(batch_id, f"{_COMPACTED_SIZE_KEY}#{staged.rows}")
            )
        return is_new_batch


def _to_candidate_records(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        "cst_id",
        struct(*_RAW_SCHEMA.names[1:]).alias("raw"),
        lit(1).alias("record_count"),
    )


def _select_latest_records(candidates_df: DataFrame) -> DataFrame:
    """Return the latest record, standardized, and the total record count for each customer ID.

    Both come from a single aggregation, which Spark partially computes before the shuffle.
    """
    latest_record = F.min(expr(_NEWEST_FIRST))["raw"]
    latest_df = candidates_df.groupBy("cst_id").agg(
        latest_record.alias("raw"), F.sum("record_count").alias("seen")
    )
    return standardize_customer_records(
        latest_df.selectExpr("cst_id", "raw.*", "seen AS record_count", "raw")
    )
