"""Product history (SCD Type 2) with support for late-arriving versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from cupel import schemas
from cupel.operators.joins import join
from cupel.plans.silver import rebuild_product_end_dates, standardize_product_versions
from cupel.storage.warehouse import Warehouse

_RAW_COLUMNS = schemas.BRONZE[schemas.PRODUCTS].names
# Cleaning modifies these columns, but versions are grouped and ordered by the raw values, so those are stored too.
_PRESERVED_RAW_COLUMNS = ("prd_key", "prd_cost", "prd_line")


class ProductHistory:
    """The stored table ``silver.product_history``. ``action`` says what the last batch did to a version."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("silver", "product_history")

    def load(self, raw: DataFrame) -> None:
        """Rebuild the history from raw product versions."""
        self.table.replace(
            _to_history_schema(
                rebuild_product_end_dates(raw).withColumn("action", lit("inserted"))
            )
        )

    def read(self) -> DataFrame:
        """Return the cleaned product versions."""
        return self.table.read().drop("raw")

    def merge(self, incoming: DataFrame, batch: str) -> None:
        """Merge raw versions that may fall before, between or after the existing versions of their product key.

        End dates are recomputed only for keys with incoming versions. All other rows are marked as unchanged.
        """
        # Versions with a null key share one history. Wrapping the join key in a struct makes the join null-safe.
        existing = self.table.read().withColumn("history", struct("raw.prd_key"))
        affected_keys = incoming.select(struct("prd_key").alias("history"))
        unaffected = join(existing, affected_keys, ["history"], "left_anti").drop(
            "history"
        )

        affected = join(existing, affected_keys, ["history"], "left_semi").selectExpr(
            *(
                f"raw.{name}" if name in _PRESERVED_RAW_COLUMNS else name
                for name in _RAW_COLUMNS
            ),
            "struct(prd_end_dt) AS before",
        )
        # Among duplicates, only the last has a non-empty validity period. Keep it last so end dates are not swapped.
        tiebreaker = expr(
            "before.prd_end_dt IS DISTINCT FROM date_sub(prd_start_dt, 1)"
        )
        recomputed = rebuild_product_end_dates(
            affected.unionByName(incoming, allowMissingColumns=True), tiebreaker
        )
        action = (
            when(col("before").isNull(), "inserted")
            .when(col("before.prd_end_dt").eqNullSafe(col("prd_end_dt")), "unchanged")
            .otherwise("redated")
        )
        merged = _to_history_schema(
            recomputed.withColumn("action", action).drop("before")
        )
        self.table.update(
            unaffected.withColumn("action", lit("unchanged")).unionByName(merged), batch
        )


def _to_history_schema(versions: DataFrame) -> DataFrame:
    return standardize_product_versions(
        versions.withColumn("raw", struct(*_PRESERVED_RAW_COLUMNS))
    )
