"""Customer history (SCD Type 2) and a customer register with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from cupel import schemas
from cupel.operators.columns import union_all
from cupel.operators.history import first_per_key, build_version_history
from cupel.operators.joins import join
from cupel.operators.numbering import add_row_numbers
from cupel.plans.silver import standardize_customer_records
from cupel.storage.warehouse import Warehouse

_VALUE_COLUMNS = schemas.BRONZE[schemas.CUSTOMERS].names[1:]
_TRACKED_COLUMNS = [name for name in _VALUE_COLUMNS if name != "cst_create_date"]


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history that silver discards: one version per customer change, with its validity period.

    Records are compared after cleaning, so differences in padding or code formatting do not create a new version.
    """
    valid_records = raw_customers.dropna(subset=["cst_id", "cst_create_date"])
    daily = standardize_customer_records(
        first_per_key(valid_records, ["cst_id", "cst_create_date"], _TRACKED_COLUMNS)
    )
    return build_version_history(daily, "cst_id", "cst_create_date", _TRACKED_COLUMNS)


class CustomerRegister:
    """The stored table ``gold.customer_register``. A key, once handed out, stays with its customer.

    ``action`` says what the last merge did to a row. ``placeholder`` is ``pending`` for a customer who has
    sales but has not been delivered yet, and ``resolved`` once they have been.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("gold", "customer_register")

    def load(self, customers: DataFrame) -> None:
        """Overwrite the register with cleaned customers, assigning surrogate keys in ascending ID order."""
        rows = customers.selectExpr(
            "cst_id",
            *_VALUE_COLUMNS,
            "'inserted' AS action",
            "string(NULL) AS placeholder",
        )
        self.table.replace(add_row_numbers(rows, ["cst_id"], "customer_key"))

    def read(self) -> DataFrame:
        """Return the stored customers."""
        return self.table.read()

    def merge(self, extract: DataFrame, batch: str) -> None:
        """Upsert a full extract of cleaned customers, ignoring backdated records and retaining missing customers."""
        existing = self.read()
        incoming = col("incoming")
        is_current = col("cst_create_date").isNull() | (
            incoming.cst_create_date >= col("cst_create_date")
        )
        is_update = is_current & (incoming != struct(*_VALUE_COLUMNS))
        action = (
            when(incoming.isNull(), "missing")
            .when(is_update, "updated")
            .otherwise("unchanged")
        )
        merged = self._take_values(existing, extract, is_update, action)
        insert_candidates = extract.selectExpr(
            "cst_id", *_VALUE_COLUMNS, "'inserted' AS action"
        )
        self.table.update(
            union_all([merged, self._with_next_keys(existing, insert_candidates)]),
            batch,
        )

    def add_placeholders(self, sales: DataFrame, batch: str) -> None:
        """Insert a placeholder with a surrogate key for each unknown customer ID in sales, so facts can load now."""
        existing = self.read()
        customer_ids = sales.selectExpr("sls_cust_id AS cst_id").dropna().distinct()
        insert_candidates = customer_ids.selectExpr(
            "cst_id", "'inserted' AS action", "'pending' AS placeholder"
        )
        self.table.update(
            union_all([existing, self._with_next_keys(existing, insert_candidates)]),
            batch,
        )

    def resolve_placeholders(self, extract: DataFrame, batch: str) -> None:
        """Populate pending placeholders from an extract of cleaned customers, leaving all other rows unchanged."""
        is_resolvable = (col("placeholder") == "pending") & col("incoming").isNotNull()
        self.table.update(
            self._take_values(self.read(), extract, is_resolvable, col("action")), batch
        )

    def placeholders(self, sales: DataFrame) -> DataFrame:
        """Return pending and resolved placeholders with their order line counts."""
        placeholder_rows = self.read().where("placeholder IS NOT NULL")
        lines = join(
            sales.selectExpr("sls_cust_id AS cst_id"),
            placeholder_rows,
            ["cst_id"],
            "left_semi",
            reduced=True,
        )
        return placeholder_rows.join(
            lines.groupBy("cst_id").count(), "cst_id", "left"
        ).selectExpr(
            "cst_id AS customer_id",
            "customer_key",
            "placeholder AS status",
            "cst_key AS customer_number",
            "cst_firstname AS first_name",
            "cst_lastname AS last_name",
            "zeroifnull(count) AS line_count",
        )

    @staticmethod
    def _take_values(
        existing: DataFrame, extract: DataFrame, condition: Column, action: Column
    ) -> DataFrame:
        """Update the rows matching ``condition`` with their ``incoming`` values from the extract."""
        joined = existing.join(
            extract.select("cst_id", struct(*_VALUE_COLUMNS).alias("incoming")),
            "cst_id",
            "left",
        )
        is_resolved = col("placeholder").isNotNull() & col("incoming").isNotNull()
        values = {
            name: when(condition, col("incoming")[name]).otherwise(col(name))
            for name in _VALUE_COLUMNS
        }
        metadata = {
            "action": action,
            "placeholder": when(is_resolved, "resolved").otherwise(col("placeholder")),
        }
        return joined.withColumns(values | metadata).select(*existing.columns)

    @staticmethod
    def _with_next_keys(existing: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return only the new candidates, with surrogate keys assigned in ID order after the current maximum."""
        (max_key,) = existing.agg(zeroifnull(F.max("customer_key"))).first()
        new_customers = candidates.join(existing, "cst_id", "left_anti")
        return add_row_numbers(
            new_customers, ["cst_id"], "customer_key", first=max_key + 1
        )
