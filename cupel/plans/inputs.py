"""Job inputs and output storage, backed by either a snapshot folder or a loaded warehouse."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import schemas
from cupel.layer import Layer
from cupel.operators.columns import union_all
from cupel.plans import condensed, gold
from cupel.plans.freshness import is_stale
from cupel.plans.silver import build_silver_layer
from cupel.sources.snapshot import SNAPSHOT_TIME, read_bronze
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Inputs(ABC):
    """A job's input layers, reporting date and output warehouse."""

    bronze: Layer
    silver: Layer
    today: date
    warehouse: Warehouse

    @abstractmethod
    def sales(self, *attributes: str) -> DataFrame:
        """Return condensed sales with at least the given customer and product attributes."""

    @abstractmethod
    def dim_products(self) -> DataFrame:
        """Return the product dimension."""

    @abstractmethod
    def star_to_check(self) -> gold.StarSchema:
        """Return both dimensions and the fact rows flagged as orphans of either one."""

    def silver_to_check(self) -> Layer:
        """Return the silver layer for quality checks, which read the customer table repeatedly."""
        return self.silver

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        return self.warehouse.table(layer, name).replace(df)


class SnapshotInputs(Inputs):
    """Inputs from a snapshot folder. Silver and gold are derived on demand, and results go to a scratch warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date | None = None):
        self._spark = spark
        self.bronze = read_bronze(spark, data_dir)
        self.silver = build_silver_layer(self.bronze, SNAPSHOT_TIME)
        self.today = as_of or SNAPSHOT_TIME.date()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.scratch(self._spark)

    def sales(self, *attributes: str) -> DataFrame:
        dimensions = condensed.build_condensed_dimensions(self.silver, *attributes)
        return condensed.condense_sales(self.silver.sales, dimensions, *attributes)

    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver)

    def star_to_check(self) -> gold.StarSchema:
        return gold.build_orphan_star(self.silver_to_check())

    def silver_to_check(self) -> Layer:
        return self.silver.with_table(schemas.CUSTOMERS, self._stored_customers)

    @cached_property
    def _stored_customers(self) -> DataFrame:
        return materialize(self.silver.customers)


class WarehouseInputs(Inputs):
    """Inputs from a fully loaded warehouse. Results are written to the same warehouse.

    The reporting date ``as_of`` defaults to silver's load date, so results are reproducible for unchanged data.
    """

    def __init__(self, warehouse: Warehouse, as_of: date | None = None):
        self.warehouse, self._as_of = warehouse, as_of
        self.bronze = warehouse.layer("bronze")
        self.silver = warehouse.layer("silver")

    @cached_property
    def today(self) -> date:
        if self._as_of:
            return self._as_of
        load_times = union_all(
            self.silver[name].select(schemas.LOAD_TIME_COLUMN)
            for name in schemas.TABLES
        )
        (loaded_at,) = load_times.agg(F.max(schemas.LOAD_TIME_COLUMN)).first()
        return loaded_at.date() if loaded_at else date.today()

    def sales(self, *attributes: str) -> DataFrame:
        return condensed.from_flat(self._gold("sales_flat"))

    def dim_products(self) -> DataFrame:
        return self._gold("dim_products")

    def star_to_check(self) -> gold.StarSchema:
        return gold.filter_star_to_orphans(gold.read_star(self.warehouse))

    def _gold(self, name: str) -> DataFrame:
        df = self.warehouse.table("gold", name).read()
        if is_stale(self.warehouse, "gold", name):
            logger.warning(
                "gold.%s is older than the tables that it is built from", name
            )
        return df


Source = str | Warehouse | Inputs


def open_inputs(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> Inputs:
    """Create inputs from a loaded warehouse or a snapshot path. An ``Inputs`` instance is returned unchanged."""
    if isinstance(source, Inputs):
        return source
    return (
        WarehouseInputs(source, as_of)
        if isinstance(source, Warehouse)
        else SnapshotInputs(spark, source, as_of)
    )
