"""The six tables of a warehouse layer, exposed under business names."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from cupel import schemas


class Layer:
    """A bronze or silver layer, persisted or derived on the fly. Tables are loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def with_table(self, table: str, df: DataFrame) -> Layer:
        """Return a copy of this layer with ``table`` replaced by ``df``."""
        return Layer(lambda name: df if name == table else self[name])

    @property
    def customers(self) -> DataFrame:
        """The CRM's customer records."""
        return self[schemas.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        """The CRM's product versions."""
        return self[schemas.PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        """The CRM's order lines."""
        return self[schemas.SALES]

    @property
    def customer_details(self) -> DataFrame:
        """The ERP's birth dates and genders."""
        return self[schemas.CUSTOMER_DETAILS]

    @property
    def locations(self) -> DataFrame:
        """The ERP's customer countries."""
        return self[schemas.LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        """The ERP's product categories."""
        return self[schemas.CATEGORIES]
