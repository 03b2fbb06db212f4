"""Warehouse storage, with one folder and one catalog database per layer."""

from __future__ import annotations

import json
import re
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cupel.layer import Layer
from cupel.schemas import KEYED_TABLES
from cupel.storage import catalog
from cupel.storage.files import Folder
from cupel.storage.scratch import new_scratch_folder
from cupel.storage.table import CommitLog, Table

DATA_LAYERS = ("bronze", "silver", "gold")
# Run logs, quality reports and quarantined rows are stored separately from the business data.
AUDIT = "audit"

# Replaces the warehouse name in persisted view definitions, since a warehouse can be opened under any name.
_WAREHOUSE_PLACEHOLDER = "${warehouse}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} must be lower-case letters, digits and underscores")
    return name


class Warehouse:
    """The tables stored under ``location``, exposed to SQL as ``<name>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, location: str, name: str = "dwh"):
        self.spark = spark
        self.name = _validate_name(name)
        self.folder = Folder(spark, location)
        self._catalog_lock = RLock()
        self._star_notes = CommitLog(
            self.folder / "gold/_versions", switch=f"{name}_gold.current_build"
        )
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in this run's scratch space."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse").location,
            f"scratch_{uuid4().hex[:12]}",
        )

    def database(self, layer: str) -> str:
        """Create a layer's database if it is missing, and return its name."""
        name = f"{self.name}_{_validate_name(layer)}"
        with self._catalog_lock:
            if not self.spark.catalog.databaseExists(name):
                catalog.create_database(
                    self.spark, name, f"{self.folder.location}/{layer}"
                )
        return name

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table in a layer, whether or not the table exists yet."""
        with self._catalog_lock:
            if (layer, _validate_name(name)) not in self._tables:
                shares_commit_log = layer == "gold" and name in KEYED_TABLES
                for table_name in KEYED_TABLES if shares_commit_log else [name]:
                    folder, sql_name = (
                        self.folder / f"{layer}/{table_name}",
                        f"{self.database(layer)}.{table_name}",
                    )
                    self._tables[layer, table_name] = Table(
                        folder,
                        sql_name,
                        self._star_notes if shares_commit_log else None,
                    )
            return self._tables[layer, name]

    def tables(self, dropped: bool = False) -> list[Table]:
        """List the tables in all layers. If ``dropped`` is set, include those with only unused folders left."""
        layers = (*DATA_LAYERS, AUDIT)
        all_tables = [
            self.table(layer, name)
            for layer in layers
            for name in (self.folder / layer).names("[a-z]*")
        ]
        return [table for table in all_tables if dropped or table.exists()]

    def layer(self, layer: str) -> Layer:
        """Open the six stored tables of the bronze or silver layer."""
        return Layer(lambda name: self.table(layer, name).read())

    def publish(self) -> None:
        """Register every stored table and view in this session's catalog."""
        for commit_log in {table.notes for table in self.tables()}:
            commit_log.publish()
        for view_name, query_template in self._views().items():
            self._define(view_name, query_template)

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view and persist its definition. It is evaluated on every read, so it reflects reloads."""
        view_name = f"{_validate_name(layer)}.{_validate_name(name)}"
        views = self._views()
        query_template = re.sub(
            rf"\b{self.name}(?=_({'|'.join((*DATA_LAYERS, AUDIT))})\.)",
            _WAREHOUSE_PLACEHOLDER,
            query,
        )
        view_df = self._define(view_name, query_template)
        if views.get(view_name) != query_template:
            folder = self._view_folder()
            folder.write_text(
                f"{len(folder.names('*.json')):06d}.json",
                json.dumps(views | {view_name: query_template}),
            )
        return view_df

    def reset(self) -> None:
        """Drop every view and table, and switch to new checkpoint locations so streams reprocess all files."""
        for table in self.tables():
            table.drop()
        for layer in (*DATA_LAYERS, AUDIT):
            catalog.drop_views(self.spark, self.database(layer))
        (self.folder / "streams").write_text(f"{self._resets() + 1:06d}.reset", "")

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.folder.location}/streams/{self._resets():06d}/{_validate_name(stream_name)}"

    def _resets(self) -> int:
        return len((self.folder / "streams").names("*.reset"))

    def _view_folder(self) -> Folder:
        return self.folder / f"views/{self._resets():06d}"

    def _views(self) -> dict[str, str]:
        folder = self._view_folder()
        latest_file = folder.last_name("*.json")
        return json.loads(folder.read_text(latest_file)) if latest_file else {}

    def _define(self, view_name: str, query_template: str) -> DataFrame:
        layer, _, name = view_name.partition(".")
        sql_name = f"{self.database(layer)}.{name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {sql_name} AS {query_template.replace(_WAREHOUSE_PLACEHOLDER, self.name)}"
        )
        return self.spark.table(sql_name)
