"""Audit log of load runs: the status, row counts, duration and error of each table load."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel import schemas
from cupel.session import create_local_dataframe
from cupel.storage.warehouse import AUDIT, Warehouse

Status = Literal["loaded", "failed", "skipped", "kept"]

_LOG_TABLE = "run_log"
_LOG_SCHEMA = """
    run_id string, attempt int, logged_at_utc timestamp_ntz, layer string, scope string,
    source_system string, table_name string, status string,
    rows_in bigint, rows_out bigint, rows_rejected bigint, rows_stored bigint, seconds double,
    error_class string, sql_state string, message string
"""


class LoadError(RuntimeError):
    """Raised when a table fails to load. That table and all later tables retain their previous data."""


@dataclass(frozen=True)
class LoadRun:
    """A single load attempt. A restart reuses the run id and increments the attempt number."""

    id: str = field(default_factory=lambda: uuid4().hex)
    attempt: int = 1

    @property
    def batch(self) -> str:
        """The batch id recorded on each table loaded by this attempt."""
        return f"{self.id}#{self.attempt}"


@dataclass(frozen=True)
class RowCounts:
    """Counts of rows read, written and rejected by a load, and the table's row count afterwards."""

    rows_in: int | None = None
    rows_out: int | None = None
    rows_rejected: int | None = None
    rows_stored: int | None = None


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one table. Times are in seconds since the start of the layer load."""

    table: str
    status: Status
    counts: RowCounts = RowCounts()
    started: float = 0.0
    ended: float = 0.0
    error: Exception | None = None

    @property
    def seconds(self) -> float:
        """The load duration in seconds."""
        return self.ended - self.started

    @property
    def source_system(self) -> str | None:
        """The table's source system, or ``None`` for a star schema table."""
        return (
            schemas.source_system(self.table) if self.table in schemas.TABLES else None
        )


@dataclass(frozen=True)
class LayerLoadResult:
    """The table load results for one layer, in load order."""

    run: LoadRun
    layer: str
    tables: list[TableLoadResult]

    @property
    def failure(self) -> TableLoadResult | None:
        """The first failed table load, if any."""
        return next(
            (result for result in self.tables if result.status == "failed"), None
        )

    def raise_if_failed(self) -> None:
        """Raise ``LoadError`` if any table failed to load."""
        if failure := self.failure:
            message = f"{self.layer}.{failure.table} failed in run {self.run.id}: {failure.error}"
            raise LoadError(message) from failure.error


def record(warehouse: Warehouse, result: LayerLoadResult) -> None:
    """Log one entry per table, one per source system and one for the layer."""
    entries = [
        ("table", table.source_system, table.table, *_summarize_loads([table]))
        for table in result.tables
    ]
    for system in dict.fromkeys(
        table.source_system for table in result.tables if table.source_system
    ):
        tables = [table for table in result.tables if table.source_system == system]
        entries.append(("source", system, None, *_summarize_loads(tables)))
    entries.append(("layer", None, None, *_summarize_loads(result.tables)))
    _append(warehouse, result.run, result.layer, entries)


def record_start(warehouse: Warehouse, run: LoadRun, layer: str) -> None:
    """Log the start of a run before it modifies any table, so it can be resumed from any point."""
    _append(warehouse, run, layer, [("run", None, None, "started", *[None] * 8)])


def read(warehouse: Warehouse) -> DataFrame:
    """Return all log entries. ``scope`` is ``table``, ``source``, ``layer`` or, for start entries, ``run``."""
    return warehouse.table(AUDIT, _LOG_TABLE).read()


def read_run_outcomes(warehouse: Warehouse, layer: str) -> DataFrame:
    """Return each run's outcome per table, source system and layer, with the name of each in ``scope``."""
    entries = read(warehouse).where((col("layer") == layer) & (col("scope") != "run"))
    return entries.selectExpr(
        "run_id",
        "coalesce(table_name, source_system, layer) AS scope",
        "status",
        "nvl2(table_name, rows_out, zeroifnull(rows_out)) AS rows_loaded",
        "nvl2(table_name, rows_rejected, zeroifnull(rows_rejected)) AS rows_rejected",
        "rows_stored",
        "IF(status = 'skipped', NULL, seconds) AS seconds",
        "message",
    )


def resume(warehouse: Warehouse, run_id: str, layer: str) -> tuple[LoadRun, set[str]]:
    """Return the next attempt of a logged run and the tables in ``layer`` that still contain that run's data."""
    (last_attempt,) = (
        read(warehouse).where(col("run_id") == run_id).agg(F.max("attempt")).first()
    )
    if last_attempt is None:
        raise LoadError(f"the run log has no run {run_id}")
    loaded_tables = {
        name
        for name in schemas.TABLES
        if warehouse.table(layer, name).holds(LoadRun(run_id).batch)
    }
    return LoadRun(run_id, last_attempt + 1), loaded_tables


def _append(
    warehouse: Warehouse, run: LoadRun, layer: str, entries: list[tuple]
) -> None:
    run_metadata = (run.id, run.attempt, datetime.now(UTC).replace(tzinfo=None), layer)
    entries_df = create_local_dataframe(
        warehouse.spark, [(*run_metadata, *entry) for entry in entries], _LOG_SCHEMA
    )
    log_table = warehouse.table(AUDIT, _LOG_TABLE)
    log_table.append(entries_df.coalesce(1), f"entries#{log_table.version()}")


def _summarize_loads(tables: list[TableLoadResult]) -> tuple:
    """Aggregate the status, row counts, duration and first error of concurrent table loads."""
    statuses = {table.status for table in tables}
    status = next(
        status
        for status in ("failed", "skipped", "loaded", "kept")
        if status in statuses
    )
    counts = []
    for metric in ("rows_in", "rows_out", "rows_rejected", "rows_stored"):
        reported_counts = [
            count
            for table in tables
            if (count := getattr(table.counts, metric)) is not None
        ]
        counts.append(sum(reported_counts) if reported_counts else None)
    seconds = max(table.ended for table in tables) - min(
        table.started for table in tables
    )
    error = next((table.error for table in tables if table.error), None)
    return (status, *counts, seconds, *_describe_error(error))


def _describe_error(
    error: Exception | None,
) -> tuple[str | None, str | None, str | None]:
    if error is None:
        return None, None, None
    if isinstance(error, PySparkException):
        return (
            error.getCondition() or type(error).__name__,
            error.getSqlState(),
            str(error),
        )
    return type(error).__name__, None, str(error)
