"""Parquet tables with atomic commits.

Overwriting Parquet in place leaves an empty table if the job fails. Instead, every write is staged in a new
folder, and a numbered commit file then records which folders make up the table. Readers see either the old
snapshot or the new one, and recording batch IDs in the commit makes replays idempotent. Superseded folders are
retained for in-flight queries; ``unused_folders`` lists them for the storage retention job.

A batch ID of the form ``<series>#<number>`` is a high-water mark that covers all earlier batches in its series,
so a stream needs only one entry in the commit file however long it runs.

Only one application may write to a table at a time, but its threads may append concurrently.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from threading import RLock

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from cupel.schemas import get_varchar_lengths, varchar_to_string
from cupel.storage import catalog
from cupel.storage.files import Folder, OwnFolder

_PARTITION = "partition"
_COMPRESSION = "zstd"


class ColumnWidthExceededError(ValueError):
    """Raised when a write exceeds the VARCHAR length of ``columns``. ``rows`` is the number of offending rows."""

    def __init__(self, table: str, rows: int, columns: list[str]):
        super().__init__(
            f"{rows} rows are too wide for {', '.join(columns)} of {table}"
        )
        self.rows, self.columns = rows, columns


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed, with its row count (``rows``) and batch IDs (``batches``)."""

    folder: OwnFolder
    schema: StructType
    parts: dict[str, str]
    rows: int
    batches: tuple[str, ...] = ()

    def holding(self, *batch_ids: str) -> StagedWrite:
        """Return a copy with additional batch IDs. Within a series, a later ID supersedes an earlier one."""
        return replace(self, batches=(*self.batches, *batch_ids))

    def discard(self) -> None:
        """Delete the staged data without committing it."""
        self.folder.remove()


@dataclass(frozen=True)
class _TableSnapshot:
    """Table metadata at one version. ``parts`` maps labels to folders; ``schema`` is None if the table does not exist."""

    version: int = 0
    revision: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema) if self.schema else StructType()

    def reloaded(
        self,
        schema: StructType | None,
        parts: dict[str, str],
        batch_ids: Collection[str] = (),
    ) -> _TableSnapshot:
        high_water_marks = dict(map(_parse_batch_id, batch_ids))
        return _TableSnapshot(
            self.version + 1,
            self.revision + 1,
            schema and schema.jsonValue(),
            parts,
            high_water_marks,
        )

    def with_widths(self, write_schema: StructType) -> StructType:
        """Apply the table's declared VARCHAR lengths to the string columns of ``write_schema``."""
        varchar_fields = {
            name: self.columns[name] for name in get_varchar_lengths(self.columns)
        }
        fields = [StructField(column.name, column.dataType) for column in write_schema]
        return StructType(
            [
                varchar_fields.get(f.name, f) if f.dataType == StringType() else f
                for f in fields
            ]
        )


class CommitLog:
    """The commit log of one table, or of several that commit together and are exposed through the ``switch`` view."""

    def __init__(self, folder: Folder, switch: str | None = None):
        self.folder, self.switch = folder, switch
        self.tables: list[Table] = []
        self.lock = RLock()
        self._number, self._states = 0, {}

    def state(self, name: str) -> _TableSnapshot:
        """Return a table's current snapshot."""
        with self.lock:
            if self.folder.has(_format_commit_filename(self._number + 1)):
                latest_file = self.folder.last_name("*.json")
                self._number, self._states = int(
                    latest_file.removesuffix(".json")
                ), json.loads(self.folder.read_text(latest_file))
            return _TableSnapshot(**self._states.get(name, {}))

    def write(self, snapshots: Mapping[Table, _TableSnapshot]) -> None:
        """Atomically commit new snapshots for the given tables."""
        with self.lock:
            redefined_tables = [
                table
                for table, snapshot in snapshots.items()
                if snapshot.schema != self.state(table.name).schema
            ]
            commit_data = self._states | {
                table.name: asdict(snapshot) for table, snapshot in snapshots.items()
            }
            self.folder.write_text(
                _format_commit_filename(self._number + 1), json.dumps(commit_data)
            )
            self._number, self._states = self._number + 1, commit_data
            for table in redefined_tables:
                catalog.unregister(table.spark, table.sql_name)
            self.publish()

    def publish(self) -> None:
        """Sync each table's catalog entry with its current snapshot."""
        with self.lock:
            entries = [table.catalog_entry() for table in self.tables if table.exists()]
            if self.switch:
                catalog.register_entries_atomically(
                    self.folder.spark, self.switch, entries
                )
            elif entries:
                catalog.register_entry(self.folder.spark, *entries)


def format_partition_label(partition: Column) -> Column:
    """Format a nullable integer partition value as it appears in folder names."""
    return coalesce(partition.cast("string"), lit("none"))


def commit_atomically(staged_writes: Mapping[Table, StagedWrite]) -> None:
    """Overwrite each table with its staged write in one atomic commit. The tables must share a commit log."""
    (commit_log,) = {table.notes for table in staged_writes}
    with commit_log.lock:
        snapshots = {}
        for table, staged in staged_writes.items():
            snapshot = commit_log.state(table.name)
            snapshots[table] = snapshot.reloaded(
                snapshot.with_widths(staged.schema), staged.parts, staged.batches
            )
        commit_log.write(snapshots)


class Table:
    """A versioned Parquet table, kept in sync with its catalog entry ``sql_name``."""

    def __init__(
        self, folder: Folder, sql_name: str, commit_log: CommitLog | None = None
    ):
        self.spark = folder.spark
        self.folder = folder
        self.sql_name = sql_name
        self.name = sql_name.rpartition(".")[2]
        self.notes = commit_log or CommitLog(folder / "_versions")
        self.notes.tables.append(self)
        self._own_folders: list[OwnFolder] = []

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self._latest().schema is not None

    def holds(self, batch: str) -> bool:
        """Return whether a batch has been committed since the table's last full reload."""
        series, batch_number = _parse_batch_id(batch)
        return self.last_number(series) >= batch_number

    def last_number(self, series: str) -> int:
        """Return the highest committed batch number in a series, or -1 if there is none."""
        return self._latest().batches.get(series, -1)

    def version(self) -> int:
        """Return the number of commits to the table."""
        return self._latest().version

    def revision(self) -> int:
        """Return the number of commits that may have changed the data, excluding compactions and empty appends."""
        return self._latest().revision

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition label. Later writes do not affect the result."""
        snapshot = self._existing()
        parts = [
            part
            for label, part in snapshot.parts.items()
            if partitions is None or label in partitions
        ]
        locations = (
            f"{self.folder.location}/{part}"
            for part in parts or [self._empty_part(snapshot)]
        )
        return self.spark.read.schema(varchar_to_string(snapshot.columns)).parquet(
            *locations
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        self.notes.write({self: self._latest().reloaded(schema, {})})

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.create(schema)

    def drop(self) -> None:
        """Drop the table and its catalog entry. Its data folders are retained and listed by ``unused_folders``."""
        self.notes.write({self: self._latest().reloaded(None, {})})

    def new_folder(self) -> OwnFolder:
        """Return a uniquely named folder for staging table data, without creating it."""
        folder = OwnFolder(self.folder, "rows")
        self._own_folders.append(folder)
        return folder

    def draft(self, rows: DataFrame, partition: Column | None = None) -> StagedWrite:
        """Stage ``rows`` without committing them, partitioned by ``partition`` if given.

        Rows are counted and VARCHAR lengths are validated in the same pass. ``ColumnWidthExceededError`` is raised
        if any value exceeds its declared length.
        """
        max_lengths = get_varchar_lengths(self._latest().with_widths(rows.schema))
        length_checks = {
            name: f"length({name}) > {max_length}"
            for name, max_length in max_lengths.items()
        }
        conditions = length_checks | {
            "_wide_rows": " OR ".join(length_checks.values()) or "false",
            "_rows": "true",
        }
        observation = Observation()
        folder = self.new_folder()
        observed_df = rows.observe(
            observation,
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
        if partition is None:
            observed_df.write.parquet(folder.location, compression=_COMPRESSION)
            parts = {folder.name: folder.name}
        else:
            labelled_df = observed_df.withColumn(
                _PARTITION, format_partition_label(partition)
            )
            labelled_df.write.partitionBy(_PARTITION).parquet(
                folder.location, compression=_COMPRESSION
            )
            parts = {
                name.partition("=")[2]: f"{folder.name}/{name}"
                for name in folder.names(f"{_PARTITION}=*")
            }
        counts = observation.get
        if counts["_wide_rows"]:
            folder.remove()
            raise ColumnWidthExceededError(
                self.sql_name,
                counts["_wide_rows"],
                [name for name in length_checks if counts[name]],
            )
        return StagedWrite(folder, rows.schema, parts, counts["_rows"])

    def commit(self, staged: StagedWrite) -> None:
        """Overwrite the table with a staged write. This is a full reload, so only that write's batch IDs are kept."""
        commit_atomically({self: staged})

    def replace(self, rows: DataFrame, partition: Column | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed data."""
        self.commit(self.draft(rows, partition))
        return self.read()

    def append(self, rows: DataFrame, batch: str) -> bool:
        """Append ``rows`` unless ``batch`` is already committed. Return whether they were appended."""
        return self.update(rows, batch, replacing=())

    def update(
        self,
        rows: DataFrame,
        batch: str,
        *,
        partition: Column | None = None,
        replacing: Collection[str] | None = None,
        same_rows: bool = False,
    ) -> bool:
        """Idempotently apply one batch of an incremental load. Return False if it was already committed.

        ``rows`` overwrite the partitions whose labels are in ``replacing``, or the whole table by default.
        """
        if self.holds(batch):
            # The previous attempt may have failed after committing but before updating the catalog.
            self.notes.publish()
            return False
        snapshot = self._latest()
        schema = snapshot.with_widths(rows.schema)
        if snapshot.schema and schema.simpleString() != snapshot.columns.simpleString():
            raise ValueError(
                f"batch {batch} does not have the columns of {self.sql_name}"
            )
        staged = self.draft(rows, partition)
        with self.notes.lock:
            snapshot = self._latest()
            replaced_labels = snapshot.parts if replacing is None else replacing
            retained_parts = {
                label: part
                for label, part in snapshot.parts.items()
                if label not in replaced_labels
            }
            if conflicting_labels := sorted(
                retained_parts.keys() & staged.parts.keys()
            ):
                staged.discard()
                raise ValueError(
                    f"batch {batch} has rows for partitions that it does not replace: {conflicting_labels}"
                )
            revision = snapshot.revision + (
                bool(staged.rows or replaced_labels) and not same_rows
            )
            high_water_marks = snapshot.batches | dict([_parse_batch_id(batch)])
            schema_json = snapshot.schema or schema.jsonValue()
            self.notes.write(
                {
                    self: _TableSnapshot(
                        snapshot.version + 1,
                        revision,
                        schema_json,
                        retained_parts | staged.parts,
                        high_water_marks,
                    )
                }
            )
        return True

    def compact(self) -> None:
        """Compact the data appended since the first write into one folder of evenly sized files."""
        snapshot = self._existing()
        appended_labels = [
            label for label, part in snapshot.parts.items() if label == part
        ][1:]
        if len(appended_labels) > 1:
            rebalanced_df = self.read(appended_labels).hint("rebalance")
            self.update(
                rebalanced_df,
                f"compaction#{snapshot.version}",
                replacing=appended_labels,
                same_rows=True,
            )

    def unused_folders(self) -> list[str]:
        """List the data folders of superseded versions and uncommitted writes."""
        active_folders = {
            part.partition("/")[0] for part in self._latest().parts.values()
        }
        return [
            f"{self.folder.location}/{name}"
            for name in self.folder.names("rows-*")
            if name not in active_folders
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete the unused folders written by this run. Queries still reading them will fail."""
        unused_locations = self.unused_folders()
        for folder in self._own_folders:
            if folder.location in unused_locations:
                folder.remove()

    def catalog_entry(self) -> catalog.CatalogEntry:
        """Build the catalog entry for the current snapshot."""
        snapshot = self._existing()
        parts = list(snapshot.parts.values()) or [self._empty_part(snapshot)]
        return catalog.CatalogEntry(
            self.sql_name, snapshot.columns, self.folder.location, parts
        )

    def _latest(self) -> _TableSnapshot:
        return self.notes.state(self.name)

    def _existing(self) -> _TableSnapshot:
        snapshot = self._latest()
        if snapshot.schema is None:
            raise FileNotFoundError(
                f"there is no table {self.sql_name} in {self.folder.location}"
            )
        return snapshot

    def _empty_part(self, snapshot: _TableSnapshot) -> str:
        """Create an empty folder per snapshot, so rows inserted through SQL do not leak into later versions."""
        part = f"empty-{snapshot.version}"
        (self.folder / part).create()
        return part


def _format_commit_filename(commit_number: int) -> str:
    return f"{commit_number:012d}.json"


def _parse_batch_id(batch: str) -> tuple[str, int]:
    match = re.fullmatch(r"(.+)#([0-9]+)", batch)
    return (match[1], int(match[2])) if match else (batch, 0)
