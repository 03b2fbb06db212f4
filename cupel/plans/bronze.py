"""Bronze layer: ingest the CSV extracts as typed rows, without cleaning.

Each extract is read, parsed and staged once, with rejected lines in a separate partition. Headers, per-file counts,
loaded rows and rejected lines are all derived from the staged data, so they stay consistent even if the source folder
changes during the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    min_by,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from cupel import schemas
from cupel.functions.measures import total
from cupel.operators.checks import reconcile_counts
from cupel.operators.columns import union_all
from cupel.operators.joins import join
from cupel.plans import run_log
from cupel.plans.refresh import refresh_layer
from cupel.plans.run_log import RowCounts, LayerLoadResult, LoadRun
from cupel.session import create_local_dataframe, run_steps
from cupel.sources import extracts
from cupel.sources.extracts import ExtractFiles, ExtractPaths
from cupel.storage.files import OwnFolder
from cupel.storage.scratch import materialize, scratch_step
from cupel.storage.table import StagedWrite, Table
from cupel.storage.warehouse import AUDIT, Warehouse

# A few malformed lines per file are tolerated. More than this suggests that the file itself is invalid.
MAX_REJECTED_LINES = 10

_QUARANTINE_TABLE = "rejected_lines"
_REPORT_SCHEMA = """
    table_name string, source_system string, status string,
    rows_loaded bigint, rows_rejected bigint, seconds double
"""


class TooManyRejectedLines(ValueError):
    """Raised when an extract file has more malformed lines than the load allows."""


class StagedExtract:
    """The parsed lines of one table's extract files, staged in ``folder``.

    ``data_lines`` and ``rows_rejected`` are totals across all files. ``worst_file`` has the ``most_rejected`` lines.
    """

    def __init__(self, table: str, lines: DataFrame, folder: OwnFolder):
        self.schema = schemas.BRONZE[table]
        self.folder = folder
        is_bad = col("reason").isNotNull()
        # A file's first line is known only after the write, so header-like lines are staged with the rejected ones.
        first_column = self.schema.names[0]
        is_bad_or_header_like = is_bad | lower(
            col(first_column).cast("string")
        ).endswith(first_column)
        parsed = extracts.parse_lines(lines, self.schema).withColumns(
            {
                "line_text": when(is_bad, col("line_text")),
                "kind": when(is_bad_or_header_like, "aside").otherwise("rows"),
            }
        )
        parsed.write.partitionBy("kind").parquet(folder.location)
        self._lines = (
            folder.spark.read.schema(parsed.schema)
            .parquet(folder.location)
            .withColumn("is_bad", is_bad)
        )

        header_is_bad = min_by("is_bad", "line_no")
        header_is_row = min_by(col("kind") == "rows", "line_no")
        file_stats = self._lines.groupBy("file_name").agg(
            F.min("line_no").alias("line_no"),
            header_is_bad.alias("is_bad"),
            header_is_row.alias("is_among_rows"),
            count_if(col("kind") == "rows").alias("rows"),
            (count("*") - 1).alias("data_lines"),
            (count_if("is_bad") - header_is_bad.cast("int")).alias("rows_rejected"),
        )
        observation = Observation()
        worst = F.max(struct("rows_rejected", "file_name"))
        totals = [
            total(name).alias(name) for name in ("data_lines", "rows_rejected", "rows")
        ]
        worst_stats = worst["file_name"].alias("worst_file"), zeroifnull(
            worst["rows_rejected"]
        ).alias("most_rejected")
        undetected_headers = count_if("is_among_rows").alias("stray_headers")
        self._headers = materialize(
            file_stats.observe(observation, *totals, *worst_stats, undetected_headers)
        )
        metrics = observation.get
        self.data_lines = metrics["data_lines"]
        self.rows_rejected = metrics["rows_rejected"]
        self.worst_file = metrics["worst_file"]
        self.most_rejected = metrics["most_rejected"]
        self._rows = metrics["rows"]
        self._stray_headers = metrics["stray_headers"]

    def files(self) -> DataFrame:
        """Return the ``data_lines`` and ``rows_rejected`` counts for each file."""
        return self._headers.select("file_name", "data_lines", "rows_rejected")

    def accepted(self) -> DataFrame:
        """Return the valid, typed rows, each with its ``file_name``."""
        return self._data_lines("NOT is_bad").select("file_name", *self.schema.names)

    def rejected(self) -> DataFrame:
        """Return the lines that cannot be loaded, with the rejection reason."""
        return extracts.rejected_lines(
            self._data_lines("is_bad").where("kind = 'aside'")
        )

    def draft(self, table: Table) -> StagedWrite:
        """Return a staged write that reuses the files in place. Rewrite only if a header was classified as data."""
        if self._stray_headers:
            return table.draft(self.accepted().drop("file_name"))
        rows_folder = (self.folder / "kind=rows").create()
        accepted_count = self.data_lines - self.rows_rejected
        if self._rows < accepted_count:
            header_like_rows = (
                self._data_lines("NOT is_bad")
                .where("kind = 'aside'")
                .select(self.schema.names)
            )
            header_like_rows.write.mode("append").parquet(rows_folder.location)
        parts = {"rows": f"{self.folder.name}/kind=rows"}
        return StagedWrite(
            self.folder, schemas.varchar_to_string(self.schema), parts, accepted_count
        )

    def _data_lines(self, condition: str) -> DataFrame:
        """Return non-header lines matching ``condition``. Few headers parse as valid, so valid rows need no shuffle."""
        headers = self._headers.where(condition)
        return join(
            self._lines.where(condition),
            headers,
            ["file_name", "line_no"],
            "left_anti",
            stored=True,
        )


def load_bronze(
    warehouse: Warehouse,
    source: ExtractPaths,
    max_rejected: int | None = MAX_REJECTED_LINES,
    restart: str | None = None,
) -> LayerLoadResult:
    """Fully reload the six raw tables from the extracts, and quarantine malformed lines.

    A table fails if its source path is missing, or if any of its files has more than ``max_rejected`` malformed
    lines; ``None`` disables the limit. ``restart`` identifies a failed or interrupted run in the log to resume,
    skipping its completed tables. Each line is quarantined once per run, regardless of retries.
    """
    run, completed = (
        run_log.resume(warehouse, restart, "bronze") if restart else (LoadRun(), set())
    )
    staged: dict[str, StagedExtract] = {}

    def stage_table(name: str, table: Table) -> tuple[StagedWrite, RowCounts]:
        extract = staged[name] = _stage_extract(source, table)
        if max_rejected is not None and extract.most_rejected > max_rejected:
            raise TooManyRejectedLines(
                f"{extract.worst_file} has {extract.most_rejected} rejected lines; {max_rejected} are tolerated"
            )
        return extract.draft(table), RowCounts(
            extract.data_lines, rows_rejected=extract.rows_rejected
        )

    def quarantine_rejected() -> None:
        if staged:
            rejected = union_all(extract.rejected() for extract in staged.values())
            if restart and warehouse.table(AUDIT, _QUARANTINE_TABLE).exists():
                already_quarantined = read_quarantined_lines(warehouse).where(
                    col("batch").startswith(f"{run.id}#")
                )
                rejected = rejected.exceptAll(already_quarantined.drop("batch"))
            quarantine_lines(warehouse, rejected, run.batch)

    def write_audit() -> None:
        run_steps(
            warehouse.spark,
            quarantine_rejected,
            lambda: run_log.record_start(warehouse, run, "bronze"),
        )

    with scratch_step(warehouse.spark):
        result = refresh_layer(
            warehouse,
            "bronze",
            schemas.TABLES,
            stage_table,
            run,
            completed,
            before_commits=write_audit,
        )
    for name, extract in staged.items():
        if extract.folder.location in warehouse.table("bronze", name).unused_folders():
            extract.folder.remove()
    return result


def load_table(
    warehouse: Warehouse, source: ExtractPaths, table_name: str
) -> DataFrame:
    """Reload one raw table with all lines that conform to its schema, and return the loaded rows."""
    table = warehouse.table("bronze", table_name)
    with scratch_step(warehouse.spark):
        table.commit(_stage_extract(source, table).draft(table))
    return table.read()


def _stage_extract(source: ExtractPaths, table: Table) -> StagedExtract:
    lines = ExtractFiles.find(table.spark, source, table.name).read_lines()
    return StagedExtract(table.name, lines, table.new_folder())


def quarantine_lines(warehouse: Warehouse, rejected: DataFrame, batch_id: str) -> None:
    """Append rejected lines to the quarantine table, tagged with ``batch_id``."""
    warehouse.table(AUDIT, _QUARANTINE_TABLE).append(
        rejected.withColumn("batch", lit(batch_id)), batch_id
    )


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return the rejected lines from all loads."""
    return warehouse.table(AUDIT, _QUARANTINE_TABLE).read()


def build_load_report(warehouse: Warehouse, result: LayerLoadResult) -> DataFrame:
    """Summarize a bronze load, with one row per table."""
    rows = [
        (table.table, table.source_system, table.status)
        + (table.counts.rows_out, table.counts.rows_rejected, table.seconds)
        for table in result.tables
    ]
    return create_local_dataframe(warehouse.spark, rows, _REPORT_SCHEMA)


def find_row_count_mismatches(warehouse: Warehouse, source: ExtractPaths) -> DataFrame:
    """Recount the source data lines and the bronze rows, and return the tables whose counts differ.

    The expected files come from a storage listing. A non-empty file that the scan missed raises an error.
    """
    bronze = warehouse.layer("bronze")
    source_counts, table_counts = [], []
    for name in schemas.TABLES:
        label, extract_files = lit(name).alias("table_name"), ExtractFiles.find(
            warehouse.spark, source, name
        )
        sizes = [
            (f"{name}/{file}", extract_files.folder.size(file))
            for file in extract_files.names
        ]
        line_counts = extract_files.read_lines().groupBy("file_name").count()
        files = create_local_dataframe(
            warehouse.spark, sizes, "file_name string, size long"
        ).join(line_counts, "file_name", "left")
        unread_file_error = raise_error(concat("file_name", lit(" was not read")))
        data_lines = total(
            when(col("size") > 0, coalesce("count", unread_file_error) - 1)
        )
        source_counts.append(
            files.agg(
                label, count("*").alias("file_count"), data_lines.alias("file_rows")
            )
        )
        table_counts.append(bronze[name].agg(label, count("*").alias("table_rows")))
    return reconcile_counts(
        union_all(source_counts),
        union_all(table_counts),
        "table_name",
        "file_rows",
        "table_rows",
    )
