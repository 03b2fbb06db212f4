"""Ingest CSV extract files into the bronze layer as they arrive, processing each file exactly once."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.operators.joins import join
from cupel.plans.bronze import MAX_REJECTED_LINES, StagedExtract, quarantine_lines
from cupel.session import run_steps
from cupel.sources import extracts
from cupel.storage.files import Folder
from cupel.storage.scratch import new_scratch_folder
from cupel.storage.warehouse import AUDIT, Warehouse
from cupel.streaming.landing import LandingZone, start

_FILE_LOG = "file_name string, table_name string, status string, rows_loaded bigint, rows_rejected bigint"

logger = logging.getLogger(__name__)


class ExtractStreams:
    """Runs one stream per bronze table, each watching that table's subfolder of the landing zone.

    A file with too many rejected lines is skipped entirely and logged as ``refused``, without blocking other files.
    Hidden files, which Spark ignores because of their names, are picked up at startup and, for polling streams,
    every ``hidden_file_seconds``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        max_rejected: int = MAX_REJECTED_LINES,
        hidden_file_seconds: float = 60,
    ):
        self.warehouse = warehouse
        self.max_rejected = max_rejected
        self.hidden_file_seconds = hidden_file_seconds
        self.file_log = warehouse.table(AUDIT, "landed_files")

    def start(self, landing: LandingZone) -> list[StreamingQuery]:
        """Start or resume all six streams."""
        self.file_log.create_if_missing(StructType.fromDDL(_FILE_LOG))
        return [self._start(landing, table_name) for table_name in schemas.TABLES]

    def read(self) -> DataFrame:
        """Return the load status and row counts of every file processed so far."""
        return self.file_log.read()

    def _start(self, landing: LandingZone, table_name: str) -> StreamingQuery:
        spark = self.warehouse.spark
        self.warehouse.table("bronze", table_name).create_if_missing(
            schemas.BRONZE[table_name]
        )
        source_folder = Folder(spark, landing.folder)
        stream_name = f"extracts_{table_name}"
        copies_folder = Folder(
            spark, self.warehouse.stream_checkpoint(f"{stream_name}_hidden")
        ).create()

        def copy_hidden_files() -> None:
            extracts.ExtractFiles.in_folder(
                source_folder / table_name, table_name
            ).copy_hidden(copies_folder)

        def store_batch(lines_df: DataFrame, batch_id: str) -> bool:
            if self.file_log.holds(batch_id):
                return False
            extract = StagedExtract(
                table_name,
                extracts.add_line_numbers(lines_df),
                new_scratch_folder(spark, "extract"),
            )
            return self._store(extract, table_name, batch_id)

        copy_hidden_files()
        reader = landing.reader(spark).options(**extracts.TEXT_OPTIONS)
        # Use a brace glob so the table's folder does not have to exist before its first file arrives.
        visible_df = extracts.with_file_metadata(
            reader.text(f"{source_folder.location}/{{{table_name}}}"),
            source_folder / table_name,
            table_name,
        )
        hidden_df = extracts.with_file_metadata(
            reader.text(copies_folder.location),
            copies_folder,
            table_name,
            are_copies=True,
        )
        query = start(
            visible_df.union(hidden_df),
            self.warehouse,
            landing,
            stream_name,
            store_batch,
        )
        if landing.poll_every:
            Thread(
                target=self._repeat, args=(copy_hidden_files, query), daemon=True
            ).start()
        return query

    def _repeat(self, task: Callable[[], None], query: StreamingQuery) -> None:
        while query.isActive:
            try:
                task()
            except Exception:
                logger.exception(
                    "%s could not copy its hidden files, and will try again", query.name
                )
            time.sleep(self.hidden_file_seconds)

    def _store(self, extract: StagedExtract, table_name: str, batch_id: str) -> bool:
        """Write accepted rows and quarantine rejects. The file log is written last, as it marks the batch complete."""
        is_refused = col("rows_rejected") > self.max_rejected
        file_stats_df = extract.files()
        accepted_df = join(
            extract.accepted(),
            file_stats_df.where(is_refused),
            ["file_name"],
            "left_anti",
            stored=True,
        )
        run_steps(
            self.warehouse.spark,
            lambda: self.warehouse.table("bronze", table_name).append(
                accepted_df.drop("file_name"), batch_id
            ),
            lambda: quarantine_lines(self.warehouse, extract.rejected(), batch_id),
        )
        file_log_df = file_stats_df.select(
            "file_name",
            lit(table_name).alias("table_name"),
            when(is_refused, "refused").otherwise("loaded").alias("status"),
            when(is_refused, 0)
            .otherwise(col("data_lines") - col("rows_rejected"))
            .alias("rows_loaded"),
            "rows_rejected",
        )
        return self.file_log.append(file_log_df, batch_id)
