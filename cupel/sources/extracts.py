"""Read and validate CSV extracts from the source systems.

An extract has one header line, then comma-separated fields in schema order. There is no quoting, spaces are
preserved and an empty field is null. Each table has either a directory named after it or an explicit path.

Files are read as text lines and validated against the declared schema here, because Spark's CSV reader would
hide errors that must be reported to the source: it skips empty lines and accepts ``+7`` or ``2024-1-5``.

Spark also ignores files and directories whose names start with ``_`` or ``.``. These hidden files are copied
to visible names before reading. Only paths matching ``MARKER_PATTERNS`` are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType, VarcharType

from cupel import schemas
from cupel.operators.joins import join
from cupel.session import create_local_dataframe
from cupel.storage.files import Folder
from cupel.storage.scratch import new_scratch_folder

# A root directory with one subdirectory per table, or a mapping from table name to file or directory.
ExtractPaths = str | Mapping[str, str]

# Success markers, checksums and in-progress files written by Hadoop and file transfer tools.
MARKER_PATTERNS = ("_SUCCESS", "_temporary", ".*.crc", ".*.tmp", "*._COPYING_")
# Only LF terminates a line. A carriage return is treated as data unless it directly precedes the LF.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_INTEGER_PATTERN = "-?[0-9]++"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FAST_PATH_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "date": "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}
_LATER_SPLIT_OFFSET = 1 << 62
_VISIBLE_COPY_PREFIX = "copy-"


@dataclass(frozen=True)
class ExtractFiles:
    """A table's extract files, with ``names`` relative to ``folder``. Scanning ``location`` skips hidden files."""

    table: str
    folder: Folder
    location: str
    names: Sequence[str]

    @classmethod
    def find(
        cls, spark: SparkSession, source: ExtractPaths, table: str
    ) -> ExtractFiles:
        """List a table's files. An explicit path must exist, but a subdirectory of a shared root may be missing."""
        if isinstance(source, str):
            parent = Folder(spark, source)
            if not parent.exists() or (
                parent.names("[!._]*") and not any(map(parent.has, schemas.TABLES))
            ):
                raise FileNotFoundError(
                    f"there is no source folder {source} with a folder per table"
                )
            return cls.in_folder(parent / table, table)
        path = Folder(spark, source[table])
        if not path.exists():
            raise FileNotFoundError(f"there is no file or folder {source[table]}")
        if path.is_file():
            parent, _, name = path.location.rpartition("/")
            return cls(table, Folder(spark, parent), path.location, [name])
        return cls.in_folder(path, table)

    @classmethod
    def in_folder(cls, folder: Folder, table: str) -> ExtractFiles:
        """Recursively list the extract files in a directory. A missing directory is treated as empty."""
        names = folder.files() if folder.exists() else []
        return cls(
            table,
            folder,
            folder.location,
            [name for name in names if not _is_marker(name)],
        )

    def copy_hidden(self, target_dir: Folder) -> None:
        """Copy hidden files to ``target_dir`` under names Spark will read, skipping existing copies."""
        for name in filter(_is_hidden, self.names):
            visible_name = "/".join(
                _VISIBLE_COPY_PREFIX + part for part in name.split("/")
            )
            if not target_dir.has(visible_name):
                target_dir.copy_from(self.folder, name, visible_name)

    def read_lines(self) -> DataFrame:
        """Read all files as ``(file_name, line_no, line_text)``."""
        spark, scans = self.folder.spark, []
        reader = spark.read.options(**TEXT_OPTIONS)
        if not all(map(_is_hidden, self.names)):
            scans.append(
                with_file_metadata(reader.text(self.location), self.folder, self.table)
            )
        if any(map(_is_hidden, self.names)):
            copy_dir = new_scratch_folder(spark, "hidden-files")
            self.copy_hidden(copy_dir)
            scans.append(
                with_file_metadata(
                    reader.text(copy_dir.location),
                    copy_dir,
                    self.table,
                    are_copies=True,
                )
            )
        return (
            add_line_numbers(reduce(DataFrame.union, scans))
            if scans
            else create_local_dataframe(spark, [], schemas.EXTRACT_LINES)
        )


def _is_marker(name: str) -> bool:
    return any(
        fnmatchcase(part, pattern)
        for part in name.split("/")
        for pattern in MARKER_PATTERNS
    )


def _is_hidden(name: str) -> bool:
    """Check a path against Spark's hidden file rule, which exempts partition directories and Parquet summary files."""
    return any(
        (part.startswith(".") or (part.startswith("_") and "=" not in part))
        and not part.startswith(("_metadata", "_common_metadata"))
        for part in name.split("/")
    )


def with_file_metadata(
    lines: DataFrame, folder: Folder, table: str, are_copies: bool = False
) -> DataFrame:
    """Tag each line of a text scan or stream with its source file and whether it is in the file's first split."""
    prefix_length = len(folder.uri_path.rstrip("/"))
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^:/]+:(//[^/]*)?+.{{{prefix_length}}}", ""
    )
    if are_copies:
        relative_path = replace(
            relative_path, lit(f"/{_VISIBLE_COPY_PREFIX}"), lit("/")
        )
    return lines.select(
        concat(lit(table), relative_path).alias("file_name"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign each line a unique ``line_no`` such that a file's first line has the lowest number in that file.

    Large files are read in multiple splits, so the numbers have gaps and are not stable across evaluations.
    """
    line_no = monotonically_increasing_id() + when(col("in_first_split"), 0).otherwise(
        _LATER_SPLIT_OFFSET
    )
    name = col("file_name")
    decoded_name = when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
    return lines.select(
        decoded_name.alias("file_name"), line_no.alias("line_no"), "line_text"
    )


def table_name_from_path(file_name: Column) -> Column:
    """Extract the table name from the top-level directory of a file path."""
    return when(file_name.contains("/"), substring_index(file_name, "/", 1))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file, regardless of its content."""
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return join(lines, headers, ["file_name", "line_no"], "left_anti", reduced=True)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and a rejection ``reason``, which is null for valid lines.

    The reason is the first failed check among ``field_count``, ``bad_value`` and ``too_long``.
    """
    text = col("line_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    tokenized = lines.withColumn("line_text", stripped_text).withColumn(
        "_fields", split(text, ",")
    )
    raw_fields = {
        column.name: get("_fields", index) for index, column in enumerate(schema)
    }
    typed = tokenized.withColumns(
        {column.name: _cast_field(raw_fields[column.name], column) for column in schema}
    )

    text_columns = [
        column for column in schema if isinstance(column.dataType, VarcharType)
    ]
    non_text_columns = [column for column in schema if column not in text_columns]
    is_well_formed, matches_fast_path = (
        text.rlike(r"\A" + ",".join(map(pattern, schema)) + r"\z")
        for pattern in (_field_pattern, _fast_path_pattern)
    )
    cast_checks = [
        (raw_fields[column.name] == "") | col(column.name).isNotNull()
        for column in non_text_columns
    ]
    length_checks = [
        length(raw_fields[column.name]) <= column.dataType.length
        for column in text_columns
    ]
    reason = (
        when(matches_fast_path, lit(None).cast("string"))
        .when(size("_fields") != len(schema), "field_count")
        .when(~reduce(and_, cast_checks, is_well_formed), "bad_value")
        .when(~reduce(and_, length_checks, lit(True)), "too_long")
    )
    return typed.withColumn("reason", reason).drop("_fields")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the details the source system needs to correct them."""
    table_name = table_name_from_path(col("file_name")).alias("table_name")
    return parsed.where(col("reason").isNotNull()).select(
        table_name, "file_name", "line_text", "reason"
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Validate the archived lines of all six tables without loading them. The input must include header lines."""
    data_lines = drop_headers(lines)
    rejects_per_table = [
        rejected_lines(
            parse_lines(
                data_lines.where(col("file_name").startswith(f"{table}/")), schema
            )
        )
        for table, schema in schemas.BRONZE.items()
    ]
    return reduce(DataFrame.unionByName, rejects_per_table)


def _field_pattern(column: StructField) -> str:
    if isinstance(column.dataType, VarcharType):
        return "[^,]*+"
    return f"(?:{_DATE_PATTERN if isinstance(column.dataType, DateType) else _INTEGER_PATTERN})?"


def _fast_path_pattern(column: StructField) -> str:
    """Build a regex for common values whose format guarantees validity. Fully matching lines skip other checks."""
    if isinstance(column.dataType, VarcharType):
        return f"[^,]{{0,{column.dataType.length}}}+"
    return f"(?:{_FAST_PATH_PATTERNS[column.dataType.simpleString()]})?"


def _cast_field(field: Column, column: StructField) -> Column:
    if isinstance(column.dataType, VarcharType):
        return nullif(field, lit(""))
    return field.try_cast(column.dataType)
