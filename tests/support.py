"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.layer import Layer
from cupel.session import changed_settings, create_local_dataframe, start_session
from cupel.storage.files import Folder
from cupel.storage.scratch import materialize
from cupel.storage.table import Table

SNAPSHOT_TABLES = schemas.BRONZE | {
    "crm_cust_info_next": schemas.BRONZE[schemas.CUSTOMERS],
    "crm_sales_feed": schemas.SALES_FEED,
    "extract_lines": schemas.EXTRACT_LINES,
}


def create_local_session(temp_dir: Path) -> SparkSession:
    """Start a local SparkSession with its warehouse directory under ``temp_dir``."""
    spark = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample snapshot directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in SNAPSHOT_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def write_parquet(path: Path, rows: list[tuple], schema: StructType) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(schemas.varchar_to_string(schema))
        ),
        path,
    )


def write_snapshot(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a snapshot directory and return its path. Omitted tables are empty."""
    for table, schema in SNAPSHOT_TABLES.items():
        write_parquet(output_dir / f"{table}.parquet", tables.get(table, []), schema)
    return str(output_dir)


def raw(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the given snapshot table."""
    return create_local_dataframe(
        spark, rows, schemas.varchar_to_string(SNAPSHOT_TABLES[table])
    )


def make_bronze_layer(spark: SparkSession, tables: dict[str, list[tuple]]) -> Layer:
    """Build a bronze layer from in-memory rows. Omitted tables are empty."""
    return Layer(lambda table: raw(spark, table, tables.get(table, [])))


def make_multi_file_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame backed by multiple files, as it would be on a cluster."""
    return materialize(create_local_dataframe(spark, rows, schema).repartition(6))


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    """Write text files at paths relative to ``output_dir``, preserving line endings."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


settings = changed_settings


@contextmanager
def counting_written_rows() -> Iterator[list[int]]:
    """Yield a list that records the row count of each table write within the context."""
    original_draft, row_counts = Table.draft, []

    def draft_and_count(*args):
        result = original_draft(*args)
        row_counts.append(result.rows)
        return result

    with patch.object(Table, "draft", draft_and_count):
        yield row_counts


def recompute_after_shuffle_loss(df: DataFrame) -> Counter:
    """Collect ``df``, simulate executor loss by unregistering every other shuffle map output, and collect it again."""
    sc = df.sparkSession._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    shuffle_server_id = sc.env().blockManager().shuffleServerId()
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        first_shuffle_id = sc.newShuffleId()
        df.collect()
        shuffle_ids = range(first_shuffle_id, sc.newShuffleId())
        for shuffle_id in shuffle_ids:
            for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
        recomputed_rows = to_multiset(df)
    assert 0 < remaining_outputs < sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    return recomputed_rows


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(commits: int) -> Iterator[None]:
    """Raise ``Stopped`` right after ``commits`` table commits, and reject further commits from other threads."""
    original_write_text = Folder.write_text
    remaining_commits = list(range(commits))

    def write_with_commit_limit(folder: Folder, name: str, text: str) -> None:
        if not folder.location.endswith("_versions"):
            original_write_text(folder, name, text)
        elif remaining_commits:
            remaining_commits.pop()
            original_write_text(folder, name, text)
        if not remaining_commits:
            raise Stopped

    with patch.object(Folder, "write_text", write_with_commit_limit):
        yield


def assert_same_result(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that Spark and DuckDB agree on column names, types and rows, with a 1e-9 relative tolerance for floats."""
    actual, expected = (
        actual_df.toArrow(),
        connect_duckdb(data_dir).sql(sql).to_arrow_table(),
    )
    assert list(zip(actual.schema.names, actual.schema.types, strict=True)) == list(
        zip(expected.schema.names, expected.schema.types, strict=True)
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            is_close = (
                name in float_columns
                and None not in (actual_value, expected_value)
                and math.isclose(actual_value, expected_value, rel_tol=1e-9)
            )
            assert is_close or actual_value == expected_value, (
                name,
                actual.slice(row_index, 1).to_pylist(),
                expected_value,
            )
