"""Read a snapshot: a directory of raw tables stored as typed Parquet, each named ``<table>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.layer import Layer

# Load timestamp for jobs on a snapshot, fixed so that reruns are deterministic.
SNAPSHOT_TIME = datetime(2025, 1, 1)


def _read_parquet(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schemas.varchar_to_string(schema)).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_bronze(spark: SparkSession, data_dir: str) -> Layer:
    """Read the six bronze tables."""
    return Layer(
        lambda table: _read_parquet(spark, data_dir, table, schemas.BRONZE[table])
    )


def read_next_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full customer extract that follows the one in bronze."""
    return _read_parquet(
        spark, data_dir, "crm_cust_info_next", schemas.BRONZE[schemas.CUSTOMERS]
    )


def read_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CRM change feed of order line inserts, updates and deletes."""
    return _read_parquet(spark, data_dir, "crm_sales_feed", schemas.SALES_FEED)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV extracts, one row per unparsed line."""
    return _read_parquet(spark, data_dir, "extract_lines", schemas.EXTRACT_LINES)
