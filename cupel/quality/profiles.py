"""Data profiles that help decide which cleaning rules are needed. They have no pass/fail status."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    length,
    lit,
    lower,
    min_by,
    struct,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, StringType, StructField

from cupel import schemas
from cupel.functions.codes import prefer_source
from cupel.functions.keys import category_id, loose_key
from cupel.functions.measures import total
from cupel.layer import Layer
from cupel.operators import checks
from cupel.operators.columns import union_all
from cupel.operators.history import filter_current_versions
from cupel.plans.silver import sales_repair_expressions
from cupel.session import create_local_dataframe
from cupel.sources.extracts import table_name_from_path

# Maps each categorical (low-cardinality code or label) column to its table.
CODED_COLUMNS = {
    "cst_gndr": schemas.CUSTOMERS,
    "prd_line": schemas.PRODUCTS,
    "gen": schemas.CUSTOMER_DETAILS,
    "cntry": schemas.LOCATIONS,
    "cat": schemas.CATEGORIES,
    "subcat": schemas.CATEGORIES,
    "maintenance": schemas.CATEGORIES,
}


def spellings(layer: Layer, column: str) -> DataFrame:
    """List the distinct values of a categorical column."""
    return checks.get_distinct_values(layer[CODED_COLUMNS[column]], [column])


def count_code_values(layer: Layer) -> DataFrame:
    """Return value counts for all categorical columns."""
    values = union_all(
        layer[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS value",
        )
        for column, table in CODED_COLUMNS.items()
    )
    return (
        values.groupBy(*values.columns)
        .agg(count("*").alias("row_count"))
        .orderBy(*values.columns)
    )


def count_label_usage(layer: Layer, label_column: str) -> DataFrame:
    """Count product versions per distinct value of a raw category label column."""
    version_counts = layer.products.groupBy(
        category_id(col("prd_key")).alias("id")
    ).count()
    joined = checks.get_distinct_values(layer.categories, ["id", label_column]).join(
        version_counts, "id", "left"
    )
    return joined.groupBy(label_column).agg(total("count").alias("product_versions"))


def describe_extract_files(lines: DataFrame) -> DataFrame:
    """Profile each extract file and check its header against the schema's column names and order.

    Fields are mapped by position, so loads cannot detect swapped columns of the same type or a missing header.
    Files outside the table directories are never loaded and have a null ``header_matches``.
    """
    line_text = col("line_text")
    file_stats = lines.groupBy("file_name").agg(
        min_by(line_text, "line_no").alias("header"),
        (count("*") - 1).alias("data_lines"),
        count_if(line_text.endswith("\r")).alias("crlf_lines"),
        F.max(length(line_text)).alias("longest_line"),
    )
    table = table_name_from_path(col("file_name"))
    expected = coalesce(
        *(
            when(table == name, ",".join(schema.names))
            for name, schema in schemas.BRONZE.items()
        )
    )
    actual = lower(translate("header", " \r\N{BYTE ORDER MARK}", ""))
    return file_stats.withColumn("header_matches", actual == expected).drop("header")


def preview_sales_repairs(raw_sales: DataFrame) -> DataFrame:
    """Return each distinct invalid combination of amount, quantity and price with its repaired values."""
    measures = schemas.SALES_MEASURES
    invalid_rows = checks.find_inconsistent_measures(raw_sales, *measures)
    return checks.preview_repairs(
        invalid_rows, measures, sales_repair_expressions()
    ).orderBy(*measures)


def compare_gender_sources(silver: Layer) -> DataFrame:
    """Return each distinct pair of CRM and ERP gender values with the resolved value."""
    crm = checks.get_distinct_values(silver.customers, ["cst_key", "cst_gndr"])
    erp = checks.get_distinct_values(silver.customer_details, ["cid", "gen"])
    pairs = checks.get_distinct_values(
        crm.join(erp, crm.cst_key == erp.cid, "left"), ["cst_gndr", "gen"]
    )
    return pairs.withColumn("new_gen", prefer_source(col("cst_gndr"), col("gen")))


def compute_column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mode of string, integer and date columns.

    All statistics are derived from value counts computed in one scan per table. Integers and dates are encoded
    as ``bigint`` to preserve their sort order, and are cast to strings only in the final projection.
    """
    columns = [(table, column) for table, df in tables.items() for column in df.schema]
    unpivoted = union_all(
        df.selectExpr(
            "stack({}, {}) AS (column_no, number, text)".format(
                len(df.columns),
                ", ".join(
                    _encode_cell_sql(i, column)
                    for i, (source, column) in enumerate(columns)
                    if source == table
                ),
            )
        )
        for table, df in tables.items()
    )
    value_counts = unpivoted.groupBy("column_no", "number", "text").agg(
        count("*").alias("rows")
    )
    is_not_null = col("number").isNotNull() | col("text").isNotNull()
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(~is_not_null, col("rows"))).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.min(when(is_not_null, struct("number", "text"))).alias("least"),
        F.max(when(is_not_null, struct("number", "text"))).alias("greatest"),
        F.min(
            when(is_not_null, struct((-col("rows")).alias("rarity"), "number", "text"))
        ).alias("top"),
    )
    column_metadata = create_local_dataframe(
        unpivoted.sparkSession,
        [
            (i, table, column.name, column.dataType == DateType())
            for i, (table, column) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string, is_date boolean",
    )
    return column_metadata.join(column_stats, "column_no", "left").select(
        "table_name",
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        _cell_to_string("least").alias("min_value"),
        _cell_to_string("greatest").alias("max_value"),
        _cell_to_string("top").alias("top_value"),
        zeroifnull(-col("top.rarity")).alias("top_count"),
    )


def _encode_cell_sql(column_no: int, column: StructField) -> str:
    if isinstance(column.dataType, StringType):
        return f"{column_no}, bigint(NULL), `{column.name}`"
    numeric_sql = (
        f"unix_date(`{column.name}`)"
        if isinstance(column.dataType, DateType)
        else f"`{column.name}`"
    )
    return f"{column_no}, bigint({numeric_sql}), string(NULL)"


def _cell_to_string(struct_column: str) -> Column:
    number = col(f"{struct_column}.number")
    date_string = when(
        col("is_date"), date_from_unix_date(number.try_cast("int")).cast("string")
    )
    return coalesce(f"{struct_column}.text", date_string, number.cast("string"))


def measure_join_coverage(silver: Layer) -> DataFrame:
    """Count the rows that match on each string join key, and the additional matches after key normalization."""
    products = filter_current_versions(silver.products, "prd_end_dt")
    joins = {
        "customer_details": (
            silver.customers.select("cst_key"),
            silver.customer_details.select("cid"),
        ),
        "customer_location": (
            silver.customers.select("cst_key"),
            silver.locations.select("cid"),
        ),
        "product_category": (products.select("cat_id"), silver.categories.select("id")),
        "sales_product": (
            silver.sales.select("sls_prd_key"),
            products.select("prd_key"),
        ),
    }
    return union_all(
        measure_key_coverage(*keys).select(lit(name).alias("link"), "*")
        for name, keys in joins.items()
    )


def measure_key_coverage(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count child rows by how their key matches the parent keys. Both inputs must have a single column.

    Both sides are aggregated by exact key and then by normalized key, which avoids join skew from hot keys.
    """
    children = child_keys.toDF("key").selectExpr("key", "1 AS children", "0 AS parents")
    parents = (
        parent_keys.toDF("key")
        .dropna()
        .selectExpr("key", "0 AS children", "1 AS parents")
    )
    exact_key_counts = (
        children.union(parents)
        .groupBy("key")
        .agg(*(F.sum(n).alias(n) for n in ("children", "parents")))
    )

    def count_children_if(condition: str) -> Column:
        return total(expr(f"IF({condition}, children, 0)"))

    normalized_key_counts = exact_key_counts.groupBy(loose_key(col("key"))).agg(
        count_children_if("key IS NULL").alias("null_rows"),
        count_children_if("parents > 0").alias("exact_rows"),
        count_children_if("parents > 1").alias("ambiguous_rows"),
        count_children_if("key IS NOT NULL AND parents = 0").alias("children"),
        F.sum("parents").alias("loose_parents"),
    )
    return normalized_key_counts.agg(
        total("null_rows").alias("null_rows"),
        total("exact_rows").alias("exact_rows"),
        count_children_if("loose_parents > 0").alias("loose_rows"),
        count_children_if("loose_parents = 0").alias("orphan_rows"),
        total("ambiguous_rows").alias("ambiguous_rows"),
    )
