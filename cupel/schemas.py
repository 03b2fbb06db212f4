"""Warehouse table names and explicit schemas. Schemas are never inferred and all columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
CUSTOMER_DETAILS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

LOAD_TIME_COLUMN = "dwh_create_date"

_TEXT, _CODE = VarcharType(50), VarcharType(10)
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()


def _struct(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns of the source system extracts, in file order. Tables are listed in load order.
_BRONZE_COLUMN_TYPES: dict[str, dict[str, DataType]] = {
    CUSTOMERS: {
        "cst_id": _LONG,
        "cst_key": _TEXT,
        "cst_firstname": _TEXT,
        "cst_lastname": _TEXT,
        "cst_marital_status": _CODE,
        "cst_gndr": _CODE,
        "cst_create_date": _DATE,
    },
    PRODUCTS: {
        "prd_id": _LONG,
        "prd_key": _TEXT,
        "prd_nm": _TEXT,
        "prd_cost": _INT,
        "prd_line": _CODE,
        "prd_start_dt": _DATE,
        "prd_end_dt": _DATE,
    },
    SALES: {
        "sls_ord_num": _TEXT,
        "sls_prd_key": _TEXT,
        "sls_cust_id": _LONG,
        "sls_order_dt": _INT,
        "sls_ship_dt": _INT,
        "sls_due_dt": _INT,
        "sls_sales": _INT,
        "sls_quantity": _INT,
        "sls_price": _INT,
    },
    CUSTOMER_DETAILS: {"cid": _TEXT, "bdate": _DATE, "gen": _CODE},
    LOCATIONS: {"cid": _TEXT, "cntry": _TEXT},
    CATEGORIES: {"id": _TEXT, "cat": _TEXT, "subcat": _TEXT, "maintenance": _TEXT},
}

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")
SALES_LINE_KEY = ("sls_ord_num", "sls_prd_key")
# The string join key of each table.
TEXT_KEYS = {
    CUSTOMERS: "cst_key",
    PRODUCTS: "prd_key",
    SALES: "sls_prd_key",
    CUSTOMER_DETAILS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}

_SILVER_COLUMN_TYPES = _BRONZE_COLUMN_TYPES | {
    PRODUCTS: {"prd_id": _LONG, "cat_id": _TEXT} | _BRONZE_COLUMN_TYPES[PRODUCTS],
    SALES: _BRONZE_COLUMN_TYPES[SALES]
    | dict.fromkeys(SALES_DATES, _DATE)
    | {"sls_sales": _LONG, "sls_price": _LONG},
}

BRONZE = {table: _struct(columns) for table, columns in _BRONZE_COLUMN_TYPES.items()}
SILVER = {
    table: _struct(columns | {LOAD_TIME_COLUMN: TimestampNTZType()})
    for table, columns in _SILVER_COLUMN_TYPES.items()
}
TABLES = tuple(BRONZE)
STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")
# Gold tables that share surrogate keys and must therefore be updated together.
KEYED_TABLES = (*STAR_TABLES, "fact_orders")

SALES_FEED = _struct(
    {"change_id": _LONG, "changed_at": TimestampNTZType(), "change_type": StringType()}
    | _BRONZE_COLUMN_TYPES[SALES]
)
EXTRACT_LINES = _struct(
    {"file_name": StringType(), "line_no": _LONG, "line_text": StringType()}
)


def source_system(table: str) -> str:
    """Return the source system of ``table``: ``crm`` or ``erp``."""
    return table.partition("_")[0]


def get_varchar_lengths(schema: StructType) -> dict[str, int]:
    """Return the declared length of each ``VARCHAR(n)`` column, in schema order."""
    return {
        field.name: field.dataType.length
        for field in schema
        if isinstance(field.dataType, VarcharType)
    }


def varchar_to_string(schema: StructType) -> StructType:
    """Convert ``VARCHAR(n)`` columns to ``STRING``, the only text type that Spark's file readers accept."""
    return _struct(
        {
            field.name: (
                StringType()
                if isinstance(field.dataType, VarcharType)
                else field.dataType
            )
            for field in schema
        }
    )
