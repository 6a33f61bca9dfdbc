"""Explicit schemas of every layer: raw lines, staging text, star tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = (
    "invoice", "stock_code", "description", "quantity", "invoice_date",
    "price", "customer_id", "country",
)
SOURCE_SHEET = "_source_sheet"

RAW_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("_source_sheet", T.StringType()),
])

STAGING_LINES = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [
        T.StructField("_source_sheet", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("_row_hash", T.StringType()),
    ]
)

CLEAN_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("_source_sheet", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("is_return", T.BooleanType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("ym", T.StringType()),
    T.StructField("week_iso", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.IntegerType()),
])

DIM_COUNTRY = T.StructType([
    T.StructField("country_key", T.IntegerType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_key", T.IntegerType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_service", T.IntegerType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_key", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("is_guest", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("first_order_date", T.DateType()),
    T.StructField("last_order_date", T.DateType()),
    T.StructField("orders_count", T.IntegerType()),
])

FACT_SALES = T.StructType([
    T.StructField("sales_key", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("customer_key", T.IntegerType()),
    T.StructField("product_key", T.IntegerType()),
    T.StructField("country_key", T.IntegerType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("gross_amount", T.DecimalType(12, 2)),
    T.StructField("is_return", T.IntegerType()),
])

STAR_TABLES = ("dim_date", "dim_country", "dim_product", "dim_customer", "fact_sales")
DIMENSION_TABLES = STAR_TABLES[:4]

MONEY = T.DecimalType(22, 2)
RATE = T.DecimalType(12, 4)


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to exactly the columns and types of ``schema``."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
