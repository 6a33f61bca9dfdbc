"""Reference SQL (DuckDB dialect) of the row-count and view-count reports."""

from .clean_sql import (
    BUILD_DIM_COUNTRY_SQL, BUILD_DIM_CUSTOMER_SQL, BUILD_DIM_DATE_SQL, BUILD_DIM_PRODUCT_SQL, CLEAN_SALES_SQL,
)
from .customers_sql import RFM_SEGMENT_PROFILE_SQL, RFM_SEGMENTS_SQL
from .geography_sql import REVENUE_BY_REGION_SQL, TOP_COUNTRIES_SQL
from .kpi_sql import REVENUE_TREND_SQL, SEASONALITY_BY_DOW_SQL, SEASONALITY_BY_MONTH_SQL
from .marts_sql import (
    COHORT_RETENTION_SQL, COUNTRY_SALES_SQL, CUSTOMER_RFM_SQL, PRODUCT_SALES_SQL, RETURNS_MONTHLY_SQL,
    REVENUE_MONTHLY_SQL,
)
from .products_sql import (
    ABC_PRODUCTS_SQL, ABC_SUMMARY_SQL, RETURNS_BY_CATEGORY_SQL, REVENUE_BY_CATEGORY_SQL, TOP_PRODUCTS_SQL,
)

RECONCILE_COUNTS_SQL = """
SELECT 'stg_invoice_lines' AS table_name, COUNT(*) AS rows FROM stg_invoice_lines
UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date
UNION ALL SELECT 'dim_country', COUNT(*) FROM dim_country
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_customer', COUNT(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', COUNT(*) FROM fact_sales
"""

PUBLISH_MARTS_SQL = f"""
SELECT 'fact_sales' AS view_name, COUNT(*) AS rows FROM fact_sales
UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date
UNION ALL SELECT 'dim_country', COUNT(*) FROM dim_country
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_customer', COUNT(*) FROM dim_customer
UNION ALL SELECT 'v_revenue_monthly', COUNT(*) FROM ({REVENUE_MONTHLY_SQL}) a
UNION ALL SELECT 'v_top_products', COUNT(*) FROM ({PRODUCT_SALES_SQL}) b
UNION ALL SELECT 'v_sales_by_country', COUNT(*) FROM ({COUNTRY_SALES_SQL}) c
UNION ALL SELECT 'v_customer_rfm', COUNT(*) FROM ({CUSTOMER_RFM_SQL}) d
UNION ALL SELECT 'v_returns_monthly', COUNT(*) FROM ({RETURNS_MONTHLY_SQL}) e
UNION ALL SELECT 'v_cohort_retention', COUNT(*) FROM ({COHORT_RETENTION_SQL}) f
"""

JDBC_ROUND_TRIP_SQL = "SELECT * FROM fact_sales"


def _check_constraints_sql() -> str:
    from ..rules import MAX_LENGTHS
    from ..schemas import DIM_COUNTRY, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES
    from .quality import FOREIGN_KEYS, NULLABLE, PRIMARY_KEYS, UNIQUE_KEYS

    columns = {"dim_date": DIM_DATE, "dim_country": DIM_COUNTRY, "dim_product": DIM_PRODUCT,
               "dim_customer": DIM_CUSTOMER, "fact_sales": FACT_SALES}
    parts = []
    for rule, keys in (("primary_key", PRIMARY_KEYS), ("unique", UNIQUE_KEYS)):
        for table, col in keys:
            parts.append(
                f"SELECT '{rule}' AS rule, '{table}' AS table_name, '{col}' AS column_name, "
                f"CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations "
                f"FROM (SELECT COUNT(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}) g")
    for table, schema in columns.items():
        for col in schema.fieldNames():
            if (table, col) not in NULLABLE:
                parts.append(f"SELECT 'not_null', '{table}', '{col}', COUNT(*) FILTER (WHERE {col} IS NULL) FROM {table}")
    for table, col, limit in MAX_LENGTHS:
        parts.append(f"SELECT 'max_length', '{table}', '{col}', COUNT(*) FILTER (WHERE length({col}) > {limit}) "
                     f"FROM {table}")
    for col, dim in FOREIGN_KEYS:
        parts.append(f"SELECT 'foreign_key', 'fact_sales', '{col}', COUNT(*) FROM fact_sales f "
                     f"WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()

RAW_SNAPSHOT_SQL = "SELECT * FROM invoice_lines"

REFRESH_WAREHOUSE_SQL = f"""
SELECT 'stg_invoice_lines' AS table_name, COUNT(*) AS rows FROM invoice_lines
UNION ALL SELECT 'dim_date', COUNT(*) FROM ({BUILD_DIM_DATE_SQL}) a
UNION ALL SELECT 'dim_country', COUNT(*) FROM ({BUILD_DIM_COUNTRY_SQL}) b
UNION ALL SELECT 'dim_product', COUNT(*) FROM ({BUILD_DIM_PRODUCT_SQL}) c
UNION ALL SELECT 'dim_customer', COUNT(*) FROM ({BUILD_DIM_CUSTOMER_SQL}) d
UNION ALL SELECT 'fact_sales', COUNT(*) FROM ({CLEAN_SALES_SQL}) e
"""

# Row counts of the fifteen report tables: the KPI table always has fifteen
# rows and k-means always yields four clusters.
ANALYTICS_REPORTS_SQL = f"""
SELECT 'kpi_summary' AS table_name, CAST(15 AS BIGINT) AS rows
UNION ALL SELECT 'revenue_monthly', COUNT(*) FROM ({REVENUE_TREND_SQL}) a
UNION ALL SELECT 'seasonality_by_month', COUNT(*) FROM ({SEASONALITY_BY_MONTH_SQL}) b
UNION ALL SELECT 'seasonality_by_dow', COUNT(*) FROM ({SEASONALITY_BY_DOW_SQL}) c
UNION ALL SELECT 'abc_summary', COUNT(*) FROM ({ABC_SUMMARY_SQL}) d
UNION ALL SELECT 'abc_products', COUNT(*) FROM ({ABC_PRODUCTS_SQL}) e
UNION ALL SELECT 'top20_products', COUNT(*) FROM ({TOP_PRODUCTS_SQL}) f
UNION ALL SELECT 'revenue_by_category', COUNT(*) FROM ({REVENUE_BY_CATEGORY_SQL}) g
UNION ALL SELECT 'top15_countries', COUNT(*) FROM ({TOP_COUNTRIES_SQL}) h
UNION ALL SELECT 'revenue_by_region', COUNT(*) FROM ({REVENUE_BY_REGION_SQL}) i
UNION ALL SELECT 'customer_rfm', COUNT(*) FROM ({RFM_SEGMENTS_SQL}) j
UNION ALL SELECT 'rfm_segment_profile', COUNT(*) FROM ({RFM_SEGMENT_PROFILE_SQL}) k
UNION ALL SELECT 'rfm_cluster_profile', CAST(4 AS BIGINT)
UNION ALL SELECT 'returns_monthly', COUNT(*) FROM ({RETURNS_MONTHLY_SQL}) l
UNION ALL SELECT 'returns_by_category', COUNT(*) FROM ({RETURNS_BY_CATEGORY_SQL}) m
"""
