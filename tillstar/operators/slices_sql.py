"""Reference SQL (DuckDB dialect) of the dashboard tables, with the default
(whole-domain) slice."""

from .marts_sql import PRODUCT_SALES_SQL, RETURNS, SALE_GROSS, SALE_ORDERS, SALE_UNITS

DAILY_SALES_SQL = f"""
SELECT d.full_date, d.ym, k.country_name, k.region, p.category,
       {SALE_GROSS} AS revenue, {RETURNS} AS returns_amount, {SALE_UNITS} AS units
FROM fact_sales f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_country k ON f.country_key = k.country_key
JOIN dim_product p ON f.product_key = p.product_key
GROUP BY d.full_date, d.ym, k.country_name, k.region, p.category
"""

DAILY_ORDERS_SQL = f"""
SELECT d.full_date, k.country_name, {SALE_ORDERS} AS orders
FROM fact_sales f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_country k ON f.country_key = k.country_key
GROUP BY d.full_date, k.country_name
"""

SLICE_DOMAINS_SQL = f"""
SELECT MIN(full_date) AS date_min, MAX(full_date) AS date_max,
       list_sort(list(DISTINCT region)) AS regions, list_sort(list(DISTINCT category)) AS categories
FROM ({DAILY_SALES_SQL}) s
"""

SLICE_SALES_SQL = DAILY_SALES_SQL

SLICE_ORDERS_SQL = f"""
SELECT o.full_date, o.country_name, o.orders FROM ({DAILY_ORDERS_SQL}) o
WHERE o.country_name IN (SELECT country_name FROM ({DAILY_SALES_SQL}) s)
"""

SLICE_KPIS_SQL = f"""
WITH s AS (
  SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(22,2)) AS revenue,
         CAST(COALESCE(SUM(returns_amount), 0) AS DECIMAL(22,2)) AS returns,
         CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units
  FROM ({DAILY_SALES_SQL}) d
), o AS (SELECT CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders FROM ({SLICE_ORDERS_SQL}) x)
SELECT revenue, returns,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(returns AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0.0 END AS return_pct,
       orders,
       CASE WHEN orders <> 0 THEN CAST(revenue AS DOUBLE) / CAST(orders AS DOUBLE) ELSE 0.0 END AS avg_order_value,
       units
FROM s CROSS JOIN o
"""

SLICE_BY_MONTH_SQL = f"""
SELECT ym, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue FROM ({DAILY_SALES_SQL}) s GROUP BY ym
"""

SLICE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue FROM ({DAILY_SALES_SQL}) s
GROUP BY category ORDER BY revenue, category
"""

SLICE_TOP_COUNTRIES_SQL = f"""
SELECT country_name, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue FROM ({DAILY_SALES_SQL}) s
GROUP BY country_name ORDER BY revenue DESC, country_name LIMIT 10
"""

SLICE_TOP_PRODUCTS_SQL = f"""
WITH pool AS (SELECT * FROM ({PRODUCT_SALES_SQL}) ps ORDER BY revenue DESC, stock_code LIMIT 200)
SELECT stock_code, description, category, revenue, units FROM pool
ORDER BY revenue DESC, stock_code LIMIT 15
"""
