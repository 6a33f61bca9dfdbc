"""Reference SQL (DuckDB dialect) of the marts, over views named after the
warehouse tables.  The test suite compares the DataFrame operators with it."""

from ..functions.numeric import half_up_sql

SALE_GROSS = "CAST(COALESCE(SUM(f.gross_amount) FILTER (WHERE f.is_return = 0), 0) AS DECIMAL(22,2))"
RETURNS = "CAST(COALESCE(SUM(-f.gross_amount) FILTER (WHERE f.is_return = 1), 0) AS DECIMAL(22,2))"
SALE_UNITS = "CAST(COALESCE(SUM(f.quantity) FILTER (WHERE f.is_return = 0), 0) AS BIGINT)"
SALE_ORDERS = "COUNT(DISTINCT f.invoice_no) FILTER (WHERE f.is_return = 0)"

REVENUE_MONTHLY_SQL = f"""
WITH m AS (
  SELECT d.ym,
         {SALE_GROSS} AS gross_revenue,
         {RETURNS} AS returns_amount,
         CAST(SUM(f.gross_amount) AS DECIMAL(22,2)) AS net_revenue,
         {SALE_ORDERS} AS orders,
         COUNT(DISTINCT f.customer_key) FILTER (WHERE f.is_return = 0) AS customers,
         {SALE_UNITS} AS units
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.ym
)
SELECT ym, gross_revenue, returns_amount, net_revenue, orders, customers, units,
       {half_up_sql("gross_revenue", "orders", 2, "DECIMAL(22,2)", den_scale=0)} AS avg_order_value
FROM m
"""

RETURNS_MONTHLY_SQL = f"""
WITH m AS (
  SELECT d.ym, {RETURNS} AS returns_amount, {SALE_GROSS} AS gross_revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.ym
)
SELECT ym, returns_amount, gross_revenue,
       {half_up_sql("returns_amount", "gross_revenue", 4, "DECIMAL(12,4)")} AS returns_rate
FROM m
"""

PRODUCT_SALES_SQL = f"""
SELECT CAST(p.product_key AS BIGINT) AS product_key, p.stock_code, p.description, p.category,
       {SALE_GROSS} AS revenue, {SALE_UNITS} AS units, COUNT(DISTINCT f.invoice_no) AS invoices
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
WHERE p.is_service <> 1
GROUP BY p.product_key, p.stock_code, p.description, p.category
"""

COUNTRY_SALES_SQL = f"""
SELECT CAST(c.country_key AS BIGINT) AS country_key, c.country_name, c.region,
       {SALE_GROSS} AS revenue, {SALE_ORDERS} AS orders, COUNT(DISTINCT f.customer_key) AS customers
FROM fact_sales f JOIN dim_country c ON f.country_key = c.country_key
GROUP BY c.country_key, c.country_name, c.region
"""

CUSTOMER_RFM_SQL = f"""
WITH pc AS (
  SELECT f.customer_key, MAX(f.invoice_ts) AS last_ts, {SALE_ORDERS} AS frequency,
         {SALE_GROSS} AS monetary, COUNT(*) FILTER (WHERE f.is_return = 0) AS sale_lines
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
  GROUP BY f.customer_key
), g AS (SELECT MAX(last_ts) AS fact_last FROM pc)
SELECT CAST(pc.customer_key AS BIGINT) AS customer_key, CAST(c.customer_id AS BIGINT) AS customer_id, c.country,
       CAST(date_diff('day', CAST(pc.last_ts AS DATE), CAST(g.fact_last AS DATE)) AS INTEGER) AS recency_days,
       pc.frequency, pc.monetary
FROM pc JOIN dim_customer c ON pc.customer_key = c.customer_key CROSS JOIN g
WHERE pc.customer_key <> -1 AND pc.sale_lines > 0
"""

COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
  FROM fact_sales WHERE is_return = 0 AND customer_key <> -1
), c AS (
  SELECT customer_key, month, MIN(month) OVER (PARTITION BY customer_key) AS cohort FROM m
)
SELECT strftime(cohort, '%Y-%m-01') AS cohort_month,
       CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS month_index,
       COUNT(*) AS active_customers
FROM c GROUP BY 1, 2
"""

COUNTRY_MONTH_SALES_SQL = f"""
SELECT CAST(c.country_key AS BIGINT) AS country_key, c.country_name, c.region, d.ym,
       {SALE_GROSS} AS revenue, {SALE_ORDERS} AS orders,
       COUNT(DISTINCT f.customer_key) FILTER (WHERE f.is_return = 0 AND f.customer_key <> -1) AS customers
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_country c ON f.country_key = c.country_key
GROUP BY c.country_key, c.country_name, c.region, d.ym
"""

PRODUCT_RETURNS_SQL = f"""
WITH g AS (
  SELECT CAST(p.product_key AS BIGINT) AS product_key, p.stock_code, p.description, p.category,
         {RETURNS} AS returns_amount,
         CAST(COALESCE(SUM(-f.quantity) FILTER (WHERE f.is_return = 1), 0) AS BIGINT) AS returned_units,
         {SALE_GROSS} AS gross_revenue
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.product_key, p.stock_code, p.description, p.category
)
SELECT *, {half_up_sql("returns_amount", "gross_revenue", 4, "DECIMAL(12,4)")} AS returns_rate FROM g
"""

CUSTOMER_LIFETIME_SQL = f"""
SELECT CAST(f.customer_key AS BIGINT) AS customer_key, CAST(c.customer_id AS BIGINT) AS customer_id,
       MIN(f.invoice_ts) AS first_sale, MAX(f.invoice_ts) AS last_sale,
       CAST(COUNT(DISTINCT date_trunc('month', f.invoice_ts)) AS INTEGER) AS active_months, {SALE_GROSS} AS gross_revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE f.is_return = 0 AND f.customer_key <> -1
GROUP BY f.customer_key, c.customer_id
"""
