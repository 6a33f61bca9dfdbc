"""Reference SQL (DuckDB dialect) of the KPI and time analyses."""

from ..functions.numeric import half_up_sql
from .marts_sql import REVENUE_MONTHLY_SQL, SALE_GROSS

REVENUE_TREND_SQL = f"""
WITH m AS ({REVENUE_MONTHLY_SQL}),
w AS (
  SELECT *, LAG(gross_revenue) OVER (ORDER BY ym) AS prev,
         SUM(gross_revenue) OVER (ORDER BY ym ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         COUNT(*) OVER (ORDER BY ym ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
  FROM m
)
SELECT ym, gross_revenue, returns_amount, net_revenue, orders, customers, units, avg_order_value,
       {half_up_sql("gross_revenue - prev", "prev", 4, "DECIMAL(12,4)")} AS mom_growth,
       {half_up_sql("s3", "n3", 2, "DECIMAL(22,2)", den_scale=0)} AS revenue_ma3
FROM w
"""

KPI_SUMMARY_SQL = f"""
WITH l AS (SELECT f.* FROM fact_sales f WHERE f.date_key IN (SELECT date_key FROM dim_date)),
t AS (
  SELECT MIN(f.invoice_ts) AS first_ts, MAX(f.invoice_ts) AS last_ts,
         {SALE_GROSS} AS gross,
         CAST(COALESCE(SUM(-f.gross_amount) FILTER (WHERE f.is_return = 1), 0) AS DECIMAL(22,2)) AS ret,
         COUNT(DISTINCT f.invoice_no) FILTER (WHERE f.is_return = 0) AS orders,
         COUNT(DISTINCT f.customer_key) FILTER (WHERE f.is_return = 0 AND f.customer_key <> -1) AS customers,
         CAST(COALESCE(SUM(f.quantity) FILTER (WHERE f.is_return = 0), 0) AS BIGINT) AS units,
         CAST(COALESCE(SUM(f.gross_amount) FILTER (WHERE f.is_return = 0 AND f.customer_key = -1), 0)
              AS DECIMAL(22,2)) AS guest
  FROM l f
),
m AS ({REVENUE_MONTHLY_SQL}),
ranked AS (SELECT ym, gross_revenue, ROW_NUMBER() OVER (ORDER BY ym DESC) AS back FROM m),
s AS (
  SELECT (SELECT CAST(COUNT(*) AS INTEGER) FROM m) AS months,
         (SELECT gross_revenue FROM ranked WHERE back = 1) AS last_gross,
         (SELECT gross_revenue FROM ranked WHERE back = 2) AS prev_gross,
         (SELECT ym FROM m ORDER BY gross_revenue DESC, ym LIMIT 1) AS best_month,
         (SELECT gross_revenue FROM m ORDER BY gross_revenue DESC, ym LIMIT 1) AS best_month_revenue
)
SELECT CASE WHEN first_ts IS NULL THEN NULL
            ELSE strftime(first_ts, '%Y-%m-%d') || ' — ' || strftime(last_ts, '%Y-%m-%d') END AS period,
       months, gross AS gross_revenue, ret AS returns_amount,
       CAST(gross - ret AS DECIMAL(22,2)) AS net_revenue,
       {half_up_sql("ret", "gross", 4, "DECIMAL(12,4)")} AS returns_rate,
       orders, customers, units,
       {half_up_sql("gross", "orders", 2, "DECIMAL(22,2)", den_scale=0)} AS avg_order_value,
       {half_up_sql("units", "orders", 2, "DECIMAL(22,2)", num_scale=0, den_scale=0)} AS avg_items_per_order,
       {half_up_sql("gross", "customers", 2, "DECIMAL(22,2)", den_scale=0)} AS revenue_per_customer,
       {half_up_sql("guest", "gross", 4, "DECIMAL(12,4)")} AS guest_revenue_share,
       {half_up_sql("last_gross - prev_gross", "prev_gross", 4, "DECIMAL(12,4)")} AS mom_growth_last,
       best_month, best_month_revenue
FROM t CROSS JOIN s
"""

SEASONALITY_BY_MONTH_SQL = f"""
SELECT d.month, d.month_name, {SALE_GROSS} AS revenue, COUNT(DISTINCT f.invoice_no) AS orders
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.month, d.month_name
"""

SEASONALITY_BY_DOW_SQL = f"""
WITH s AS (
  SELECT d.day_of_week, d.day_name, {SALE_GROSS} AS revenue, COUNT(DISTINCT f.invoice_no) AS orders
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.day_of_week, d.day_name
)
SELECT day_of_week, day_name, revenue, orders,
       {half_up_sql("revenue", "orders", 2, "DECIMAL(22,2)", den_scale=0)} AS avg_order_value
FROM s
"""

AOV_BY_DOW_SQL = f"""
WITH s AS (
  SELECT d.day_of_week, d.day_name, COUNT(DISTINCT f.invoice_no) AS orders,
         CAST(SUM(f.gross_amount) AS DECIMAL(22,2)) AS gross
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.is_return = 0
  GROUP BY d.day_of_week, d.day_name
)
SELECT day_of_week, day_name, orders,
       {half_up_sql("gross", "orders", 2, "DECIMAL(22,2)", den_scale=0)} AS avg_order_value
FROM s
"""
