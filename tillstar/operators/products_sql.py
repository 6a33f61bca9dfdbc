"""Reference SQL (DuckDB dialect) of the product analyses."""

from ..functions.numeric import half_up_sql
from .marts_sql import PRODUCT_SALES_SQL, RETURNS, SALE_GROSS

ABC_PRODUCTS_SQL = f"""
WITH s AS (SELECT * FROM ({PRODUCT_SALES_SQL}) ps WHERE revenue > 0),
r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, stock_code) AS rank,
         SUM(revenue) OVER (ORDER BY revenue DESC, stock_code
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(revenue) OVER () AS total
  FROM s
)
SELECT CAST(rank AS BIGINT) AS rank, product_key, stock_code, description, category, revenue, units, invoices,
       CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS revenue_share,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN cum <= total * 0.80 THEN 'A' WHEN cum <= total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

ABC_PRODUCTS_COMPAT_SQL = f"""
WITH s AS (SELECT * FROM ({PRODUCT_SALES_SQL}) ps WHERE revenue > 0),
u AS (
  SELECT *, CAST(round_even(CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) * 100000, 0)
                 AS BIGINT) AS units5
  FROM s
),
r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, stock_code) AS rank,
         SUM(units5) OVER (ORDER BY revenue DESC, stock_code
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum5
  FROM u
)
SELECT CAST(rank AS BIGINT) AS rank, product_key, stock_code, description, category, revenue, units, invoices,
       CAST(units5 AS DOUBLE) / 100000 AS revenue_share,
       CAST(cum5 AS DOUBLE) / 100000 AS cum_share,
       CASE WHEN CAST(cum5 AS DOUBLE) / 100000 <= 0.80 THEN 'A'
            WHEN CAST(cum5 AS DOUBLE) / 100000 <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

ABC_SUMMARY_SQL = f"""
WITH a AS ({ABC_PRODUCTS_SQL}),
c AS (SELECT abc_class, COUNT(*) AS products, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue FROM a GROUP BY abc_class),
t AS (SELECT SUM(products) AS np, SUM(revenue) AS rev FROM c)
SELECT abc_class, products, revenue,
       {half_up_sql("products", "np", 4, "DECIMAL(12,4)", num_scale=0, den_scale=0)} AS products_share,
       {half_up_sql("revenue", "rev", 4, "DECIMAL(12,4)")} AS revenue_share
FROM c CROSS JOIN t
"""

ABC_RANKED_SQL = f"""
WITH ps AS ({PRODUCT_SALES_SQL}),
r AS (
  SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(revenue) OVER () AS total
  FROM ps
)
SELECT stock_code, description, revenue,
       {half_up_sql("cum * 100", "total", 2, "DECIMAL(12,2)")} AS cum_revenue_pct,
       CASE WHEN cum <= total * 0.80 THEN 'A' WHEN cum <= total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r ORDER BY revenue DESC, stock_code LIMIT 30
"""

PARETO_CURVE_SQL = f"""
WITH a AS ({ABC_PRODUCTS_SQL})
SELECT rank, stock_code, cum_share * 100 AS cum_pct, abc_class,
       COUNT(*) OVER (PARTITION BY abc_class) AS class_products
FROM a
"""

TOP_PRODUCTS_SQL = f"""
SELECT stock_code, description, category, revenue, units, invoices
FROM ({PRODUCT_SALES_SQL}) ps WHERE revenue > 0
ORDER BY revenue DESC, stock_code LIMIT 20
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS products,
       CAST(SUM(units) AS BIGINT) AS units
FROM ({PRODUCT_SALES_SQL}) ps WHERE revenue > 0
GROUP BY category
"""

RETURNS_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT p.category, {RETURNS} AS returns_amount, {SALE_GROSS} AS gross_revenue
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.category
)
SELECT category, returns_amount, gross_revenue,
       {half_up_sql("returns_amount", "gross_revenue", 4, "DECIMAL(12,4)")} AS returns_rate
FROM c WHERE gross_revenue > 0
"""
