"""Reference SQL (DuckDB dialect) of the country and region analyses."""

from ..functions.numeric import half_up_sql
from .marts_sql import COUNTRY_SALES_SQL

TOP_COUNTRIES_SQL = f"""
SELECT * FROM ({COUNTRY_SALES_SQL}) c ORDER BY revenue DESC, country_name LIMIT 15
"""

TOP_EXPORT_COUNTRIES_SQL = f"""
SELECT country_name, region, revenue, orders, customers
FROM ({COUNTRY_SALES_SQL}) c WHERE country_name <> 'United Kingdom'
ORDER BY revenue DESC, country_name LIMIT 10
"""

REVENUE_BY_REGION_SQL = f"""
SELECT region, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(customers) AS BIGINT) AS customers,
       COUNT(*) AS countries
FROM ({COUNTRY_SALES_SQL}) c GROUP BY region
"""

HOME_MARKET_SHARE_SQL = f"""
WITH c AS ({COUNTRY_SALES_SQL}),
t AS (SELECT * FROM c ORDER BY revenue DESC, country_name LIMIT 15),
s AS (
  SELECT CAST(COALESCE(SUM(revenue) FILTER (WHERE country_name = 'United Kingdom'), 0) AS DECIMAL(22,2)) AS home_revenue,
         SUM(revenue) AS all_rev,
         (SELECT SUM(revenue) FROM t) AS top_rev
  FROM c
)
SELECT home_revenue,
       {half_up_sql("home_revenue", "all_rev", 4, "DECIMAL(12,4)")} AS share_all,
       {half_up_sql("home_revenue", "top_rev", 4, "DECIMAL(12,4)")} AS share_top
FROM s
"""
