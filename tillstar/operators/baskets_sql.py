"""Reference SQL (DuckDB dialect) of the basket and return analyses."""

BASKET_RULES_SQL = """
WITH items AS (
  SELECT DISTINCT f.invoice_no, p.product_key, p.stock_code
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.is_return = 0 AND p.is_service = 0 AND f.invoice_no IS NOT NULL
), own AS (SELECT product_key, COUNT(*) AS c FROM items GROUP BY product_key
), t AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM items
), pairs AS (
  SELECT a.product_key, a.stock_code, b.product_key AS other_product_key, b.stock_code AS other_stock_code,
         COUNT(*) AS baskets
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.product_key <> b.product_key
  GROUP BY ALL
)
SELECT CAST(p.product_key AS BIGINT) AS product_key, p.stock_code,
       CAST(p.other_product_key AS BIGINT) AS other_product_key, p.other_stock_code, p.baskets,
       p.baskets / n AS support, p.baskets / a.c AS confidence, (p.baskets / a.c) / (b.c / n) AS lift
FROM pairs p CROSS JOIN t JOIN own a ON a.product_key = p.product_key JOIN own b ON b.product_key = p.other_product_key
WHERE p.baskets * 100 >= n
"""

MATCH_RETURNS_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER () AS rn FROM fact_sales WHERE is_return = 1
), m AS (
  SELECT r.rn, s.sales_key AS sale_key, s.invoice_ts AS sale_ts
  FROM r JOIN fact_sales s ON s.customer_key = r.customer_key AND s.product_key = r.product_key
       AND s.is_return = 0 AND s.invoice_ts <= r.invoice_ts
  WHERE r.customer_key <> -1
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.rn ORDER BY s.invoice_ts DESC, s.sales_key DESC) = 1
)
SELECT r.sales_key, CAST(r.customer_key AS BIGINT) AS customer_key, CAST(r.product_key AS BIGINT) AS product_key,
       r.invoice_ts, CAST(-r.gross_amount AS DECIMAL(12,2)) AS returned_amount, m.sale_key, m.sale_ts,
       CAST(date_diff('day', CAST(m.sale_ts AS DATE), CAST(r.invoice_ts AS DATE)) AS INTEGER) AS days_to_return
FROM r LEFT JOIN m ON r.rn = m.rn
"""
