"""Reference SQL (DuckDB dialect) of the customer dimension with history; ``version_key`` is free and left out."""

from .clean_sql import CLEAN_SALES_SQL

CUSTOMER_HISTORY_SQL = f"""
WITH days AS (
  SELECT customer_id, CAST(invoice_date AS DATE) AS d, country_name AS country
  FROM ({CLEAN_SALES_SQL}) c WHERE customer_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, CAST(invoice_date AS DATE)
                             ORDER BY invoice_date DESC, country_name DESC) = 1
), s AS (
  SELECT *, LAG(country) OVER (PARTITION BY customer_id ORDER BY d) AS before FROM days
), starts AS (SELECT customer_id, d, country FROM s WHERE country IS DISTINCT FROM before)
SELECT customer_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, country, d AS valid_from,
       CAST(LEAD(d) OVER w - 1 AS DATE) AS valid_to, CAST(LEAD(d) OVER w IS NULL AS INTEGER) AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY d)
UNION ALL SELECT NULL, 1, 'Unknown', NULL, NULL, 1
"""
