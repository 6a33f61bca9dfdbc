"""Reference SQL (DuckDB dialect) of the segments of customers by quarter."""

SEGMENT_HISTORY_SQL = """
WITH lines AS (
  SELECT f.*, d.customer_id FROM fact_sales f JOIN dim_customer d ON f.customer_key = d.customer_key
), span AS (SELECT date_trunc('quarter', MIN(invoice_ts)) AS lo, date_trunc('quarter', MAX(invoice_ts)) AS hi FROM lines
), q AS (SELECT UNNEST(generate_series(lo, hi, INTERVAL 3 MONTH)) AS start FROM span
), known AS (SELECT q.start, l.* FROM q JOIN lines l ON l.invoice_ts < q.start + INTERVAL 3 MONTH
), ends AS (SELECT start, MAX(invoice_ts) AS end_ts FROM known GROUP BY start
), b AS (
  SELECT k.start, customer_key, ANY_VALUE(customer_id) AS customer_id,
         date_diff('day', CAST(MAX(invoice_ts) AS DATE), CAST(ANY_VALUE(end_ts) AS DATE)) AS recency,
         COUNT(DISTINCT CASE WHEN is_return = 0 THEN invoice_no END) AS frequency,
         SUM(CASE WHEN is_return = 0 THEN gross_amount END) AS monetary
  FROM known k JOIN ends e ON k.start = e.start WHERE customer_key <> -1
  GROUP BY k.start, customer_key HAVING monetary > 0
), k AS (
  SELECT *, COUNT(*) OVER (PARTITION BY start) AS n,
         ROW_NUMBER() OVER (PARTITION BY start ORDER BY recency, customer_key) AS rr,
         ROW_NUMBER() OVER (PARTITION BY start ORDER BY frequency, customer_key) AS fr,
         ROW_NUMBER() OVER (PARTITION BY start ORDER BY monetary, customer_key) AS mr
  FROM b
), s AS (
  SELECT start, customer_key, customer_id,
         CAST(CASE WHEN n = 1 THEN 3 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS R,
         CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS F,
         CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS M
  FROM k
), named AS (
  SELECT *, CASE WHEN R >= 4 AND F >= 4 THEN 'Champions' WHEN F >= 4 THEN 'Loyal' WHEN R >= 4 AND F <= 2 THEN 'New'
                 WHEN R <= 2 AND F >= 3 THEN 'At risk' WHEN R <= 2 AND F <= 2 THEN 'Dormant'
                 ELSE 'Needs attention' END AS segment
  FROM s
)
SELECT year(n.start) || '-Q' || quarter(n.start) AS quarter, CAST(n.customer_key AS BIGINT) AS customer_key,
       CAST(n.customer_id AS BIGINT) AS customer_id, n.R, n.F, n.M, n.segment, p.segment AS previous_segment
FROM named n LEFT JOIN named p ON p.customer_key = n.customer_key AND p.start = n.start - INTERVAL 3 MONTH
"""
