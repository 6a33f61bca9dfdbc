"""Reference SQL (DuckDB dialect) of the customer analyses."""

from ..functions.numeric import half_up_sql
from .marts_sql import COHORT_RETENTION_SQL, CUSTOMER_RFM_SQL

RFM_SCORES_SQL = f"""
WITH b AS (SELECT * FROM ({CUSTOMER_RFM_SQL}) r WHERE monetary > 0),
n AS (SELECT COUNT(*) AS n FROM b),
k AS (
  SELECT b.*, n.n,
         ROW_NUMBER() OVER (ORDER BY recency_days, customer_key) AS rr,
         ROW_NUMBER() OVER (ORDER BY frequency, customer_key) AS fr,
         ROW_NUMBER() OVER (ORDER BY monetary, customer_key) AS mr
  FROM b CROSS JOIN n
),
s AS (
  SELECT customer_key, customer_id, country, recency_days, frequency, monetary,
         CAST(CASE WHEN n = 1 THEN 3 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS R,
         CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS F,
         CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS M
  FROM k
)
SELECT *, CAST(100 * R + 10 * F + M AS INTEGER) AS rfm_score FROM s
"""

RFM_SEGMENTS_SQL = f"""
SELECT *, CASE WHEN R >= 4 AND F >= 4 THEN 'Champions'
               WHEN F >= 4 THEN 'Loyal'
               WHEN R >= 4 AND F <= 2 THEN 'New'
               WHEN R <= 2 AND F >= 3 THEN 'At risk'
               WHEN R <= 2 AND F <= 2 THEN 'Dormant'
               ELSE 'Needs attention' END AS segment
FROM ({RFM_SCORES_SQL}) s
"""

RFM_SEGMENT_PROFILE_SQL = f"""
WITH p AS (
  SELECT segment, COUNT(*) AS customers, SUM(recency_days) AS sr, SUM(frequency) AS sf,
         CAST(SUM(monetary) AS DECIMAL(22,2)) AS total_monetary
  FROM ({RFM_SEGMENTS_SQL}) s GROUP BY segment
), t AS (SELECT SUM(total_monetary) AS total FROM p)
SELECT segment, customers,
       {half_up_sql("sr", "customers", 2, "DECIMAL(16,2)", num_scale=0, den_scale=0)} AS avg_recency,
       {half_up_sql("sf", "customers", 2, "DECIMAL(16,2)", num_scale=0, den_scale=0)} AS avg_frequency,
       {half_up_sql("total_monetary", "customers", 2, "DECIMAL(22,2)", den_scale=0)} AS avg_monetary,
       total_monetary,
       {half_up_sql("total_monetary", "total", 4, "DECIMAL(12,4)")} AS revenue_share
FROM p CROSS JOIN t
"""

MONETARY_QUINTILES_SQL = f"""
WITH q AS (
  SELECT *, CAST(NTILE(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS monetary_quintile
  FROM ({CUSTOMER_RFM_SQL}) r
), g AS (
  SELECT monetary_quintile, COUNT(*) AS customers, SUM(recency_days) AS sr, SUM(frequency) AS sf,
         SUM(monetary) AS sm
  FROM q GROUP BY monetary_quintile
)
SELECT monetary_quintile, customers,
       {half_up_sql("sr", "customers", 1, "DECIMAL(16,1)", num_scale=0, den_scale=0)} AS avg_recency_days,
       {half_up_sql("sf", "customers", 2, "DECIMAL(16,2)", num_scale=0, den_scale=0)} AS avg_frequency,
       {half_up_sql("sm", "customers", 2, "DECIMAL(22,2)", den_scale=0)} AS avg_monetary
FROM g
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}),
c AS (SELECT DISTINCT cohort_month FROM r ORDER BY cohort_month LIMIT 13),
i AS (SELECT DISTINCT month_index FROM r ORDER BY month_index LIMIT 13),
z AS (SELECT cohort_month, active_customers AS size FROM r WHERE month_index = 0)
SELECT r.cohort_month, r.month_index,
       {half_up_sql("r.active_customers", "z.size", 3, "DECIMAL(8,3)", num_scale=0, den_scale=0)} AS retention
FROM r JOIN z ON r.cohort_month = z.cohort_month
WHERE r.cohort_month IN (SELECT cohort_month FROM c) AND r.month_index IN (SELECT month_index FROM i)
"""

RFM_POINTS_SQL = f"""
SELECT customer_key, frequency, monetary FROM ({CUSTOMER_RFM_SQL}) r WHERE frequency > 0 AND monetary > 0
"""
