"""Reference SQL (DuckDB dialect) of the staging rule profile."""

from .clean_sql import REGION_SQL, calendar_sql, customer_dimension_sql

TS_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

CLEAN_STAGING_SQL = rf"""
WITH d AS (
  SELECT * FROM stg_invoice_lines
  QUALIFY ROW_NUMBER() OVER (PARTITION BY _row_hash ORDER BY _loaded_at, _source_sheet) = 1
), v AS (
  SELECT *, trim(invoice) AS inv, TRY_CAST(quantity AS BIGINT) AS q, TRY_CAST(price AS DECIMAL(38,18)) AS p,
         TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') AS ts
  FROM d
)
SELECT inv AS invoice_no, upper(trim(stock_code)) AS stock_code, NULLIF(trim(description), '') AS description,
       q AS quantity, ts AS invoice_ts, CAST(round(p, 4) AS DECIMAL(12,4)) AS unit_price,
       CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN NULL
            ELSE CAST(round(TRY_CAST(trim(customer_id) AS DECIMAL(38,6)), 0) AS BIGINT) END AS customer_id,
       CASE WHEN country IS NULL THEN 'Unknown'
            WHEN trim(country) IN ('', 'Unspecified') THEN 'Unknown'
            WHEN trim(country) = 'EIRE' THEN 'Ireland'
            WHEN trim(country) = 'USA' THEN 'United States'
            WHEN trim(country) = 'RSA' THEN 'South Africa'
            ELSE trim(country) END AS country_name,
       CASE WHEN upper(inv) LIKE 'C%' THEN 1 ELSE 0 END AS is_return,
       CASE WHEN upper(trim(stock_code)) IN ('POST', 'DOT', 'M', 'MANUAL', 'BANK CHARGES', 'C2', 'CRUK', 'PADS',
                                           'AMAZONFEE', 'ADJUST', 'ADJUST2', 'D', 'S', 'B') THEN 1 ELSE 0 END
         AS is_service
FROM v
WHERE regexp_matches(quantity, '^-?[0-9]+$') AND regexp_matches(price, '^-?[0-9]+(\.[0-9]+)?$') AND p > 0
  AND regexp_matches(invoice_date, '{TS_RE}') AND ts IS NOT NULL AND invoice IS NOT NULL
  AND ((upper(inv) NOT LIKE 'C%' AND q > 0) OR (upper(inv) LIKE 'C%' AND q < 0))
"""

DIM_DATE_FROM_STAGING_SQL = calendar_sql(
    f"""SELECT CAST(MIN(ts) AS DATE) AS lo, CAST(MAX(ts) AS DATE) AS hi FROM (
          SELECT TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') AS ts FROM stg_invoice_lines
          WHERE regexp_matches(invoice_date, '{TS_RE}')) t"""
)

STAGING_CATEGORY_SQL = """CASE WHEN is_service = 1 THEN 'SERVICE'
     WHEN regexp_matches(description, 'BAG|BASKET|BOX', 'i') THEN 'STORAGE'
     WHEN regexp_matches(description, 'LIGHT|LAMP|CANDLE|LANTERN', 'i') THEN 'LIGHTING'
     WHEN regexp_matches(description, 'MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE', 'i') THEN 'KITCHEN'
     WHEN regexp_matches(description, 'CARD|WRAP|GIFT|RIBBON|TAG', 'i') THEN 'GIFT & STATIONERY'
     WHEN regexp_matches(description, 'CHRISTMAS|EASTER|VALENTINE|HALLOWEEN', 'i') THEN 'SEASONAL'
     WHEN regexp_matches(description, 'HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION', 'i') THEN 'HOME DECOR'
     WHEN regexp_matches(description, 'BABY|CHILD|KIDS|TOY|GAME', 'i') THEN 'KIDS & TOYS'
     WHEN regexp_matches(description, 'GARDEN|PLANT|FLOWER', 'i') THEN 'GARDEN'
     ELSE 'OTHER' END"""

DIM_PRODUCT_FROM_STAGING_SQL = f"""
WITH c AS (
  SELECT stock_code, MIN(description) AS description, MAX(is_service) AS is_service
  FROM ({CLEAN_STAGING_SQL}) s WHERE stock_code IS NOT NULL GROUP BY stock_code
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY description IS NULL, stock_code) AS INTEGER) AS product_key, stock_code,
       COALESCE(description, '') AS description,
       CASE WHEN description IS NULL THEN 'OTHER' ELSE {STAGING_CATEGORY_SQL} END AS category,
       CAST(is_service AS INTEGER) AS is_service
FROM c
"""

DIM_CUSTOMER_FROM_STAGING_SQL = customer_dimension_sql(CLEAN_STAGING_SQL, "customer_id", "invoice_ts", "invoice_no")

STAGING_DIM_COUNTRY_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country_name) AS INTEGER) AS country_key, country_name, {REGION_SQL} AS region
FROM (SELECT DISTINCT country_name FROM ({CLEAN_STAGING_SQL}) c) n
"""

# The fact of the staging-profile star; sales_key values are open.
STAGING_FACT_SQL = f"""
WITH c AS ({CLEAN_STAGING_SQL}),
p AS ({DIM_PRODUCT_FROM_STAGING_SQL}),
k AS ({STAGING_DIM_COUNTRY_SQL}),
u AS ({DIM_CUSTOMER_FROM_STAGING_SQL})
SELECT CAST(NULL AS BIGINT) AS sales_key, CAST(strftime(c.invoice_ts, '%Y%m%d') AS INTEGER) AS date_key,
       COALESCE(u.customer_key, -1) AS customer_key, p.product_key, k.country_key, c.invoice_no,
       c.invoice_ts, CAST(c.quantity AS INTEGER) AS quantity,
       CAST(round(c.unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
       CAST(round(c.quantity * c.unit_price, 2) AS DECIMAL(12,2)) AS gross_amount, c.is_return
FROM c JOIN p ON c.stock_code = p.stock_code JOIN k ON c.country_name = k.country_name
LEFT JOIN u ON c.customer_id = u.customer_id
"""

RESTATED_MONTHS_SQL = f"""
WITH loads AS (SELECT loaded_at, ROW_NUMBER() OVER (ORDER BY loaded_at) AS load_no
               FROM (SELECT DISTINCT _loaded_at AS loaded_at FROM stg_invoice_lines) d
), c AS (
  SELECT *, strftime(invoice_ts, '%Y-%m') AS ym, round(CAST(quantity AS DECIMAL(18,0)) * unit_price, 2) AS amount
  FROM ({CLEAN_STAGING_SQL.replace("SELECT inv AS", "SELECT _loaded_at, inv AS", 1)}) s WHERE stock_code IS NOT NULL
), m AS (
  SELECT _loaded_at AS loaded_at, ym, COUNT(*) AS new_lines,
         COALESCE(SUM(CASE WHEN is_return = 0 THEN amount END), 0) AS revenue,
         COALESCE(SUM(CASE WHEN is_return = 1 THEN -amount END), 0) AS returns
  FROM c GROUP BY ALL
)
SELECT l.load_no, m.loaded_at, m.ym, m.new_lines,
       CAST(SUM(revenue) OVER w - revenue AS DECIMAL(22,2)) AS revenue_before, CAST(SUM(revenue) OVER w AS DECIMAL(22,2)) AS revenue_after,
       CAST(SUM(returns) OVER w - returns AS DECIMAL(22,2)) AS returns_before, CAST(SUM(returns) OVER w AS DECIMAL(22,2)) AS returns_after
FROM m JOIN loads l ON l.loaded_at = m.loaded_at WINDOW w AS (PARTITION BY m.ym ORDER BY m.loaded_at)
"""
