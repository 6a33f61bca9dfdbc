"""Reference SQL (DuckDB dialect) of the canonical cleaning and the four
dimensions built from the clean lines."""

from ..functions.text import WHITESPACE

_WS = "'" + WHITESPACE + "'"

NORMALISED_LINES_CTE = f"""
n AS (
  SELECT trim(invoice, {_WS}) AS invoice, upper(trim(stock_code, {_WS})) AS stock_code,
         trim(description, {_WS}) AS description, quantity, invoice_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         TRY_CAST(customer_id AS BIGINT) AS customer_id,
         COALESCE(trim(country, {_WS}), '') AS country, _source_sheet
  FROM invoice_lines
), c AS (
  SELECT *, CASE country WHEN 'EIRE' THEN 'Ireland' WHEN 'USA' THEN 'United States'
                         WHEN 'RSA' THEN 'South Africa' WHEN 'Unspecified' THEN 'Unknown'
                         WHEN '' THEN 'Unknown' ELSE country END AS country_name,
         COALESCE(upper(invoice) LIKE 'C%', false) AS is_return
  FROM n
), d AS (SELECT DISTINCT * FROM c)"""

CLEAN_SALES_SQL = f"""
WITH {NORMALISED_LINES_CTE}
SELECT invoice, stock_code, description, quantity, invoice_date,
       CAST(CAST(TRY_CAST(round_even(price * 100, 0) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS price,
       customer_id, country, _source_sheet, country_name, is_return
FROM d
WHERE quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND invoice_date IS NOT NULL
  AND stock_code IS NOT NULL AND price > 0 AND ((NOT is_return AND quantity > 0) OR (is_return AND quantity < 0))
"""


def calendar_sql(bounds: str) -> str:
    """Calendar rows for a query ``bounds`` returning one row (lo, hi) of dates."""
    return f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, strftime(d, '%Y-%m') AS ym, CAST(weekofyear(d) AS INTEGER) AS week_iso,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week,
       strftime(d, '%A') AS day_name, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
      FROM ({bounds}) b WHERE lo IS NOT NULL) days
"""


CLEAN_REPORT_SQL = f"""
WITH {NORMALISED_LINES_CTE},
k AS (SELECT COUNT(*) AS rows_kept FROM ({CLEAN_SALES_SQL}) x),
t AS (SELECT COUNT(*) AS rows_in FROM invoice_lines),
u AS (SELECT COUNT(*) AS after_dedup FROM d)
SELECT rows_in, rows_in - after_dedup AS duplicates_removed, rows_kept, rows_in - rows_kept AS rows_dropped,
       CASE WHEN rows_in = 0 THEN 0.0 ELSE CAST(rows_in - rows_kept AS DOUBLE) / rows_in END AS dropped_share
FROM t CROSS JOIN k CROSS JOIN u
"""

BUILD_DIM_DATE_SQL = calendar_sql(
    f"SELECT CAST(MIN(invoice_date) AS DATE) AS lo, CAST(MAX(invoice_date) AS DATE) AS hi FROM ({CLEAN_SALES_SQL}) c"
)

REGION_SQL = """CASE WHEN country_name = 'United Kingdom' THEN 'UK'
     WHEN country_name IN ('Austria', 'Belgium', 'Channel Islands', 'Cyprus', 'Czech Republic', 'Denmark',
                           'European Community', 'Finland', 'France', 'Germany', 'Greece', 'Iceland', 'Ireland',
                           'Italy', 'Lebanon', 'Lithuania', 'Malta', 'Netherlands', 'Norway', 'Poland',
                           'Portugal', 'Spain', 'Sweden', 'Switzerland') THEN 'Europe'
     WHEN country_name = 'Unknown' THEN 'Other' ELSE 'World' END"""

BUILD_DIM_COUNTRY_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country_name) AS INTEGER) AS country_key, country_name, {REGION_SQL} AS region
FROM (SELECT DISTINCT country_name FROM ({CLEAN_SALES_SQL}) c) n
"""

CATEGORY_SQL = r"""CASE WHEN is_service = 1 THEN 'SERVICE'
     WHEN regexp_matches(upper(description), 'BAG|BASKET|BOX') THEN 'STORAGE'
     WHEN regexp_matches(upper(description), 'LIGHT|LAMP|CANDLE|LANTERN') THEN 'LIGHTING'
     WHEN regexp_matches(upper(description), 'MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE|CUTLERY') THEN 'KITCHEN'
     WHEN regexp_matches(upper(description), 'CARD|WRAP|GIFT|RIBBON|\bTAG\b|NOTEBOOK|PEN\b') THEN 'GIFT & STATIONERY'
     WHEN regexp_matches(upper(description), 'CHRISTMAS|EASTER|VALENTINE|HALLOWEEN|ADVENT') THEN 'SEASONAL'
     WHEN regexp_matches(upper(description), 'HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION|CUSHION|CANDLEHOLDER')
          THEN 'HOME DECOR'
     WHEN regexp_matches(upper(description), 'BABY|CHILD|KIDS|\bTOY\b|GAME|DOLL|PLAYHOUSE') THEN 'KIDS & TOYS'
     WHEN regexp_matches(upper(description), 'GARDEN|PLANT|FLOWER|GREENHOUSE') THEN 'GARDEN'
     ELSE 'OTHER' END"""

SERVICE_SQL = """CASE WHEN stock_code IN ('ADJUST', 'ADJUST2', 'AMAZONFEE', 'B', 'BANK CHARGES', 'C2', 'CRUK', 'D',
                                 'DOT', 'GIFT', 'M', 'MANUAL', 'PADS', 'POST', 'S', 'TEST001', 'TEST002')
          OR (length(stock_code) <= 3 AND NOT regexp_matches(stock_code, '[0-9]')) THEN 1 ELSE 0 END"""

BUILD_DIM_PRODUCT_SQL = f"""
WITH pairs AS (
  SELECT stock_code, description, COUNT(*) AS n FROM ({CLEAN_SALES_SQL}) c GROUP BY stock_code, description
), best AS (
  SELECT stock_code, COALESCE(description, '') AS description FROM pairs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY description IS NULL, n DESC, description) = 1
), flagged AS (SELECT stock_code, description, {SERVICE_SQL} AS is_service FROM best)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY stock_code) AS INTEGER) AS product_key, stock_code, description,
       {CATEGORY_SQL} AS category, CAST(is_service AS INTEGER) AS is_service
FROM flagged
"""


def customer_dimension_sql(lines: str, id_col: str, ts_col: str, invoice_col: str) -> str:
    return f"""
WITH l AS (SELECT * FROM ({lines}) x WHERE {id_col} IS NOT NULL),
latest AS (
  SELECT {id_col} AS customer_id, country_name AS country FROM l
  QUALIFY ROW_NUMBER() OVER (PARTITION BY {id_col} ORDER BY {ts_col} DESC, country_name DESC) = 1
),
agg AS (
  SELECT {id_col} AS customer_id, CAST(MIN({ts_col}) AS DATE) AS first_order_date,
         CAST(MAX({ts_col}) AS DATE) AS last_order_date, CAST(COUNT(DISTINCT {invoice_col}) AS INTEGER) AS orders_count
  FROM l GROUP BY {id_col}
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY a.customer_id) AS INTEGER) AS customer_key, CAST(a.customer_id AS BIGINT) AS customer_id,
       0 AS is_guest, t.country, a.first_order_date, a.last_order_date, a.orders_count
FROM agg a JOIN latest t ON a.customer_id = t.customer_id
UNION ALL
SELECT -1, NULL, 1, 'Unknown', NULL, NULL, 0
"""


BUILD_DIM_CUSTOMER_SQL = customer_dimension_sql(CLEAN_SALES_SQL, "customer_id", "invoice_date", "invoice")

# The fact of the canonical star; sales_key values are open, so the
# reference leaves them NULL and comparisons skip that column.
CANONICAL_FACT_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}),
p AS ({BUILD_DIM_PRODUCT_SQL}),
k AS ({BUILD_DIM_COUNTRY_SQL}),
u AS ({BUILD_DIM_CUSTOMER_SQL})
SELECT CAST(NULL AS BIGINT) AS sales_key, CAST(strftime(c.invoice_date, '%Y%m%d') AS INTEGER) AS date_key,
       COALESCE(u.customer_key, -1) AS customer_key, p.product_key, k.country_key,
       COALESCE(c.invoice, '<NA>') AS invoice_no, c.invoice_date AS invoice_ts, c.quantity,
       c.price AS unit_price, CAST(c.quantity * c.price AS DECIMAL(12,2)) AS gross_amount,
       CASE WHEN c.is_return THEN 1 ELSE 0 END AS is_return
FROM c JOIN p ON c.stock_code = p.stock_code JOIN k ON c.country_name = k.country_name
LEFT JOIN u ON c.customer_id = u.customer_id
"""

REJECTED_LINES_SQL = f"""
WITH {NORMALISED_LINES_CTE},
g AS (SELECT *, COUNT(*) AS copies FROM c GROUP BY ALL),
r AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, _source_sheet,
         country_name, is_return,
         list_filter([
           CASE WHEN quantity IS NULL THEN 'no_quantity' END, CASE WHEN price IS NULL OR isnan(price) THEN 'no_price' END,
           CASE WHEN invoice_date IS NULL THEN 'no_date' END, CASE WHEN stock_code IS NULL THEN 'no_code' END,
           CASE WHEN price <= 0 THEN 'price_not_positive' END,
           CASE WHEN (is_return AND quantity >= 0) OR (NOT is_return AND quantity <= 0) THEN 'wrong_sign' END
         ], lambda x: x IS NOT NULL) AS reasons, copies
  FROM g
)
SELECT * FROM r WHERE len(reasons) > 0
"""
