"""DuckDB SQL stating what the jobs on changes between loads return."""

SALES_RESTATEMENT_HISTORY = """
WITH versions AS (
  SELECT DISTINCT SalesOrderNumber AS o, SalesOrderLineNumber AS l, LoadedAt,
         substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, coalesce(SalesAmount, 0) AS amount
  FROM fact_internet_sales),
stand AS (
  SELECT *, lead(LoadedAt) OVER (PARTITION BY o, l ORDER BY LoadedAt) AS until FROM versions),
touched AS (
  SELECT month_key, LoadedAt FROM stand
  UNION SELECT month_key, until FROM stand WHERE until IS NOT NULL),
totals AS (
  SELECT t.month_key, t.LoadedAt, count(o) AS lines, coalesce(sum(amount), 0) AS total_sales
  FROM touched t LEFT JOIN stand s
    ON s.month_key = t.month_key AND s.LoadedAt <= t.LoadedAt AND (s.until IS NULL OR s.until > t.LoadedAt)
  GROUP BY 1, 2)
SELECT month_key, LoadedAt, lines, total_sales,
       total_sales - coalesce(lag(total_sales) OVER (PARTITION BY month_key ORDER BY LoadedAt), 0) AS change
FROM totals"""

DIM_CUSTOMER_HISTORY = """
WITH versions AS (SELECT DISTINCT CustomerKey, LoadedAt, EmailAddress, MaritalStatus FROM customer_loads),
pairs AS (
  SELECT *, lag(EmailAddress) OVER w AS old_email, lag(MaritalStatus) OVER w AS old_code, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY CustomerKey ORDER BY LoadedAt))
SELECT CustomerKey, LoadedAt, 'EmailAddress' AS column_name, old_email AS old_value, EmailAddress AS new_value
FROM pairs WHERE n > 1 AND old_email IS DISTINCT FROM EmailAddress
UNION ALL
SELECT CustomerKey, LoadedAt, 'MaritalStatus', old_code, MaritalStatus
FROM pairs WHERE n > 1 AND old_code IS DISTINCT FROM MaritalStatus"""
