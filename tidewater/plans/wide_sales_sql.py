"""DuckDB SQL stating what the jobs on wide and stored order lines return."""

_CURRENT = """
current_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY LoadedAt DESC) AS rn
    FROM fact_internet_sales) WHERE rn = 1)"""

SALES_WIDE_TABLE = f"""
WITH {_CURRENT},
versions AS (
  SELECT *, lead(LoadedAt) OVER w AS until, row_number() OVER w AS n
  FROM (SELECT DISTINCT CustomerKey, LoadedAt, MaritalStatus, YearlyIncome, GeographyKey FROM customer_loads)
  WINDOW w AS (PARTITION BY CustomerKey ORDER BY LoadedAt))
SELECT f.SalesOrderNumber, f.SalesOrderLineNumber, substr(CAST(f.OrderDateKey AS VARCHAR), 1, 6) AS month_key, f.OrderDate,
       f.CustomerKey, v.LoadedAt AS version_loaded_at, v.MaritalStatus, v.YearlyIncome, v.GeographyKey, g.City,
       g.StateProvinceName, g.EnglishCountryRegionName, f.ProductKey, p.ProductAlternateKey, p.EnglishProductName,
       c.CurrencyAlternateKey, f.OrderQuantity, f.SalesAmount
FROM current_lines f
LEFT JOIN versions v ON v.CustomerKey = f.CustomerKey AND (v.LoadedAt <= f.OrderDate OR v.n = 1)
                    AND (v.until IS NULL OR v.until > f.OrderDate)
LEFT JOIN geography_staging g ON g.GeographyKey = v.GeographyKey
LEFT JOIN product_staging p ON p.ProductKey = f.ProductKey
LEFT JOIN currency_staging c ON c.CurrencyKey = f.CurrencyKey"""

CUSTOMER_GEOGRAPHY_SALES = f"""
WITH {_CURRENT}
SELECT substr(CAST(f.OrderDateKey AS VARCHAR), 1, 6) AS month_key, c.GeographyKey, g.City, g.StateProvinceName,
       g.EnglishCountryRegionName, count(DISTINCT f.CustomerKey) AS customers, count(*) AS lines, sum(f.SalesAmount) AS total_sales
FROM current_lines f JOIN customer_staging c ON c.CustomerKey = f.CustomerKey
LEFT JOIN geography_staging g ON g.GeographyKey = c.GeographyKey
GROUP BY ALL"""

CUSTOMER_JOIN_TABLES = f"""
WITH {_CURRENT},
sold AS (SELECT CustomerKey, count(*) AS lines, sum(SalesAmount) AS total_sales FROM current_lines GROUP BY 1),
known AS (
  SELECT CustomerKey, count(*) AS versions, max(LoadedAt) AS newest_version
  FROM (SELECT DISTINCT CustomerKey, LoadedAt FROM customer_loads) GROUP BY 1)
SELECT CustomerKey, coalesce(lines, 0) AS lines, total_sales, coalesce(versions, 0) AS versions, newest_version
FROM sold FULL JOIN known USING (CustomerKey)"""
