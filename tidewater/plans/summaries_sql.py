"""DuckDB SQL stating what the subtotals are, and the exact values that trailing profiles estimate."""

SALES_SUBTOTALS = """
WITH joined AS (
  SELECT substr(CAST(f.OrderDateKey AS VARCHAR), 1, 6) AS month_key, g.EnglishCountryRegionName AS country,
         CASE upper(c.Gender) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Undefined' END AS gender,
         CASE c.MaritalStatus WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Undefined' END AS marital_status,
         f.CustomerKey, f.SalesAmount
  FROM fact_internet_sales f JOIN customer_staging c ON c.CustomerKey = f.CustomerKey
  LEFT JOIN geography_staging g ON g.GeographyKey = c.GeographyKey)
SELECT concat_ws(',', CASE WHEN grouping(month_key) = 0 THEN 'month_key' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(marital_status) = 0 THEN 'marital_status' END) AS grouped_by,
       month_key, country, gender, marital_status, count(*) AS lines, count(DISTINCT CustomerKey) AS customers,
       sum(SalesAmount) AS total_sales
FROM joined GROUP BY CUBE (month_key, country, gender, marital_status)"""

# The exact values; the job's three estimates lie within 5 % of them.
EXACT_TRAILING_PROFILES = """
WITH lines AS (
  SELECT substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, OrderDateKey // 10000 * 12 + OrderDateKey // 100 % 100 AS number,
         CustomerKey, SalesAmount
  FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY LoadedAt DESC) AS rn
        FROM fact_internet_sales) WHERE rn = 1)
SELECT m.month_key, s.months, count(*) AS lines, count(DISTINCT l.CustomerKey) AS customers_estimate,
       quantile_disc(l.SalesAmount, 0.5) AS p50, quantile_disc(l.SalesAmount, 0.9) AS p90
FROM (SELECT DISTINCT month_key, number FROM lines) m CROSS JOIN (VALUES (1), (3), (12)) s(months)
JOIN lines l ON l.number BETWEEN m.number - s.months + 1 AND m.number
GROUP BY 1, 2"""
