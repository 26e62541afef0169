"""DuckDB SQL stating what each sales job returns, over tables registered under their names.

Used by the test suite to check the Spark jobs on real tables. Each constant is the
whole query for the job of the same name, with its default parameters.
"""

CURRENT_LINES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber
                                 ORDER BY LoadedAt DESC) AS rn
    FROM fact_internet_sales) WHERE rn = 1)"""

GENDER_LABEL = ("CASE WHEN upper(c.Gender) = 'M' THEN 'Male' WHEN upper(c.Gender) = 'F' "
                "THEN 'Female' ELSE 'Undefined' END")
MARITAL_LABEL = ("CASE WHEN c.MaritalStatus = 'S' THEN 'Single' WHEN c.MaritalStatus = 'M' "
                 "THEN 'Married' ELSE 'Undefined' END")
MONTH_KEY = "substr(CAST(f.OrderDateKey AS VARCHAR), 1, 6)"

FACT_COLUMN_LIST = """SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, ProductKey, OrderDateKey,
  DueDateKey, ShipDateKey, CustomerKey, PromotionKey, CurrencyKey, SalesTerritoryKey, OrderQuantity,
  UnitPrice, UnitPriceDiscountPct, ProductStandardCost, SalesAmount, TaxAmt, Freight,
  CarrierTrackingNumber, CustomerPONumber, OrderDate, LoadMonth, LoadedAt"""


def _attribute_sales(where: str, load_month: bool = False) -> str:
    lead = "CAST(f.LoadMonth AS VARCHAR) AS load_month, " if load_month else ""
    lead_group = "f.LoadMonth, " if load_month else ""
    return f"""
SELECT {lead}{MONTH_KEY} AS month_key, c.FirstName AS first_name, c.LastName AS last_name,
       c.FirstName || ' ' || c.MiddleName || ' ' || c.LastName AS full_name,
       c.EmailAddress AS email_address, {GENDER_LABEL} AS gender, {MARITAL_LABEL} AS marital_status,
       CAST(sum(f.SalesAmount) AS DECIMAL(29,4)) AS total_sales
FROM fact_internet_sales f JOIN customer_staging c ON f.CustomerKey = c.CustomerKey
WHERE {where}
GROUP BY {lead_group}{MONTH_KEY}, c.FirstName, c.LastName,
         c.FirstName || ' ' || c.MiddleName || ' ' || c.LastName, c.EmailAddress, c.Gender,
         c.MaritalStatus"""


FILTERED_CUSTOMERS = "round(c.YearlyIncome, 0) >= 8000 AND c.Gender IN ('M', 'F')"

MONTHLY_CUSTOMER_SALES = _attribute_sales(f"f.LoadMonth = 202007 AND {FILTERED_CUSTOMERS}")

MONTHLY_CUSTOMER_SALES_BACKFILL = _attribute_sales(FILTERED_CUSTOMERS, load_month=True)

WAREHOUSE_CUSTOMER_SALES = _attribute_sales("starts_with(CAST(f.OrderDateKey AS VARCHAR), '202007')")

# Every order month loaded (each once or many times): the aggregate over all months.
ALL_MONTHS_CUSTOMER_SALES = _attribute_sales("f.OrderDateKey IS NOT NULL")

FACT_CURRENT_LINES = f"WITH {CURRENT_LINES_CTE}\nSELECT {FACT_COLUMN_LIST} FROM cur"

FACT_LATE_ARRIVALS = """
SELECT LoadMonth, count(*) AS rows,
       count(*) FILTER (WHERE OrderDateKey // 100 < LoadMonth) AS late_rows,
       count(*) FILTER (WHERE OrderDateKey // 100 > LoadMonth) AS early_rows,
       CAST(min(OrderDateKey // 100) AS INTEGER) AS oldest_order_month,
       CAST(sum(SalesAmount) FILTER (WHERE OrderDateKey // 100 < LoadMonth) AS DECIMAL(29,4)) AS late_amount
FROM fact_internet_sales GROUP BY LoadMonth"""

ORPHAN_SALES = f"""
SELECT {FACT_COLUMN_LIST} FROM fact_internet_sales f
WHERE NOT EXISTS (SELECT 1 FROM customer_staging c WHERE c.CustomerKey = f.CustomerKey)"""

LOAD_VS_ORDER_MONTH_TOTALS = """
WITH sides AS (
  SELECT LoadMonth AS month, SalesAmount AS file_amt, CAST(NULL AS DECIMAL(19,4)) AS order_amt
  FROM fact_internet_sales
  UNION ALL
  SELECT CAST(OrderDateKey // 100 AS INTEGER), CAST(NULL AS DECIMAL(19,4)), SalesAmount
  FROM fact_internet_sales)
SELECT CAST(month AS INTEGER) AS month, CAST(sum(file_amt) AS DECIMAL(29,4)) AS by_file,
       CAST(sum(order_amt) AS DECIMAL(29,4)) AS by_order,
       CAST(coalesce(sum(file_amt), 0) - coalesce(sum(order_amt), 0) AS DECIMAL(30,4)) AS difference
FROM sides GROUP BY month"""

SALES_BY_CURRENCY_MONTH = f"""
WITH {CURRENT_LINES_CTE},
g AS (SELECT substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, CurrencyKey,
             count(*) AS lines, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_sales
      FROM cur GROUP BY 1, 2)
SELECT g.month_key, g.CurrencyKey, c.CurrencyAlternateKey, c.CurrencyName, g.lines, g.total_sales
FROM g LEFT JOIN currency_staging c ON g.CurrencyKey = c.CurrencyKey"""

SALES_BY_CUSTOMER_MONTH = f"""
WITH {CURRENT_LINES_CTE}
SELECT substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, CustomerKey,
       count(DISTINCT SalesOrderNumber) AS orders, count(*) AS lines,
       CAST(sum(OrderQuantity) AS BIGINT) AS quantity, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_sales
FROM cur GROUP BY 1, 2"""

SALARY_BUCKET = ("CASE WHEN c.YearlyIncome BETWEEN 200000 AND 300000 THEN 'High Salary' "
                 "WHEN c.YearlyIncome BETWEEN 100000 AND 200000 THEN 'Medium Salary' "
                 "ELSE 'Low Salary' END")
TITLE = ("CASE WHEN c.MaritalStatus = 'S' AND c.Gender = 'M' THEN 'Master' "
         "WHEN c.MaritalStatus = 'S' AND c.Gender = 'F' THEN 'Miss' "
         "WHEN c.MaritalStatus = 'M' AND c.Gender = 'M' THEN 'Mr' "
         "WHEN c.MaritalStatus = 'M' AND c.Gender = 'F' THEN 'Mrs' END")


def _label_sales(label: str, name: str) -> str:
    return f"""
WITH {CURRENT_LINES_CTE}
SELECT substr(CAST(f.OrderDateKey AS VARCHAR), 1, 6) AS month_key, {label} AS {name},
       count(DISTINCT c.CustomerKey) AS customers, CAST(sum(f.SalesAmount) AS DECIMAL(29,4)) AS total_sales
FROM cur f JOIN customer_staging c ON f.CustomerKey = c.CustomerKey
GROUP BY 1, 2"""


SALES_BY_SALARY_BUCKET_MONTH = _label_sales(SALARY_BUCKET, "salary_bucket")
SALES_BY_TITLE_MONTH = _label_sales(TITLE, "title")

SALES_BY_GENDER_MARITAL = f"""
SELECT {MONTH_KEY} AS month_key, {GENDER_LABEL} AS gender, {MARITAL_LABEL} AS marital_status,
       count(*) AS lines, CAST(sum(f.SalesAmount) AS DECIMAL(29,4)) AS total_sales
FROM fact_internet_sales f JOIN customer_staging c ON f.CustomerKey = c.CustomerKey
GROUP BY 1, 2, 3"""

CUSTOMER_LIFETIME_SALES = f"""
WITH {CURRENT_LINES_CTE}
SELECT CustomerKey, min(OrderDate) AS first_order, max(OrderDate) AS last_order,
       count(DISTINCT substr(CAST(OrderDateKey AS VARCHAR), 1, 6)) AS months_active,
       count(DISTINCT SalesOrderNumber) AS orders, count(*) AS lines,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_sales,
       count(*) FILTER (WHERE SalesAmount < 0) AS returns
FROM cur GROUP BY CustomerKey"""

TOP_CUSTOMERS_PER_MONTH = f"""
WITH {CURRENT_LINES_CTE},
t AS (SELECT substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, CustomerKey,
             CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_sales
      FROM cur GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY month_key ORDER BY total_sales DESC) AS rnk
      FROM t WHERE total_sales IS NOT NULL)
SELECT month_key, CustomerKey, total_sales, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 10"""

MONTHLY_SALES_GROWTH = f"""
WITH {CURRENT_LINES_CTE},
t AS (SELECT substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, count(*) AS lines,
             CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_sales
      FROM cur GROUP BY 1)
SELECT t.month_key, t.lines, t.total_sales, p.total_sales AS previous_sales,
       CASE WHEN p.total_sales <> 0
            THEN CAST(t.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS growth
FROM t LEFT JOIN t p
  ON p.month_key = strftime(make_date(CAST(substr(t.month_key, 1, 4) AS INTEGER),
                                      CAST(substr(t.month_key, 5, 2) AS INTEGER), 1)
                            - INTERVAL 1 MONTH, '%Y%m')"""

PRODUCT_MONTHLY_SALES = f"""
WITH {CURRENT_LINES_CTE},
g AS (SELECT substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, ProductKey,
             CAST(sum(OrderQuantity) AS BIGINT) AS quantity,
             CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_sales,
             CAST(sum(ProductStandardCost * OrderQuantity) AS DECIMAL(38,4)) AS total_cost
      FROM cur GROUP BY 1, 2)
SELECT g.month_key, g.ProductKey, p.ProductAlternateKey, p.EnglishProductName, g.quantity,
       g.total_sales, g.total_cost, CAST(g.total_sales - g.total_cost AS DECIMAL(38,4)) AS margin
FROM g LEFT JOIN product_staging p ON g.ProductKey = p.ProductKey"""

CUSTOMER_COHORT_SALES = f"""
WITH {CURRENT_LINES_CTE},
cohort AS (SELECT CustomerKey, year(min(DateFirstPurchase)) AS cohort_year
           FROM customer_staging GROUP BY CustomerKey)
SELECT CAST(k.cohort_year AS INTEGER) AS cohort_year, CAST(year(f.OrderDate) AS INTEGER) AS order_year,
       count(DISTINCT f.CustomerKey) AS customers, CAST(sum(f.SalesAmount) AS DECIMAL(29,4)) AS total_sales
FROM cur f JOIN cohort k ON f.CustomerKey = k.CustomerKey
GROUP BY 1, 2"""

TERRITORY_SALES_MONTH = f"""
WITH {CURRENT_LINES_CTE},
g AS (SELECT substr(CAST(OrderDateKey AS VARCHAR), 1, 6) AS month_key, SalesTerritoryKey,
             count(*) AS lines, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS total_sales
      FROM cur GROUP BY 1, 2),
p AS (SELECT SalesTerritoryKey, count(DISTINCT EmployeeNationalIDAlternateKey) AS n
      FROM employee_staging WHERE EndDate IS NULL AND SalesPersonFlag = 'True' GROUP BY 1)
SELECT g.month_key, g.SalesTerritoryKey, g.lines, g.total_sales,
       CAST(coalesce(p.n, 0) AS BIGINT) AS sales_people
FROM g LEFT JOIN p ON g.SalesTerritoryKey = p.SalesTerritoryKey"""

# Final content of the stream jobs, which must equal their batch counterparts.
DAILY_SALES_WITH_LATENESS = """
WITH a AS (SELECT LoadedAt, max(OrderDate) AS m FROM fact_internet_sales GROUP BY LoadedAt),
w AS (SELECT LoadedAt, max(m) OVER (ORDER BY LoadedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 35 DAY AS wm FROM a),
r AS (SELECT f.OrderDate, f.SalesAmount, coalesce(f.OrderDate < w.wm, false) AS late
      FROM fact_internet_sales f JOIN w ON f.LoadedAt = w.LoadedAt)
SELECT CAST(OrderDate AS DATE) AS order_date, count(*) FILTER (WHERE NOT late) AS kept_lines,
       count(*) FILTER (WHERE late) AS dropped_lines,
       CAST(sum(SalesAmount) FILTER (WHERE NOT late) AS DECIMAL(29,4)) AS total_sales
FROM r GROUP BY 1"""
