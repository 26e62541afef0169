"""DuckDB SQL stating what each dimension job returns, over tables registered under their names."""

from tidewater.plans.dimensions import CUSTOMER_TEXT_LIMITS

TITLE = ("CASE WHEN MaritalStatus = 'S' AND Gender = 'M' THEN 'Master' "
         "WHEN MaritalStatus = 'S' AND Gender = 'F' THEN 'Miss' "
         "WHEN MaritalStatus = 'M' AND Gender = 'M' THEN 'Mr' "
         "WHEN MaritalStatus = 'M' AND Gender = 'F' THEN 'Mrs' END")
SALARY_BUCKET = ("CASE WHEN YearlyIncome BETWEEN 200000 AND 300000 THEN 'High Salary' "
                 "WHEN YearlyIncome BETWEEN 100000 AND 200000 THEN 'Medium Salary' "
                 "ELSE 'Low Salary' END")

DIM_CUSTOMER = f"""
SELECT CustomerKey, GeographyKey, CustomerAlternateKey, {TITLE} AS Title, FirstName, MiddleName,
       LastName, FirstName || ' ' || MiddleName || ' ' || LastName AS FullName, BirthDate,
       MaritalStatus, Gender, EmailAddress, YearlyIncome, {SALARY_BUCKET} AS SalaryBucket,
       TotalChildren, NumberChildrenAtHome, EnglishEducation, EnglishOccupation, HouseOwnerFlag,
       NumberCarsOwned, AddressLine1, AddressLine2, Phone, DateFirstPurchase, CommuteDistance
FROM customer_staging"""

DIM_EMPLOYEE = """
SELECT EmployeeKey, ParentEmployeeKey, EmployeeNationalIDAlternateKey, SalesTerritoryKey, FirstName,
       LastName, MiddleName, FirstName || ' ' || MiddleName || ' ' || LastName AS FullName, Title,
       HireDate, BirthDate, LoginID, EmailAddress, Phone, MaritalStatus, EmergencyContactName,
       EmergencyContactPhone, SalariedFlag, Gender, PayFrequency, BaseRate, VacationHours,
       SickLeaveHours, CurrentFlag, SalesPersonFlag, DepartmentName, StartDate, EndDate, Status
FROM employee_staging"""

DIM_ACCOUNT = """
SELECT AccountKey, ParentAccountKey, AccountCodeAlternateKey, ParentAccountCodeAlternateKey,
       AccountDescription, AccountType, ValueType
FROM account_staging"""

PRODUCT_SHAPE = """ProductKey, ProductAlternateKey, ProductSubcategoryKey, EnglishProductName,
       CAST(coalesce(StandardCost, 0) AS DECIMAL(19,4)) AS StandardCost, FinishedGoodsFlag,
       SafetyStockLevel, ReorderPoint, DaysToManufacture,
       CAST(coalesce(DealerPrice, 0) AS DECIMAL(19,4)) AS DealerPrice, Class, EnglishDescription,
       CAST(StartDate AS DATE) AS StartDate, CAST(EndDate AS DATE) AS EndDate, Status"""

DIM_PRODUCT = f"SELECT {PRODUCT_SHAPE} FROM product_staging"

CURRENCY_DIMENSION = "SELECT CurrencyKey, CurrencyAlternateKey, CurrencyName FROM currency_staging"

CUSTOMER_PREVIEW = """
SELECT * FROM customer_staging
WHERE CustomerKey IN (SELECT DISTINCT CustomerKey FROM customer_staging
                      WHERE CustomerKey IS NOT NULL ORDER BY CustomerKey LIMIT 10)"""

CUSTOMER_CONFORMANCE = "\nUNION ALL\n".join(
    f"SELECT CustomerKey, '{col}' AS column_name, CAST(length({col}) AS INTEGER) AS text_length, "
    f"{limit} AS max_length FROM ({DIM_CUSTOMER}) WHERE length({col}) > {limit}"
    for col, limit in CUSTOMER_TEXT_LIMITS.items())

CUSTOMER_DUPLICATE_KEYS = """
SELECT CustomerKey, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM customer_staging GROUP BY ALL)
GROUP BY CustomerKey HAVING sum(n) > 1"""

CUSTOMER_CODE_QUALITY = """
SELECT 'Gender' AS column_name, Gender AS code, count(*) AS rows,
       CASE WHEN upper(Gender) = 'M' THEN 'Male' WHEN upper(Gender) = 'F' THEN 'Female'
            ELSE 'Undefined' END AS decoded
FROM customer_staging GROUP BY Gender
UNION ALL
SELECT 'MaritalStatus', MaritalStatus, count(*),
       CASE WHEN MaritalStatus = 'S' THEN 'Single' WHEN MaritalStatus = 'M' THEN 'Married'
            ELSE 'Undefined' END
FROM customer_staging GROUP BY MaritalStatus"""

SALARY_BUCKET_COUNTS = f"""
SELECT {SALARY_BUCKET} AS salary_bucket, count(*) AS rows, count(DISTINCT CustomerKey) AS customers,
       count(*) FILTER (WHERE YearlyIncome IS NULL) AS null_income
FROM customer_staging GROUP BY 1"""

# Keys linked through shared e-mails or phones; the closure is enumerated pairwise,
# which is fine for a check on small tables.
CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE v AS (
  SELECT DISTINCT CustomerKey AS k, 'e' AS kind, nullif(lower(trim(EmailAddress, ' \t\n\r')), '') AS val
  FROM customer_staging
  UNION
  SELECT DISTINCT CustomerKey, 'p', nullif(Phone, '') FROM customer_staging),
links AS (
  SELECT DISTINCT a.k AS src, b.k AS dst FROM v a JOIN v b
    ON a.kind = b.kind AND a.val = b.val AND a.k <> b.k),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
comp AS (
  SELECT src AS k, least(src, min(dst)) AS cluster_id, count(DISTINCT dst) + 1 - max(CASE WHEN dst = src THEN 1 ELSE 0 END) AS size
  FROM reach GROUP BY src)
SELECT k AS CustomerKey, cluster_id, CAST(size AS BIGINT) AS cluster_size FROM comp"""

EMPLOYEE_CURRENT_ROSTER = """
SELECT e.EmployeeKey, e.EmployeeNationalIDAlternateKey,
       e.FirstName || ' ' || e.MiddleName || ' ' || e.LastName AS FullName, e.DepartmentName, e.Title,
       e.ParentEmployeeKey AS manager_key, m.FirstName || ' ' || m.LastName AS manager_name
FROM employee_staging e LEFT JOIN employee_staging m ON m.EmployeeKey = e.ParentEmployeeKey
WHERE e.EndDate IS NULL"""

EMPLOYEE_DEPARTMENT_HEADCOUNT = """
SELECT DepartmentName, count(DISTINCT EmployeeNationalIDAlternateKey) AS headcount,
       count(*) FILTER (WHERE SalariedFlag = 'True') AS salaried,
       count(*) FILTER (WHERE SalesPersonFlag = 'True') AS sales_people,
       CAST(avg(BaseRate) AS DOUBLE) AS avg_base_rate
FROM employee_staging WHERE EndDate IS NULL GROUP BY DepartmentName"""

PRODUCT_CURRENT_VERSION = f"""
WITH c AS (SELECT * FROM product_staging WHERE EndDate IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ProductAlternateKey
                                   ORDER BY StartDate DESC NULLS LAST, ProductKey DESC) AS rn
      FROM c WHERE ProductAlternateKey IS NOT NULL)
SELECT {PRODUCT_SHAPE} FROM r WHERE rn = 1
UNION ALL
SELECT {PRODUCT_SHAPE} FROM c WHERE ProductAlternateKey IS NULL"""

PRODUCT_COST_CHANGES = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ProductAlternateKey ORDER BY StartDate NULLS FIRST, ProductKey) AS up,
            row_number() OVER (PARTITION BY ProductAlternateKey ORDER BY StartDate DESC NULLS LAST, ProductKey DESC) AS down,
            count(*) OVER (PARTITION BY ProductAlternateKey) AS versions
  FROM product_staging WHERE ProductAlternateKey IS NOT NULL)
SELECT f.ProductAlternateKey, f.versions, f.ProductKey AS first_key, l.ProductKey AS latest_key,
       f.StandardCost AS first_cost, l.StandardCost AS latest_cost,
       CAST(l.StandardCost - f.StandardCost AS DECIMAL(20,4)) AS cost_change
FROM r f JOIN r l ON f.ProductAlternateKey = l.ProductAlternateKey AND f.up = 1 AND l.down = 1
WHERE f.versions >= 2"""
