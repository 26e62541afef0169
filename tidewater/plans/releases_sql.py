"""DuckDB SQL stating what the checks of a release and the erasure return."""

from tidewater.plans.releases import FORGET_BEFORE, PERSONAL

_SOURCES = {"FactInternetSales": "(SELECT DISTINCT ON (SalesOrderNumber, SalesOrderLineNumber) * FROM fact_internet_sales "
                                 "ORDER BY SalesOrderNumber, SalesOrderLineNumber, LoadedAt DESC)",
            "DimCustomer": "customer_staging", "DimEmployee": "employee_staging", "DimAccount": "account_staging",
            "DimProduct": "product_staging", "DimGeography": "geography_staging", "DimCurrency": "currency_staging"}


def _check(table: str, column: str, target: str, key: str) -> str:
    orphan = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {_SOURCES[target]} WHERE {key} IS NOT NULL)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) FILTER ({column} IS NULL) AS null_rows, "
            f"count(*) FILTER ({orphan}) AS orphan_rows, count(DISTINCT {column}) FILTER ({orphan}) AS orphan_keys FROM {_SOURCES[table]}")


STAR_SCHEMA_RELEASE = "\nUNION ALL\n".join([
    _check("FactInternetSales", "CustomerKey", "DimCustomer", "CustomerKey"), _check("FactInternetSales", "ProductKey", "DimProduct", "ProductKey"),
    _check("FactInternetSales", "CurrencyKey", "DimCurrency", "CurrencyKey"), _check("DimCustomer", "GeographyKey", "DimGeography", "GeographyKey"),
    _check("DimEmployee", "ParentEmployeeKey", "DimEmployee", "EmployeeKey"), _check("DimAccount", "ParentAccountKey", "DimAccount", "AccountKey")])

CUSTOMER_DATA_RETENTION = f"""
WITH active AS (
  SELECT CustomerKey FROM fact_internet_sales WHERE OrderDate >= DATE '{FORGET_BEFORE}'
  UNION SELECT CustomerKey FROM customer_staging WHERE DateFirstPurchase >= DATE '{FORGET_BEFORE}')
SELECT * REPLACE ({', '.join(f'CASE WHEN CustomerKey IN (FROM active) THEN {c} END AS {c}' for c in PERSONAL)})
FROM customer_staging"""
