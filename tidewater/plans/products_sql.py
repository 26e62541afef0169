"""DuckDB SQL stating what the jobs on products return."""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
  SELECT DISTINCT SalesOrderNumber AS o, ProductKey AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY LoadedAt DESC) AS rn
    FROM fact_internet_sales) WHERE rn = 1),
held AS (SELECT p, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, pairs.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM items) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN held x ON x.p = a JOIN held y ON y.p = b"""

# What was really ordered in the three months, and each product's monthly mean over the twelve before.
DEMAND_AND_YEARLY_MEAN = """
WITH lines AS (
  SELECT ProductKey, OrderDateKey // 100 AS month, OrderQuantity FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY LoadedAt DESC) AS rn
    FROM fact_internet_sales) WHERE rn = 1)
SELECT p.ProductKey, CAST(m.month AS VARCHAR) AS month_key,
       coalesce((SELECT sum(OrderQuantity) FROM lines l WHERE l.ProductKey = p.ProductKey AND l.month = m.month), 0) AS ordered,
       coalesce((SELECT sum(OrderQuantity) FROM lines l WHERE l.ProductKey = p.ProductKey AND l.month BETWEEN 202010 AND 202109), 0) / 12.0 AS mean
FROM (SELECT DISTINCT ProductKey FROM lines WHERE month < 202110) p CROSS JOIN (VALUES (202110), (202111), (202112)) m(month)"""
