"""DuckDB SQL stating what the hierarchy jobs return: each walk enumerated step by step.

A recursive query follows every row's parent pointers until the chain ends or a
row repeats, so it states the rules directly rather than by pointer doubling.
"""


def _walk(table: str, key: str, parent: str, label: str) -> str:
    return f"""
WITH RECURSIVE n AS (SELECT {key} AS k, {parent} AS p, {label} AS lab FROM {table}),
walk AS (
  SELECT k AS start, k AS cur, p AS parent, 0 AS steps, [k] AS seen, [lab] AS labels, false AS revisit
  FROM n
  UNION ALL
  SELECT w.start, n.k, n.p, w.steps + 1, list_append(w.seen, n.k), list_prepend(n.lab, w.labels),
         list_contains(w.seen, n.k)
  FROM walk w JOIN n ON n.k = w.parent
  WHERE NOT w.revisit),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY steps DESC) AS rn FROM walk)
  WHERE rn = 1)"""


EMPLOYEE_HIERARCHY_PATHS = _walk("employee_staging", "EmployeeKey", "ParentEmployeeKey",
                                 "CAST(EmployeeKey AS VARCHAR)") + """
SELECT start AS EmployeeKey,
       CASE WHEN revisit THEN NULL ELSE cur END AS top_key,
       CAST(CASE WHEN revisit THEN NULL ELSE steps END AS INTEGER) AS depth,
       CASE WHEN revisit THEN false ELSE parent IS NOT NULL END AS broken,
       CASE WHEN revisit THEN NULL ELSE array_to_string(labels, '/') END AS path
FROM last"""

ACCOUNT_TREE_LEVELS = _walk("account_staging", "AccountKey", "ParentAccountKey",
                            "coalesce(CAST(AccountCodeAlternateKey AS VARCHAR), '')") + """
SELECT start AS AccountKey,
       CASE WHEN revisit THEN NULL ELSE cur END AS root_key,
       CAST(CASE WHEN revisit THEN NULL ELSE steps END AS INTEGER) AS level,
       CASE WHEN revisit THEN false ELSE parent IS NOT NULL END AS broken,
       CASE WHEN revisit THEN NULL ELSE array_to_string(labels, '/') END AS code_path
FROM last"""

MANAGER_SPAN_OF_CONTROL = _walk("employee_staging", "EmployeeKey", "ParentEmployeeKey",
                                "CAST(EmployeeKey AS VARCHAR)") + """,
above AS (SELECT DISTINCT cur AS boss, start FROM walk WHERE steps >= 1 AND cur <> start),
direct AS (SELECT ParentEmployeeKey AS boss, count(*) AS d FROM employee_staging
           WHERE ParentEmployeeKey IS NOT NULL GROUP BY 1),
allr AS (SELECT boss, count(*) AS a FROM above GROUP BY boss)
SELECT e.EmployeeKey, CAST(coalesce(d.d, 0) AS BIGINT) AS direct_reports,
       CAST(coalesce(a.a, 0) AS BIGINT) AS all_reports
FROM employee_staging e LEFT JOIN direct d ON d.boss = e.EmployeeKey
LEFT JOIN allr a ON a.boss = e.EmployeeKey"""
