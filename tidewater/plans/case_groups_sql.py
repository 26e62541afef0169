"""DuckDB SQL stating what the jobs on groups of case records return."""

from tidewater.plans.cases_sql import LATEST_CTE, _lenient_int, _strict_date

CASE_OUTBREAK_CLUSTERS = f"""WITH RECURSIVE {LATEST_CTE},
known AS (
  SELECT trim(patientnumber) AS patient, detectedstate, strftime({_strict_date('dateannounced')}, '%Y%m%d') AS day,
         trim(contractedfromwhichpatientsuspected) AS suspected
  FROM latest WHERE trim(patientnumber) <> ''),
links AS (SELECT DISTINCT a.patient AS x, b.patient AS y FROM known a JOIN known b ON a.suspected = 'P' || b.patient AND a.patient <> b.patient),
both_ways AS (SELECT x, y FROM links UNION SELECT y, x FROM links),
reached AS (SELECT x, x AS y FROM both_ways UNION SELECT r.x, b.y FROM reached r JOIN both_ways b ON r.y = b.x),
members AS (SELECT x AS patient, min(y) AS cluster_id FROM reached GROUP BY 1)
SELECT cluster_id, count(DISTINCT patient) AS patients, count(DISTINCT detectedstate) AS states, min(day) AS first_day, max(day) AS last_day
FROM known JOIN members USING (patient) GROUP BY 1"""

_BAND = "CASE WHEN age < 0 THEN 'unknown' WHEN age >= 90 THEN '90+' ELSE (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END"

CASE_PUBLIC_EXTRACT = f"""WITH {LATEST_CTE},
r0 AS (
  SELECT *, {_BAND} AS age_band FROM (
    SELECT detectedstate, detecteddistrict, strftime({_strict_date('dateannounced')}, '%Y%m') AS month,
           coalesce({_lenient_int('agebracket')}, -1) AS age, currentstatus, typeoftransmission FROM latest)),
r1 AS (SELECT *, count(*) OVER (PARTITION BY detectedstate, detecteddistrict, month, age_band) AS n FROM r0),
r2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY detectedstate, detecteddistrict, month) AS n FROM r1 WHERE n < 5),
r3 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY detectedstate, month) AS n FROM r2 WHERE n < 5),
r4 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY detectedstate) AS n FROM r3 WHERE n < 5)
SELECT 1 AS level, detectedstate, detecteddistrict, month, age_band, currentstatus, typeoftransmission FROM r1 WHERE n >= 5
UNION ALL SELECT 2, detectedstate, detecteddistrict, month, NULL, currentstatus, typeoftransmission FROM r2 WHERE n >= 5
UNION ALL SELECT 3, detectedstate, NULL, month, NULL, currentstatus, typeoftransmission FROM r3 WHERE n >= 5
UNION ALL SELECT 4, detectedstate, NULL, NULL, NULL, currentstatus, typeoftransmission FROM r4 WHERE n >= 5"""
