"""DuckDB SQL stating what each case-record job returns."""

from tidewater.plans.cases import RECORD_FIELDS


def _lenient_int(col: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({col}), '^([+-]?[0-9]+)(\\.[0-9]*)?$') "
            f"THEN TRY_CAST(regexp_extract(trim({col}), '^([+-]?[0-9]+)', 1) AS INTEGER) END)")


def _strict_day_first(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END)")


def _strict_date(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)")


RECORDS_CTE = """
recs AS (
  SELECT doc_id, fetched_at, pos, r.* FROM (
    SELECT doc_id, fetched_at, generate_subscripts(raw_data, 1) AS pos, unnest(raw_data) AS r
    FROM case_documents))"""

NORMALIZED = f"""
SELECT coalesce({_lenient_int('agebracket')}, -1) AS agebracket,
       contractedfromwhichpatientsuspected AS patientsuspected, currentstatus,
       strftime({_strict_date('dateannounced')}, '%Y%m%d') AS timekey, detectedcity,
       coalesce(detecteddistrict, 'unassigned') AS detecteddistrict, detectedstate,
       coalesce(gender, 'M') AS gender, nationality, notes, {_lenient_int('numcases')} AS numcases,
       patientnumber, source1, source2, source3, statecode, statepatientnumber, statuschangedate,
       typeoftransmission
FROM recs"""

NORMALIZE_CASES = f"WITH {RECORDS_CTE}\n{NORMALIZED}"

CASE_ROWS_PER_TIMEKEY = f"WITH {RECORDS_CTE}, n AS ({NORMALIZED})\nSELECT timekey, count(*) AS rows FROM n GROUP BY 1"

CASES_DAILY_BY_STATE = f"""WITH {RECORDS_CTE}, n AS ({NORMALIZED})
SELECT timekey, detectedstate, count(*) AS records, CAST(sum(numcases) AS BIGINT) AS cases
FROM n WHERE timekey IS NOT NULL GROUP BY 1, 2"""

LATEST_CTE = f"""{RECORDS_CTE},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entryid ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn
    FROM recs WHERE entryid IS NOT NULL) WHERE rn = 1)"""

CASE_RECORDS_LATEST = f"""WITH {LATEST_CTE}
SELECT entryid, doc_id, {', '.join(f for f in RECORD_FIELDS if f != 'entryid')} FROM latest"""

CASES_STATUS_SUMMARY = f"""WITH {LATEST_CTE}
SELECT detectedstate, currentstatus, count(*) AS records,
       CAST(sum({_lenient_int('numcases')}) AS BIGINT) AS cases
FROM latest GROUP BY 1, 2"""

CASE_AGE_DISTRIBUTION = f"""WITH {LATEST_CTE},
a AS (SELECT coalesce({_lenient_int('agebracket')}, -1) AS age FROM latest)
SELECT CASE WHEN age < 0 THEN 'unknown' WHEN age >= 90 THEN '90+'
            ELSE CAST((age // 10) * 10 AS VARCHAR) || '-' || CAST((age // 10) * 10 + 9 AS VARCHAR) END AS band,
       count(*) AS records
FROM a GROUP BY 1"""

CASE_DATE_QUALITY = f"""WITH {RECORDS_CTE},
q AS (SELECT doc_id, dateannounced IS NULL OR trim(dateannounced) = '' AS missing,
             {_strict_date('dateannounced')} IS NULL AS bad FROM recs)
SELECT doc_id, count(*) AS records, count(*) FILTER (WHERE missing) AS missing_date,
       count(*) FILTER (WHERE NOT missing AND bad) AS unreadable_date,
       count(*) - count(*) FILTER (WHERE missing) - count(*) FILTER (WHERE NOT missing AND bad) AS readable_date
FROM q GROUP BY doc_id"""

ENVELOPE = ("(ltrim(body) LIKE '{%' AND json_valid(body) "
            "AND json_type(body, '$.raw_data') = 'ARRAY')")

FINAL_CTE = """
final AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM api_responses) WHERE rn = 1)"""

API_FETCH_SUMMARY = f"""WITH {FINAL_CTE},
g AS (SELECT url, count(*) AS attempts, count(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) AS failures,
             min(requested_at) AS first_requested_at FROM api_responses GROUP BY url)
SELECT g.url, g.attempts, g.failures, g.first_requested_at, f.status AS final_status,
       CAST(CASE WHEN {ENVELOPE} THEN json_array_length(body, '$.raw_data') END AS INTEGER) AS final_records
FROM g JOIN final f ON f.url = g.url"""

RECORD_TYPE = "{" + ", ".join(f'"{f}": "VARCHAR"' for f in RECORD_FIELDS) + "}"


def _records_of(source: str, carry: str = "") -> str:
    lead = f"{carry}, " if carry else ""
    return f"""
SELECT {lead}r.* FROM (
  SELECT {lead}unnest(json_transform(body, '{{"raw_data": [{RECORD_TYPE}]}}').raw_data) AS r
  FROM {source})"""


LAND_API_RECORDS = f"WITH {FINAL_CTE}\n" + _records_of("final")

LANDED_CASE_RECORDS = f"""WITH ok AS (
  SELECT * FROM api_responses WHERE status BETWEEN 200 AND 299 AND {ENVELOPE}),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM ok) WHERE rn = 1)
""" + _records_of("newest", "url")

CASE_REPORTING_LAG = f"""WITH {LATEST_CTE},
d AS (SELECT detectedstate, {_strict_date('dateannounced')} AS announced,
             {_strict_day_first('statuschangedate')} AS changed FROM latest)
SELECT detectedstate, strftime(announced, '%Y%m') AS announce_month, count(*) AS records,
       avg(changed - announced) AS avg_lag_days, CAST(max(changed - announced) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE changed - announced < 0) AS changed_before_announce
FROM d WHERE announced IS NOT NULL AND changed IS NOT NULL GROUP BY 1, 2"""

CURRENT_CASES = f"""WITH {LATEST_CTE}
{NORMALIZED.replace("SELECT", "SELECT entryid, doc_id,", 1).replace("FROM recs", "FROM latest")}"""
