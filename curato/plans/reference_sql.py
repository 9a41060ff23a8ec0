"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each statement computes what the job of the same name returns at the
default load day; tests run it over the same tables and compare.
Approximate jobs, jobs that write, and jobs whose text is open are left out.
"""

from curato.plans.sql_parts import (
    BATCH_CTES, CHANGED_COLUMNS, CRITICAL, FLAGGED_CTES, FOLDER, HISTORY_TYPE, MERGE_CTES, REQUIRED, RUN_DATE,
    SILVER, SNAPSHOT, ANY_CHANGE, cols, lenient_int, normalize, q, rating_text, segment_of,
)
from curato.schemas import SILVER_COLUMNS

RAW = ["id", "customer_id", "cpf", "age", "os", "os_version", "country", "app_version", "rating",
       "votes_count", "timestamp", "comment"]

PATH_LINEAGE = f"""
WITH p AS (SELECT DISTINCT file_path FROM review_drops),
f AS (SELECT file_path, {FOLDER} AS folder FROM p)
SELECT file_path, folder AS app, {segment_of('folder')} AS segmento FROM f"""

BRONZE_DAY_READ = f"WITH {BATCH_CTES} SELECT * FROM bronze_day"

SCAN_DAILY_PARTITION = f"""
SELECT {cols(RAW)}, file_path FROM review_drops
WHERE odate = '{RUN_DATE}' AND ends_with({FOLDER}, '_pf')"""

SCAN_OPTIONAL = f"""
SELECT {cols(RAW)}, file_path, true AS found FROM review_drops
WHERE odate = '{RUN_DATE}' AND ends_with({FOLDER}, '_pj')"""

DISTINCT_ROWS = f"""
SELECT {cols(RAW)}, odate, file_path, count(*) AS n_copies FROM review_drops
WHERE odate = '{RUN_DATE}' GROUP BY ALL"""

STANDARDIZE_REVIEWS = f"WITH {BATCH_CTES} SELECT * FROM batch"

NORMALIZE_TEXT = f"""
SELECT comment, {normalize('comment')} AS normalized
FROM (SELECT DISTINCT comment FROM review_drops WHERE comment IS NOT NULL)"""

LENIENT_INT = f"""
WITH r AS (
  SELECT {rating_text('rating')} AS rating FROM review_drops
  UNION SELECT rating FROM silver_snapshots)
SELECT rating, {lenient_int('rating')} AS rating_int FROM r WHERE rating IS NOT NULL"""

PARTITION_DATE = """
WITH l AS (
  SELECT odate AS label FROM review_drops UNION SELECT odate FROM silver_snapshots
  UNION SELECT run_date FROM job_runs),
d AS (
  SELECT label, CASE WHEN regexp_full_match(label, '[0-9]{8}')
                     THEN CAST(try_strptime(label, '%Y%m%d') AS DATE) END AS load_date
  FROM l WHERE label IS NOT NULL)
SELECT label, load_date, strftime(load_date, '%Y%m%d') AS label_again FROM d"""

CONFORM_SCHEMA = f"""
SELECT id, cpf, {lenient_int('rating')} AS rating, CAST(votes_count AS VARCHAR) AS votes_count,
       "timestamp", comment
FROM (SELECT id, cpf, {rating_text('rating')} AS rating, votes_count, "timestamp", comment FROM review_drops)"""

SCAN_PRIOR_SNAPSHOTS = f"SELECT * EXCLUDE (odate) FROM silver_snapshots WHERE odate < '{RUN_DATE}'"

BACKFILL_COLUMNS = f"""
SELECT * REPLACE (coalesce(segmento, 'NA') AS segmento), CAST(NULL AS VARCHAR) AS response
FROM ({SCAN_PRIOR_SNAPSHOTS})"""

_TEXT = ["id", "customer_id", "cpf", "app", "rating", "timestamp", "comment", "app_version", "os_version", "os",
         "segmento"]
_SNAP = ["customer_id", "cpf", "app", "comment", "segmento", "rating", "timestamp", "app_version", "os_version",
         "os"]
_ROW_BYTES = " + ".join(f"coalesce(strlen({q(c)}), 0)" for c in _TEXT) + (
    " + coalesce(list_sum(list_transform(historical_data, lambda s: "
    + " + ".join(f"coalesce(strlen(s.{q(f)}), 0)" for f in _SNAP) + ")), 0)"
)
PAYLOAD_SIZE = f"""
WITH h AS ({SCAN_PRIOR_SNAPSHOTS}),
t AS (SELECT count(*) AS n_rows, CAST(coalesce(sum({_ROW_BYTES}), 0) AS BIGINT) AS payload_bytes FROM h)
SELECT '{RUN_DATE}' AS run_date, n_rows, payload_bytes, payload_bytes / 1048576.0 AS payload_mib,
       payload_bytes / 1048576.0 <= 50 AS fits_broadcast FROM t"""

RECONCILE_JOIN = f"""
WITH {BATCH_CTES}
SELECT n.id AS new_id, n.cpf AS new_cpf, n."timestamp" AS new_timestamp, n.rating AS new_rating,
       o.id AS old_id, o.cpf AS old_cpf, o."timestamp" AS old_timestamp, o.rating AS old_rating,
       o.odate AS old_odate
FROM batch n FULL OUTER JOIN old o ON n.cpf = o.cpf"""

_FLAT = ["id", "customer_id", "cpf", "app", "rating", "timestamp", "comment", "app_version", "os_version", "os",
         "segmento"]
_PAIRS_ALL = f"""
all_pairs AS (
  SELECT {", ".join(f"n.{q(c)} AS n_{c}" for c in _FLAT)}, {", ".join(f"o.{q(c)} AS o_{c}" for c in _FLAT + ["odate"])}
  FROM batch n JOIN old o ON n.cpf = o.cpf)"""

DETECT_CHANGES = f"""
WITH {BATCH_CTES}, {_PAIRS_ALL}
SELECT n_id AS new_id, n_timestamp AS new_timestamp, o_id AS old_id, o_odate AS old_odate,
       o_timestamp AS old_timestamp, len(cc) > 0 AS changed, cc AS changed_columns
FROM (SELECT *, {CHANGED_COLUMNS} AS cc FROM all_pairs)"""

SNAPSHOT_STRUCT = f"""
WITH {BATCH_CTES}, {_PAIRS_ALL}
SELECT n_id AS new_id, o_id AS old_id, o_odate AS old_odate, {SNAPSHOT} AS snapshot
FROM all_pairs WHERE {ANY_CHANGE}"""

_TRACKED = ["customer_id", "cpf", "app", "comment", "rating", "timestamp", "app_version", "os_version", "os"]
CHANGED_FIELD_PROFILE = f"""
WITH {BATCH_CTES}, {_PAIRS_ALL},
c AS (SELECT {CHANGED_COLUMNS} AS cc FROM all_pairs),
t AS (SELECT count(*) AS n_pairs, count(*) FILTER (WHERE len(cc) = 0) AS n_unchanged_pairs FROM c),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in _TRACKED)}]) AS column_name)
SELECT column_name, (SELECT count(*) FROM c WHERE list_contains(cc, column_name)) AS n_changed,
       n_pairs, n_unchanged_pairs
FROM names, t"""

MERGE_WITH_HISTORY = f"WITH {MERGE_CTES} SELECT {cols(SILVER)} FROM merged"

SURVIVORSHIP_MERGE = f"WITH {MERGE_CTES} SELECT {cols(SILVER[:-1])} FROM merged"

COLLECT_HISTORY = f"""
WITH {MERGE_CTES} SELECT id, historical_data, CAST(len(historical_data) AS INTEGER) AS n_snapshots FROM merged"""

MERGE_MATCH_ON_ID = MERGE_WITH_HISTORY.replace(
    "FROM (SELECT DISTINCT id, cpf FROM new WHERE cpf IS NOT NULL) k JOIN old o ON o.cpf = k.cpf",
    "FROM (SELECT DISTINCT id FROM new) k JOIN old o ON o.id = k.id",
).replace("FROM new n JOIN old o ON n.cpf = o.cpf", "FROM new n JOIN old o ON n.id = o.id")

_CARRY_ORDER = ", ".join(f"{q(c)} DESC NULLS LAST" for c in
                         ["odate", "timestamp", "customer_id", "cpf", "app", "rating", "comment", "app_version",
                          "os_version", "os", "segmento", "historical_data"])
MERGE_KEEP_UNMATCHED = f"""
WITH {MERGE_CTES},
unpaired AS (
  SELECT DISTINCT o.id FROM old o
  WHERE o.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM batch b WHERE b.id IS NOT NULL AND b.cpf = o.cpf)),
carried_ids AS (SELECT id FROM unpaired WHERE id NOT IN (SELECT id FROM batch WHERE id IS NOT NULL)),
carried AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.*, row_number() OVER (PARTITION BY o.id ORDER BY {_CARRY_ORDER}) AS rn
    FROM old o JOIN carried_ids c ON c.id = o.id) WHERE rn = 1)
SELECT {cols(SILVER)}, false AS carried FROM merged
UNION ALL
SELECT {cols(SILVER[:-1])}, coalesce(historical_data, []::{HISTORY_TYPE}) AS historical_data, true AS carried
FROM carried"""

CUSTOMER_FANOUT = f"""
WITH n AS (SELECT cpf, count(*) AS n_new FROM review_drops WHERE odate = '{RUN_DATE}' AND cpf IS NOT NULL GROUP BY cpf),
o AS (SELECT cpf, count(*) AS n_old FROM silver_snapshots WHERE odate < '{RUN_DATE}' AND cpf IS NOT NULL GROUP BY cpf)
SELECT n.cpf, n_new, coalesce(n_old, 0) AS n_old, n_new * coalesce(n_old, 0) AS n_pairs,
       n_new / (SELECT sum(n_new) FROM n) AS batch_share
FROM n LEFT JOIN o ON o.cpf = n.cpf"""

_INCOMPLETE = " OR ".join(f"{q(c)} IS NULL" for c in REQUIRED)
_MISSING = "list_filter([" + ", ".join(f"CASE WHEN {q(c)} IS NULL THEN '{c}' END" for c in REQUIRED) + \
    "], lambda x: x IS NOT NULL)"

FILTER_COMPLETE = f"WITH {MERGE_CTES} SELECT {cols(SILVER)} FROM merged WHERE NOT ({_INCOMPLETE})"
FILTER_INCOMPLETE = f"WITH {MERGE_CTES} SELECT {cols(SILVER)}, {_MISSING} AS missing FROM merged WHERE {_INCOMPLETE}"
FILTER_UNCASTABLE = f"""
WITH {MERGE_CTES} SELECT id, rating, {lenient_int('rating')} AS rating_int FROM merged
WHERE {lenient_int('rating')} IS NULL"""

DUPLICATE_KEYS = f"WITH {BATCH_CTES} SELECT id, count(*) AS n FROM batch WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
DUPLICATE_ROWS = f"""
WITH {BATCH_CTES}, d AS (SELECT id FROM batch WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT b.* FROM batch b SEMI JOIN d ON d.id = b.id"""

NULL_PROFILE = f"""
WITH {MERGE_CTES},
t AS (SELECT count(*) AS n_rows, {", ".join(f"count(*) FILTER (WHERE {q(c)} IS NULL) AS {q(c)}" for c in CRITICAL)} FROM merged)
SELECT column_name, n_null, n_rows FROM t
UNPIVOT (n_null FOR column_name IN ({", ".join(q(c) for c in CRITICAL)}))"""

_UNION_REJECTS = f"""
{MERGE_CTES},
dups AS (SELECT id FROM batch WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
rejects AS (
  SELECT {cols(SILVER)}, 'incomplete' AS source FROM merged WHERE {_INCOMPLETE}
  UNION ALL
  SELECT {cols(SILVER, 'm.')}, 'duplicate' AS source FROM merged m SEMI JOIN dups d ON d.id = m.id)"""

UNION_REJECTS = f"WITH {_UNION_REJECTS} SELECT * FROM rejects"
SUBTRACT_REJECTS = f"""
WITH {_UNION_REJECTS}
SELECT {cols(SILVER)} FROM merged WHERE NOT ({_INCOMPLETE})
EXCEPT
SELECT {cols(SILVER)} FROM rejects"""

_EMPTY_MAP = "MAP {}::MAP(VARCHAR, BIGINT)"
CHECK_DUPLICATES = f"""
WITH {BATCH_CTES}, d AS (SELECT id FROM batch WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
n AS (SELECT count(*) AS n FROM d)
SELECT 'duplicate_check' AS "check", n = 0 AS status, CAST(CASE WHEN n = 0 THEN 200 ELSE 409 END AS INTEGER) AS code,
       n AS n_offending, {_EMPTY_MAP} AS offending,
       CASE WHEN n = 0 THEN 'No duplicated review ids.'
            ELSE 'Duplicated review ids found: ' || n || ' ids occur more than once.' END AS message
FROM n"""

_NULL_ENTRIES = ", ".join(
    f"CASE WHEN count(*) FILTER (WHERE {q(c)} IS NULL) > 0 THEN {{'k': '{c}', 'v': count(*) FILTER (WHERE {q(c)} IS NULL)}} END"
    for c in CRITICAL
)
CHECK_NULLS = f"""
WITH {MERGE_CTES},
e AS (SELECT list_filter([{_NULL_ENTRIES}], lambda x: x IS NOT NULL) AS entries FROM merged),
m AS (SELECT CAST(map_from_entries(entries) AS MAP(VARCHAR, BIGINT)) AS offending,
             array_to_string(list_transform(entries, lambda x: x.k), ', ') AS names, len(entries) AS k FROM e)
SELECT 'null_check' AS "check", k = 0 AS status, CAST(CASE WHEN k = 0 THEN 200 ELSE 400 END AS INTEGER) AS code,
       CAST(k AS BIGINT) AS n_offending, offending,
       CASE WHEN k = 0 THEN 'No NULLs in the critical columns.'
            ELSE 'NULLs found in critical columns: ' || names || '.' END AS message
FROM m"""

CHECK_TYPES = f"""
WITH {MERGE_CTES}, n AS (SELECT count(*) FILTER (WHERE {lenient_int('rating')} IS NULL) AS n FROM merged)
SELECT 'type_consistency_check' AS "check", n = 0 AS status,
       CAST(CASE WHEN n = 0 THEN 200 ELSE 400 END AS INTEGER) AS code, n AS n_offending, {_EMPTY_MAP} AS offending,
       CASE WHEN n = 0 THEN 'All ratings read as integers.' ELSE n || ' ratings do not read as integers.' END AS message
FROM n"""

VALIDATE_AND_SPLIT = f"""
WITH {FLAGGED_CTES}
SELECT {cols(SILVER)}, reject_reasons, len(reject_reasons) = 0 AS valid FROM flagged"""

VALIDATE_COLLAPSE_DUPLICATES = f"""
WITH {FLAGGED_CTES}
SELECT {cols(SILVER)}, list_filter(reject_reasons, lambda x: x <> 'duplicate') AS reject_reasons,
       len(list_filter(reject_reasons, lambda x: x <> 'duplicate')) = 0 AS valid FROM flagged"""

VALIDITY_SUMMARY = f"""
WITH {FLAGGED_CTES},
c AS (SELECT count(*) FILTER (WHERE len(reject_reasons) = 0) AS valid_count,
             count(*) FILTER (WHERE len(reject_reasons) > 0) AS invalid_count FROM flagged)
SELECT '{RUN_DATE}' AS run_date, valid_count, invalid_count, valid_count + invalid_count AS total_records,
       CASE WHEN valid_count + invalid_count = 0 THEN 0.0 ELSE valid_count * 100.0 / (valid_count + invalid_count) END
         AS valid_percentage,
       CASE WHEN valid_count + invalid_count = 0 THEN 0.0 ELSE invalid_count * 100.0 / (valid_count + invalid_count) END
         AS invalid_percentage
FROM c"""

SEGMENT_LABEL = f"""
WITH {FLAGGED_CTES},
s AS (SELECT DISTINCT coalesce(segmento, 'UNKNOWN') AS s FROM flagged WHERE len(reject_reasons) = 0)
SELECT '{RUN_DATE}' AS run_date,
       CASE WHEN count(*) = 0 THEN 'NA' ELSE upper(string_agg(s, ',' ORDER BY s)) END AS type_client FROM s"""

_CHECK_STATUS = f"""
checks AS (
  SELECT (SELECT count(*) FROM flagged WHERE _merged AND _dup) = 0 AS s1,
         (SELECT count(*) FROM flagged WHERE _merged AND ({" OR ".join(f"{q(c)} IS NULL" for c in CRITICAL)})) = 0 AS s2,
         (SELECT count(*) FROM flagged WHERE _merged AND {lenient_int('rating')} IS NULL) = 0 AS s3)"""

CHECK_TALLY = f"""
WITH {FLAGGED_CTES}, {_CHECK_STATUS}
SELECT '{RUN_DATE}' AS run_date, CAST(s1::INT + s2::INT + s3::INT AS INTEGER) AS success_count,
       CAST(3 - (s1::INT + s2::INT + s3::INT) AS INTEGER) AS error_count FROM checks"""

_PREVIEW_ORDER = ", ".join(f"{q(c)} ASC NULLS LAST" for c in [*SILVER_COLUMNS, "reject_reasons"])
PREVIEW_ROWS = f"""
WITH {FLAGGED_CTES},
r AS (SELECT CASE WHEN len(reject_reasons) = 0 THEN 'valid' ELSE 'rejected' END AS output, *,
             CAST(row_number() OVER (PARTITION BY len(reject_reasons) = 0 ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS pos
      FROM flagged)
SELECT output, pos, id, cpf, rating, comment, reject_reasons FROM r WHERE pos <= 10"""

RUN_TIMING = """
WITH r AS (SELECT run_id, started_at, ended_at,
                  epoch_us(ended_at) - epoch_us(started_at) AS us FROM job_runs WHERE ended_at IS NOT NULL),
h AS (SELECT *, abs(us) // 600000 AS q, abs(us) % 600000 AS rem FROM r),
k AS (SELECT *, q + CASE WHEN rem * 2 > 600000 OR (rem * 2 = 600000 AND q % 2 = 1) THEN 1 ELSE 0 END AS hundredths FROM h)
SELECT run_id,
       CASE WHEN us < 0 AND hundredths > 0 THEN '-' ELSE '' END || CAST(hundredths // 100 AS VARCHAR) || '.'
         || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || ' min' AS total_processing_time,
       strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S') AS start_ts,
       strftime(timezone('UTC', ended_at), '%Y-%m-%d %H:%M:%S') AS end_ts,
       strftime(timezone('UTC', ended_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS report_ts
FROM k"""

APPEND_RUN_LOG = """
SELECT doc_id, run_id, lower(kind) AS kind_norm, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN lower(kind) NOT IN ('success', 'fail') THEN 'bad_kind'
                 WHEN lower(kind) = 'fail' AND (error IS NULL OR error = '') THEN 'missing_error'
                 WHEN lower(kind) = 'success' AND (body IS NULL OR body = '') THEN 'missing_body'
                 WHEN lower(kind) = 'success' AND NOT coalesce(json_valid(body), false) THEN 'bad_json' END AS reason
  FROM run_log_docs)"""

_RATING_INT = lenient_int("rating")
APP_RATING_DAILY = f"""
SELECT app, segmento, odate, count(*) AS n_reviews, count(r) AS n_rated, avg(r) AS avg_rating,
       count(*) FILTER (WHERE r <= 2) AS n_low, count(*) FILTER (WHERE r >= 4) AS n_high
FROM (SELECT *, {_RATING_INT} AS r FROM silver_snapshots) GROUP BY app, segmento, odate"""

BRONZE_DAY_PROFILE = f"""
WITH r AS (SELECT *, {FOLDER} AS app FROM review_drops),
s AS (SELECT *, {segment_of('app')} AS segmento FROM r),
ids AS (SELECT odate, app, segmento, id, count(*) AS k FROM s WHERE id IS NOT NULL GROUP BY ALL),
idc AS (SELECT odate, app, segmento, count(*) AS n_ids, count(*) FILTER (WHERE k > 1) AS n_repeated_ids FROM ids GROUP BY ALL)
SELECT b.odate, b.app, b.segmento, n_rows, n_files, coalesce(n_ids, 0) AS n_ids,
       coalesce(n_repeated_ids, 0) AS n_repeated_ids, n_null_id, n_null_cpf, n_null_comment
FROM (SELECT odate, app, segmento, count(*) AS n_rows, count(DISTINCT file_path) AS n_files,
             count(*) FILTER (WHERE id IS NULL) AS n_null_id, count(*) FILTER (WHERE cpf IS NULL) AS n_null_cpf,
             count(*) FILTER (WHERE comment IS NULL) AS n_null_comment FROM s GROUP BY ALL) b
LEFT JOIN idc USING (odate, app, segmento)"""

LATE_ARRIVALS = """
WITH r AS (
  SELECT odate, CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM review_drops),
l AS (SELECT odate, d, date_diff('day', d, CAST(try_strptime(odate, '%Y%m%d') AS DATE)) AS lag FROM r)
SELECT odate, count(*) AS n_rows, count(*) FILTER (WHERE lag = 0) AS lag_0, count(*) FILTER (WHERE lag = 1) AS lag_1,
       count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS lag_2_7, count(*) FILTER (WHERE lag > 7) AS lag_over_7,
       count(*) FILTER (WHERE lag < 0) AS n_future, count(*) FILTER (WHERE d IS NULL) AS n_unparsed,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM l GROUP BY odate"""

REDELIVERY_REPORT = """
WITH r AS (SELECT id, odate, rating, comment FROM review_drops WHERE id IS NOT NULL),
v AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT id, rating, comment FROM r) GROUP BY id)
SELECT r.id, count(DISTINCT odate) AS n_days, count(*) AS n_rows, min(odate) AS first_odate,
       max(odate) AS last_odate, any_value(v.n) > 1 AS content_changed
FROM r JOIN v USING (id) GROUP BY r.id HAVING count(DISTINCT odate) >= 2"""

HISTORY_DEPTH_PROFILE = """
SELECT odate, count(*) AS n_rows, count(*) FILTER (WHERE historical_data IS NULL) AS n_null,
       count(*) FILTER (WHERE len(historical_data) = 0) AS n_empty,
       count(*) FILTER (WHERE len(historical_data) > 0) AS n_nonempty,
       CAST(coalesce(max(len(historical_data)), 0) AS INTEGER) AS max_depth,
       avg(len(historical_data)) AS mean_depth
FROM silver_snapshots GROUP BY odate"""

HISTORY_EXPLODE = """
SELECT id, odate, CAST(pos AS INTEGER) AS pos, s.customer_id AS snap_customer_id, s.cpf AS snap_cpf,
       s.app AS snap_app, s.comment AS snap_comment, s.segmento AS snap_segmento, s.rating AS snap_rating,
       s."timestamp" AS snap_timestamp, s.app_version AS snap_app_version, s.os_version AS snap_os_version,
       s.os AS snap_os
FROM (SELECT id, odate, unnest(historical_data) AS s, unnest(range(1, len(historical_data) + 1)) AS pos
      FROM silver_snapshots WHERE len(historical_data) > 0)"""

LATEST_REVIEW_STATE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY odate DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_versions, min(odate) OVER (PARTITION BY id) AS first_odate
  FROM silver_snapshots WHERE id IS NOT NULL) WHERE rn = 1"""

_SILVER_INCOMPLETE = " OR ".join(f"{q(c)} IS NULL" for c in REQUIRED)
SILVER_INTEGRITY_AUDIT = f"""
WITH k AS (SELECT odate, id, count(*) AS k FROM silver_snapshots WHERE id IS NOT NULL GROUP BY ALL),
d AS (SELECT odate, CAST(sum(CASE WHEN k > 1 THEN k ELSE 0 END) AS BIGINT) AS n_dup_id_rows FROM k GROUP BY odate),
b AS (SELECT odate, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
             count(*) FILTER (WHERE {_SILVER_INCOMPLETE}) AS n_incomplete,
             count(*) FILTER (WHERE {_RATING_INT} IS NULL) AS n_uncastable
      FROM silver_snapshots GROUP BY odate)
SELECT b.odate, n_rows, n_null_id, coalesce(n_dup_id_rows, 0) AS n_dup_id_rows, n_incomplete, n_uncastable,
       n_null_id <= 1 AND coalesce(n_dup_id_rows, 0) = 0 AND n_incomplete = 0 AS ok
FROM b LEFT JOIN d USING (odate)"""

REJECT_REASON_COUNTS = f"""
WITH {FLAGGED_CTES},
t AS (SELECT app, segmento, count(*) AS total FROM flagged GROUP BY ALL),
r AS (SELECT app, segmento, unnest(reject_reasons) AS reason FROM flagged),
c AS (SELECT app, segmento, reason, count(*) AS n_rows FROM r GROUP BY ALL)
SELECT c.app, c.segmento, reason, n_rows, n_rows / total AS share
FROM c JOIN t ON t.app IS NOT DISTINCT FROM c.app AND t.segmento IS NOT DISTINCT FROM c.segmento"""

_DECODED = """
docs AS (SELECT * FROM run_log_docs WHERE lower(kind) = 'success'),
dec AS (
  SELECT doc_id, run_id, logged_at,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS parse_ok, body FROM docs),
decoded AS (
  SELECT doc_id, run_id, parse_ok, logged_at,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.valid_data.count') AS BIGINT) END AS valid_count,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.invalid_data.count') AS BIGINT) END AS invalid_count,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.valid_data.percentage') AS DOUBLE) END AS valid_percentage,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.total_records') AS BIGINT) END AS total_records,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.validation_results.duplicate_check.code') AS INTEGER) END AS duplicate_code,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.validation_results.null_check.code') AS INTEGER) END AS null_code,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.validation_results.type_consistency_check.code') AS INTEGER) END AS type_code,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.success_count') AS INTEGER) END AS success_count,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract(body, '$.error_count') AS INTEGER) END AS error_count,
    CASE WHEN parse_ok THEN json_extract_string(body, '$.type_client') END AS type_client,
    CASE WHEN parse_ok THEN json_extract_string(body, '$.total_processing_time') END AS total_processing_time
  FROM dec)"""

DECODE_RUN_LOGS = f"WITH {_DECODED} SELECT * EXCLUDE (logged_at) FROM decoded"

QUALITY_TREND = f"""
WITH {_DECODED},
j AS (SELECT DISTINCT d.*, r.run_date FROM decoded d JOIN job_runs r ON r.run_id = d.run_id WHERE parse_ok),
best AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY logged_at DESC, doc_id DESC) AS rn FROM j) WHERE rn = 1),
nr AS (SELECT run_date, count(*) AS n_runs FROM job_runs GROUP BY run_date),
np AS (SELECT run_date, count(DISTINCT doc_id) AS n_reports FROM j GROUP BY run_date)
SELECT b.run_date, valid_count, invalid_count, valid_percentage, duplicate_code, null_code, type_code,
       n_runs, n_reports
FROM best b JOIN np USING (run_date) LEFT JOIN nr USING (run_date)"""

FAILURE_SUMMARY = """
WITH f AS (SELECT DISTINCT ON (doc_id) * FROM run_log_docs WHERE lower(kind) = 'fail'),
j AS (SELECT f.*, r.run_date,
             CASE WHEN (CASE WHEN coalesce(json_valid(f.body), false) THEN json_type(f.body) = 'OBJECT' ELSE false END)
                  THEN TRY_CAST(json_extract(f.body, '$.client') AS VARCHAR[]) END AS client
      FROM f LEFT JOIN job_runs r ON r.run_id = f.run_id),
c AS (SELECT run_date, error, list_sort(list(DISTINCT c) FILTER (WHERE c IS NOT NULL)) AS clients
      FROM (SELECT run_date, error, unnest(client) AS c FROM j) GROUP BY ALL)
SELECT j.run_date, j.error, count(DISTINCT doc_id) AS n_events, count(DISTINCT j.run_id) AS n_runs,
       coalesce(any_value(c.clients), []::VARCHAR[]) AS clients
FROM j LEFT JOIN c ON c.run_date IS NOT DISTINCT FROM j.run_date AND c.error IS NOT DISTINCT FROM j.error
GROUP BY j.run_date, j.error"""

RUN_LOG_RECONCILE = """
WITH d AS (SELECT DISTINCT run_id, doc_id, lower(kind) AS k FROM run_log_docs
           WHERE run_id IS NOT NULL AND lower(kind) IN ('success', 'fail')),
c AS (SELECT run_id, count(DISTINCT doc_id) FILTER (WHERE k = 'success') AS n_success,
             count(DISTINCT doc_id) FILTER (WHERE k = 'fail') AS n_fail FROM d GROUP BY run_id),
r AS (SELECT run_id, run_date, upper(status) AS status_norm, coalesce(n_success, 0) AS n_success,
             coalesce(n_fail, 0) AS n_fail FROM job_runs LEFT JOIN c USING (run_id))
SELECT *, (status_norm = 'SUCCEEDED' AND n_success >= 1 AND n_fail = 0)
          OR (status_norm = 'FAILED' AND n_fail >= 1 AND n_success = 0)
          OR (status_norm = 'KILLED' AND n_success = 0 AND n_fail = 0) AS consistent
FROM r"""

_PARSED = """
lines AS (
  SELECT report_id, run_id, ln, pos FROM (
    SELECT report_id, run_id, unnest(string_split(regexp_replace(report_text, '^\\s+|\\s+$', '', 'g'), chr(10))) AS ln,
           unnest(range(1, len(string_split(regexp_replace(report_text, '^\\s+|\\s+$', '', 'g'), chr(10))) + 1)) AS pos
    FROM stage_reports WHERE report_text IS NOT NULL)
  WHERE regexp_replace(ln, '^\\s+|\\s+$', '', 'g') <> '' AND NOT starts_with(ln, 'Scheduling mode')),
parts AS (SELECT report_id, run_id, pos,
                 string_split_regex(regexp_replace(ln, '^\\s+|\\s+$', '', 'g'), ' => | = ') AS p FROM lines),
kv AS (SELECT report_id, run_id, pos, regexp_replace(p[1], '^\\s+|\\s+$', '', 'g') AS metric,
              regexp_replace(p[2], '^\\s+|\\s+$', '', 'g') AS value FROM parts WHERE len(p) = 2),
parsed AS (SELECT report_id, run_id, metric, value FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, metric ORDER BY pos DESC) AS rn FROM kv) WHERE rn = 1)"""

PARSE_STAGE_REPORTS = f"WITH {_PARSED} SELECT * FROM parsed"

STAGE_METRIC_ROLLUP = f"""
WITH {_PARSED},
a AS (SELECT r.run_date, p.metric, p.report_id, TRY_CAST(regexp_extract(p.value, '^([0-9]+)', 1) AS BIGINT) AS amount
      FROM parsed p JOIN job_runs r ON r.run_id = p.run_id
      WHERE regexp_full_match(p.value, '[0-9]+( [A-Za-z]+)?'))
SELECT run_date, metric, count(DISTINCT report_id) AS n_reports, CAST(sum(amount) AS BIGINT) AS total_amount,
       max(amount) AS max_amount
FROM a WHERE amount IS NOT NULL GROUP BY run_date, metric"""

REFERENCE_SQL = {
    "path_lineage": PATH_LINEAGE,
    "bronze_day_read": BRONZE_DAY_READ,
    "scan_daily_partition": SCAN_DAILY_PARTITION,
    "scan_optional": SCAN_OPTIONAL,
    "distinct_rows": DISTINCT_ROWS,
    "standardize_reviews": STANDARDIZE_REVIEWS,
    "normalize_text": NORMALIZE_TEXT,
    "lenient_int": LENIENT_INT,
    "partition_date": PARTITION_DATE,
    "conform_schema": CONFORM_SCHEMA,
    "scan_prior_snapshots": SCAN_PRIOR_SNAPSHOTS,
    "backfill_columns": BACKFILL_COLUMNS,
    "payload_size": PAYLOAD_SIZE,
    "reconcile_join": RECONCILE_JOIN,
    "reconcile_join_broadcast": RECONCILE_JOIN,
    "reconcile_join_salted": RECONCILE_JOIN,
    "detect_changes": DETECT_CHANGES,
    "snapshot_struct": SNAPSHOT_STRUCT,
    "changed_field_profile": CHANGED_FIELD_PROFILE,
    "merge_with_history": MERGE_WITH_HISTORY,
    "survivorship_merge": SURVIVORSHIP_MERGE,
    "collect_history": COLLECT_HISTORY,
    "merge_match_on_id": MERGE_MATCH_ON_ID,
    "merge_keep_unmatched": MERGE_KEEP_UNMATCHED,
    "customer_fanout": CUSTOMER_FANOUT,
    "filter_complete": FILTER_COMPLETE,
    "filter_incomplete": FILTER_INCOMPLETE,
    "filter_uncastable": FILTER_UNCASTABLE,
    "duplicate_keys": DUPLICATE_KEYS,
    "duplicate_rows": DUPLICATE_ROWS,
    "null_profile": NULL_PROFILE,
    "union_rejects": UNION_REJECTS,
    "subtract_rejects": SUBTRACT_REJECTS,
    "check_duplicates": CHECK_DUPLICATES,
    "check_nulls": CHECK_NULLS,
    "check_types": CHECK_TYPES,
    "validate_and_split": VALIDATE_AND_SPLIT,
    "validate_collapse_duplicates": VALIDATE_COLLAPSE_DUPLICATES,
    "validity_summary": VALIDITY_SUMMARY,
    "segment_label": SEGMENT_LABEL,
    "check_tally": CHECK_TALLY,
    "preview_rows": PREVIEW_ROWS,
    "run_timing": RUN_TIMING,
    "append_run_log": APPEND_RUN_LOG,
    "app_rating_daily": APP_RATING_DAILY,
    "bronze_day_profile": BRONZE_DAY_PROFILE,
    "late_arrivals": LATE_ARRIVALS,
    "redelivery_report": REDELIVERY_REPORT,
    "history_depth_profile": HISTORY_DEPTH_PROFILE,
    "history_explode": HISTORY_EXPLODE,
    "latest_review_state": LATEST_REVIEW_STATE,
    "silver_integrity_audit": SILVER_INTEGRITY_AUDIT,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "decode_run_logs": DECODE_RUN_LOGS,
    "quality_trend": QUALITY_TREND,
    "failure_summary": FAILURE_SUMMARY,
    "run_log_reconcile": RUN_LOG_RECONCILE,
    "parse_stage_reports": PARSE_STAGE_REPORTS,
    "stage_metric_rollup": STAGE_METRIC_ROLLUP,
}


def daily_curation_sql(run_date: str = RUN_DATE, with_history: bool = True) -> str:
    """The rows a daily run writes for ``run_date``: silver columns, odate and reasons."""
    ctes = FLAGGED_CTES.replace(f"'{RUN_DATE}'", f"'{run_date}'")
    if not with_history:
        ctes = ctes.replace(f"old AS (SELECT * FROM silver_snapshots WHERE odate < '{run_date}')",
                            "old AS (SELECT * FROM silver_snapshots WHERE false)")
    return f"WITH {ctes} SELECT {cols(SILVER)}, '{run_date}' AS odate, reject_reasons FROM flagged"


DAILY_CURATION = daily_curation_sql()
INITIAL_LOAD = daily_curation_sql(with_history=False)
DAILY_CURATION_RERUN = daily_curation_sql("20240315")

WRITE_SPLIT_OUTPUTS = f"""
SELECT CASE WHEN len(reject_reasons) = 0 THEN 'silver' ELSE 'quarantine' END AS output, *
FROM ({DAILY_CURATION})"""

WRITE_DAILY_PARTITION = f"""
SELECT * FROM silver_snapshots WHERE odate <> '{RUN_DATE}'
UNION ALL
SELECT * EXCLUDE (reject_reasons) FROM ({DAILY_CURATION}) WHERE len(reject_reasons) = 0"""

TRANSLITERATE_UDF = """
SELECT comment, strip_accents(comment) AS transliterated
FROM (SELECT DISTINCT comment FROM review_drops WHERE comment IS NOT NULL)"""

FAILURE_REPORT = f"""
WITH runs AS (SELECT * FROM job_runs WHERE upper(status) = 'FAILED'),
req AS (SELECT run_id, run_date, trim(unnest(string_split(segments, ','))) AS segmento FROM runs),
day_seg AS (
  SELECT DISTINCT odate, {segment_of(FOLDER)} AS segmento FROM review_drops),
present AS (SELECT r.run_id, r.segmento FROM req r SEMI JOIN day_seg d
            ON d.odate = r.run_date AND d.segmento = r.segmento AND d.segmento IN ('pf', 'pj')),
cl AS (SELECT run_id, list_sort(list(DISTINCT segmento)) AS client FROM present GROUP BY run_id)
SELECT r.run_id, strftime(timezone('UTC', coalesce(r.ended_at, r.started_at)), '%Y-%m-%dT%H:%M:%S.%f') AS event_ts,
       'silver' AS layer, 'curation' AS project, 'daily_curation' AS job, 'P3' AS priority, 'data' AS tower,
       coalesce(cl.client, ['UNKNOWN_CLIENT']) AS client, 'Erro desconhecido' AS error
FROM runs r LEFT JOIN cl USING (run_id)"""

RUN_CHECKS = f"""
SELECT * FROM ({CHECK_DUPLICATES})
UNION ALL SELECT * FROM ({CHECK_NULLS})
UNION ALL SELECT * FROM ({CHECK_TYPES})"""

CUSTOMER_HISTORY_STORE = f"""
SELECT * FROM silver_snapshots
WHERE odate < '{RUN_DATE}' AND cpf IN (SELECT cpf FROM review_drops WHERE odate = '{RUN_DATE}')"""

_VERSION_VALUES = cols(["customer_id", "cpf", "app", "rating", "timestamp", "comment", "app_version", "os_version", "os", "segmento"])
REVIEW_VERSIONS = f"""
WITH d AS (
  SELECT DISTINCT id, odate, customer_id, cpf, url_decode(replace(app, '+', '%2B')) AS app, {lenient_int('rating')} AS rating,
         "timestamp", {normalize('comment')} AS comment, app_version, os_version, os
  FROM silver_snapshots WHERE id IS NOT NULL),
r AS (SELECT *, {segment_of('app')} AS segmento FROM d),
s AS (SELECT id, odate, row({_VERSION_VALUES}) AS state, {_VERSION_VALUES} FROM r),
c AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY odate) IS DISTINCT FROM state AS changed FROM s),
v AS (SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY id ORDER BY odate) AS INTEGER) AS version FROM c),
g AS (SELECT id, version, min(odate) AS valid_from, count(*) AS n_days, {_VERSION_VALUES} FROM v GROUP BY ALL)
SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, n_days, {_VERSION_VALUES} FROM g"""

# Exact figures, which the estimates equal while two months of an app have fewer than 1,000 customers.
LOST_CUSTOMERS = f"""
WITH r AS (SELECT DISTINCT {FOLDER} AS app, left(odate, 6) AS month, cpf FROM review_drops WHERE cpf IS NOT NULL),
n AS (SELECT *, strftime(strptime(month || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m') AS next_month FROM r)
SELECT n.app, n.month, CAST(count(*) AS DOUBLE) AS est_customers, CAST(count(*) FILTER (WHERE r.cpf IS NULL) AS DOUBLE) AS est_lost
FROM n LEFT JOIN r ON r.app = n.app AND r.cpf = n.cpf AND r.month = n.next_month
WHERE n.month < (SELECT max(left(odate, 6)) FROM review_drops) GROUP BY n.app, n.month"""

VERSION_IMPACT = f"""
WITH l AS (SELECT * FROM silver_snapshots WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY odate DESC) = 1),
s AS (SELECT id, cpf, app, app_version, "timestamp", {lenient_int('rating')} AS stars FROM l),
p AS (SELECT *, lag(app_version) OVER w AS version_before, lag(stars) OVER w AS stars_before
      FROM s WHERE stars IS NOT NULL WINDOW w AS (PARTITION BY cpf, app ORDER BY "timestamp", id))
SELECT app, app_version, count(*) AS n_moves, count(*) FILTER (WHERE stars > stars_before) AS n_up,
       count(*) FILTER (WHERE stars < stars_before) AS n_down, avg(stars - stars_before) AS avg_change
FROM p WHERE stars_before IS NOT NULL AND app_version <> version_before GROUP BY app, app_version"""

REFERENCE_SQL.update({
    "version_impact": VERSION_IMPACT,
    "customer_history_store": CUSTOMER_HISTORY_STORE,
    "review_versions": REVIEW_VERSIONS,
    "lost_customers": LOST_CUSTOMERS,
    "run_checks": RUN_CHECKS,
    "transliterate_udf": TRANSLITERATE_UDF,
    "failure_report": FAILURE_REPORT,
    "daily_curation": DAILY_CURATION,
    "initial_load": INITIAL_LOAD,
    "write_split_outputs": WRITE_SPLIT_OUTPUTS,
})

# Statements for jobs whose input needs preparing first (a silver root seeded from silver_snapshots).
SEEDED_REFERENCE_SQL = {
    "daily_curation_rerun": DAILY_CURATION_RERUN,
    "write_daily_partition": WRITE_DAILY_PARTITION,
}
