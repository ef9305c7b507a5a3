"""Reference SQL (DuckDB dialect) stating what the visit-sequence jobs return."""

_VOCAB = """
cats AS (
  SELECT HADM_ID, ICD9_CODE,
         CASE WHEN starts_with(ICD9_CODE, 'E') THEN substr(ICD9_CODE, 1, 4) ELSE substr(ICD9_CODE, 1, 3) END AS category
  FROM diagnoses_icd WHERE ICD9_CODE IS NOT NULL),
vocab AS (
  SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS idx FROM (SELECT DISTINCT category FROM cats)),
deaths AS (SELECT DISTINCT patient_id FROM mortality_events WHERE label = 1 AND patient_id IS NOT NULL),
per_visit AS (
  SELECT c.HADM_ID, list(v.idx ORDER BY v.idx) AS codes FROM cats c JOIN vocab v USING (category) GROUP BY c.HADM_ID),
visits AS (
  SELECT a.SUBJECT_ID, a.HADM_ID, a.ADMITTIME, coalesce(p.codes, []::INTEGER[]) AS codes
  FROM admissions a LEFT JOIN per_visit p ON a.HADM_ID = p.HADM_ID),
seqs AS (
  SELECT SUBJECT_ID AS patient_id,
         (CASE WHEN SUBJECT_ID IN (SELECT patient_id FROM deaths) THEN 1 ELSE 0 END)::INTEGER AS label,
         list(codes ORDER BY ADMITTIME, HADM_ID) AS visits
  FROM visits GROUP BY SUBJECT_ID)"""

ROLL_UP_ICD9_SQL = "WITH " + _VOCAB + """
SELECT c.HADM_ID, c.ICD9_CODE, c.category, v.idx AS category_id FROM cats c JOIN vocab v USING (category)"""

VISIT_SEQUENCE_ETL_SQL = "WITH " + _VOCAB + """
SELECT patient_id, label, visits FROM seqs"""

FEATURE_COUNT_SQL = "WITH " + _VOCAB + """
SELECT (SELECT count(DISTINCT x) FROM (SELECT unnest(flatten(visits)) AS x FROM seqs)) AS n_features,
       (SELECT count(*) FROM vocab) AS vocabulary_size"""

VISIT_MATRIX_SQL = "WITH " + _VOCAB + """,
v AS (SELECT patient_id, unnest(visits) AS codes, generate_subscripts(visits, 1) - 1 AS visit_no FROM seqs)
SELECT patient_id, visit_no::INTEGER AS visit_no, idx::INTEGER AS idx, count(*)::INTEGER AS n
FROM (SELECT patient_id, visit_no, unnest(codes) AS idx FROM v) GROUP BY ALL"""
