"""DuckDB SQL that states the results of the population jobs."""

PATIENT_REGISTRY_SQL = """
WITH feeds AS (
  SELECT CAST(patient_id AS VARCHAR) AS member, timestamp AS day FROM patient_events
  UNION ALL SELECT CAST(SUBJECT_ID AS VARCHAR), CAST(ADMITTIME AS DATE) FROM admissions
  UNION ALL SELECT Member_ID, CAST(TRY_CAST(Encounter_DateTime AS TIMESTAMPTZ) AS DATE) FROM encounter
  UNION ALL SELECT Member_ID, CAST(TRY_CAST(Order_Date AS TIMESTAMPTZ) AS DATE) FROM medication_orders
  UNION ALL SELECT Member_ID, CAST(TRY_CAST(Date_Resulted AS TIMESTAMPTZ) AS DATE) FROM lab_results
), records AS (
  SELECT TRY_CAST(trim(member) AS BIGINT) AS patient_id, day FROM feeds WHERE regexp_full_match(trim(member), '[+-]?[0-9]+')
), everyone AS (
  SELECT patient_id FROM records UNION SELECT subject_id FROM patient UNION SELECT patient_id FROM mortality_events
), deaths AS (
  SELECT patient_id, min(day) AS death_day FROM (
    SELECT subject_id AS patient_id, CAST(CAST(dod AS TIMESTAMP) AS DATE) AS day FROM patient
    UNION ALL SELECT patient_id, timestamp FROM mortality_events WHERE label = 1) GROUP BY ALL
)
SELECT e.patient_id, any_value(p.sex) AS sex, any_value(CAST(CAST(p.dob AS TIMESTAMP) AS DATE)) AS birth_day,
  any_value(d.death_day) AS death_day, min(r.day) AS first_day, max(r.day) AS last_day,
  count(r.patient_id) AS n_records, count(*) FILTER (WHERE r.day > d.death_day) AS n_after_death
FROM everyone e LEFT JOIN patient p ON p.subject_id = e.patient_id LEFT JOIN deaths d USING (patient_id)
LEFT JOIN records r ON r.patient_id = e.patient_id GROUP BY e.patient_id
"""

SURVIVAL_BY_DIAGNOSIS_SQL = """
WITH deaths AS (SELECT patient_id, min(timestamp) AS death_day FROM mortality_events WHERE label = 1 GROUP BY ALL),
seen AS (
  SELECT patient_id, max(day) AS last_day FROM (
    SELECT SUBJECT_ID AS patient_id, CAST(ADMITTIME AS DATE) AS day FROM admissions
    UNION ALL SELECT patient_id, timestamp FROM patient_events) GROUP BY ALL
), entries AS (
  SELECT SUBJECT_ID AS patient_id, substr(ICD9_CODE, 1, CASE WHEN ICD9_CODE LIKE 'E%' THEN 4 ELSE 3 END) AS category,
    min(CAST(ADMITTIME AS DATE)) AS entry_day
  FROM diagnoses_icd JOIN admissions USING (HADM_ID) WHERE ICD9_CODE IS NOT NULL GROUP BY ALL
), times AS (
  SELECT category, CAST(coalesce(death_day, last_day) - entry_day AS INT) AS days, death_day IS NOT NULL AS died
  FROM entries JOIN seen USING (patient_id) LEFT JOIN deaths USING (patient_id) WHERE coalesce(death_day, last_day) >= entry_day
), steps AS (
  SELECT t.category, t.days, (SELECT count(*) FROM times u WHERE u.category = t.category AND u.days >= t.days) AS n_at_risk,
    count(*) AS n_deaths
  FROM times t WHERE died GROUP BY ALL
)
SELECT category, days, n_at_risk, n_deaths,
  product(1 - n_deaths / n_at_risk) OVER (PARTITION BY category ORDER BY days) AS survival
FROM steps
"""

CODE_RISK_SQL = """
WITH deaths AS (SELECT patient_id, min(timestamp) AS death_day FROM mortality_events WHERE label = 1 GROUP BY ALL),
ends AS (
  SELECT patient_id, coalesce(any_value(death_day) - 30, max(timestamp)) AS index_day, count(death_day) > 0 AS died
  FROM patient_events LEFT JOIN deaths USING (patient_id) GROUP BY ALL
), had AS (
  SELECT DISTINCT patient_id, died, event_id FROM patient_events JOIN ends USING (patient_id)
  WHERE index_day - timestamp BETWEEN 0 AND 2000 AND value IS NOT NULL AND NOT isnan(value)
), people AS (SELECT count(DISTINCT patient_id) AS n, count(DISTINCT patient_id) FILTER (WHERE died) AS d FROM had),
cells AS (
  SELECT event_id, CAST(count(*) FILTER (WHERE died) AS DOUBLE) AS a, CAST(count(*) FILTER (WHERE NOT died) AS DOUBLE) AS b,
    any_value(d) - a AS c, any_value(n) - any_value(d) - b AS e
  FROM had, people GROUP BY event_id
), names AS (
  SELECT event_id, event_description AS description FROM patient_events WHERE event_description IS NOT NULL GROUP BY event_id, event_description
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, event_description) = 1
)
SELECT event_id, description, CAST(a + b AS BIGINT) AS n_patients, CAST(a AS BIGINT) AS n_deceased,
  CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + e)) END AS risk_ratio,
  CASE WHEN (a + b) * (c + e) * (a + c) * (b + e) > 0
    THEN (a + b + c + e) * (a * e - b * c) ** 2 / ((a + b) * (c + e) * (a + c) * (b + e)) END AS chi_square
FROM cells LEFT JOIN names USING (event_id)
"""
