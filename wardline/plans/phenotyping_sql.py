"""Reference SQL (DuckDB dialect) stating what the phenotyping jobs return."""

from wardline.operators.phenotype import DM_RELATED_DX, T1DM_DX, T1DM_MED, T2DM_DX, T2DM_MED


def _list(values, upper: bool) -> str:
    norm = sorted({(v.strip().upper() if upper else v.strip().lower()) for v in values})
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in norm) + ")"


_FEEDS = r"""
labs AS (
  SELECT trim(Member_ID) AS Member_ID, try_cast(trim(Date_Resulted) AS TIMESTAMPTZ)::TIMESTAMP AS result_time,
         lower(trim(Result_Name)) AS result_name,
         try_cast(nullif(regexp_extract(replace(Numeric_Result, ',', ''), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)', 1), '') AS DOUBLE) AS value
  FROM lab_results),
numeric_labs AS (SELECT * FROM labs WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
meds AS (
  SELECT trim(Member_ID) AS Member_ID, try_cast(trim(Order_Date) AS TIMESTAMPTZ)::TIMESTAMP AS order_time,
         lower(trim(Drug_Name)) AS drug_name
  FROM medication_orders),
dx AS (
  SELECT trim(e.Member_ID) AS Member_ID, e.Encounter_ID,
         try_cast(trim(e.Encounter_DateTime) AS TIMESTAMPTZ)::TIMESTAMP AS dx_time,
         upper(trim(d.code)) AS code, d.sequence
  FROM encounter_dx d JOIN encounter e ON d.Encounter_ID = e.Encounter_ID
  WHERE d.code IS NOT NULL)"""

_ABNORMAL = """(
  (result_name IN ('hba1c', 'hemoglobin a1c') AND value >= 6)
  OR (result_name IN ('fasting glucose', 'fasting blood glucose', 'fasting plasma glucose', 'glucose', 'glucose, serum')
      AND value >= 110))"""

_LABELS = "WITH " + _FEEDS + f""",
people AS (SELECT Member_ID FROM dx UNION SELECT Member_ID FROM meds UNION SELECT Member_ID FROM numeric_labs),
dxf AS (
  SELECT Member_ID,
         bool_or(code IN {_list(T1DM_DX, True)}) AS t1_dx,
         bool_or(code IN {_list(T2DM_DX, True)}) AS t2_dx,
         bool_or(code IN {_list(DM_RELATED_DX, True)} OR starts_with(code, '250.')) AS related_dx
  FROM dx GROUP BY Member_ID),
medf AS (
  SELECT Member_ID,
         bool_or(drug_name IN {_list(T1DM_MED, False)}) AS t1_med,
         bool_or(drug_name IN {_list(T2DM_MED, False)}) AS t2_med,
         min(CASE WHEN drug_name IN {_list(T1DM_MED, False)} THEN order_time END) AS t1_time,
         min(CASE WHEN drug_name IN {_list(T2DM_MED, False)} THEN order_time END) AS t2_time
  FROM meds GROUP BY Member_ID),
labf AS (
  SELECT Member_ID, bool_or(contains(result_name, 'glucose')) AS glucose_lab, bool_or({_ABNORMAL}) AS abnormal
  FROM numeric_labs GROUP BY Member_ID),
flags AS (
  SELECT p.Member_ID,
         coalesce(t1_dx, false) AS t1_dx, coalesce(t2_dx, false) AS t2_dx, coalesce(related_dx, false) AS related_dx,
         coalesce(t1_med, false) AS t1_med, coalesce(t2_med, false) AS t2_med, t1_time, t2_time,
         coalesce(glucose_lab, false) AS glucose_lab, coalesce(abnormal, false) AS abnormal
  FROM people p LEFT JOIN dxf USING (Member_ID) LEFT JOIN medf USING (Member_ID) LEFT JOIN labf USING (Member_ID)),
paths AS (
  SELECT *,
    CASE WHEN t2_dx AND NOT t1_dx AND NOT t1_med THEN 'a'
         WHEN t2_dx AND NOT t1_dx AND t1_med AND NOT t2_med THEN 'b'
         WHEN t2_dx AND NOT t1_dx AND t1_med AND t2_med AND coalesce(t2_time < t1_time, false) THEN 'c' END AS case_path
  FROM flags),
labels AS (
  SELECT Member_ID,
         (CASE WHEN case_path IS NOT NULL THEN 1
               WHEN glucose_lab AND NOT abnormal AND NOT related_dx THEN 2 ELSE 3 END)::INTEGER AS label,
         case_path
  FROM paths)"""

CLEAN_LAB_FEED_SQL = "WITH " + _FEEDS + """
SELECT Member_ID, result_time, result_name, value FROM numeric_labs"""

CONFORM_MEDICATIONS_SQL = "WITH " + _FEEDS + """
SELECT Member_ID, order_time, drug_name FROM meds"""

ENCOUNTER_DIAGNOSES_SQL = "WITH " + _FEEDS + """
SELECT Member_ID, Encounter_ID, dx_time, code, sequence FROM dx"""

PHENOTYPE_POPULATION_SQL = "WITH " + _FEEDS + """
SELECT Member_ID FROM dx UNION SELECT Member_ID FROM meds UNION SELECT Member_ID FROM numeric_labs"""

ABNORMAL_LABS_SQL = "WITH " + _FEEDS + f"""
SELECT Member_ID, count(*) AS n_abnormal FROM numeric_labs WHERE {_ABNORMAL} GROUP BY Member_ID"""

FIRST_DRUG_PRECEDES_SQL = "WITH " + _FEEDS + f""",
m AS (
  SELECT Member_ID,
         min(CASE WHEN drug_name IN {_list(T2DM_MED, False)} THEN order_time END) AS first_a,
         min(CASE WHEN drug_name IN {_list(T1DM_MED, False)} THEN order_time END) AS first_b
  FROM meds WHERE order_time IS NOT NULL GROUP BY Member_ID)
SELECT Member_ID, first_a, first_b FROM m WHERE first_a < first_b"""

T2DM_PHENOTYPE_JOB_SQL = _LABELS + """
SELECT Member_ID, label, case_path FROM labels"""

PHENOTYPE_CASES_SQL = _LABELS + """
SELECT Member_ID, case_path FROM labels WHERE label = 1"""

PHENOTYPE_CONTROLS_SQL = _LABELS + """
SELECT Member_ID FROM flags WHERE glucose_lab AND NOT abnormal AND NOT related_dx"""

PHENOTYPE_SUMMARY_SQL = _LABELS + """
SELECT label, case_path, count(*) AS n_patients FROM labels GROUP BY label, case_path"""

DOMAIN_FEATURES_SQL = "WITH " + _FEEDS + """
SELECT Member_ID, 'dx:' || code AS feature, count(*)::DOUBLE AS value FROM dx GROUP BY ALL
UNION ALL SELECT Member_ID, 'med:' || drug_name, count(*)::DOUBLE FROM meds GROUP BY ALL
UNION ALL SELECT Member_ID, 'lab:' || result_name, avg(value) FROM numeric_labs GROUP BY ALL"""

READ_CODE_LIST_SQL = """
SELECT DISTINCT kind, lower(trim(code)) AS code FROM code_allowlist
WHERE code IS NOT NULL AND trim(code) <> ''"""

FILTERED_DOMAIN_FEATURES_SQL = "WITH " + _FEEDS + """,
allow AS (SELECT DISTINCT kind, lower(trim(code)) AS code FROM code_allowlist WHERE trim(code) <> ''),
f AS (
  SELECT Member_ID, 'diagnostic' AS kind, code AS name, 'dx:' || code AS feature, count(*)::DOUBLE AS value FROM dx GROUP BY ALL
  UNION ALL SELECT Member_ID, 'medication', drug_name, 'med:' || drug_name, count(*)::DOUBLE FROM meds GROUP BY ALL
  UNION ALL SELECT Member_ID, 'lab', result_name, 'lab:' || result_name, avg(value) FROM numeric_labs GROUP BY ALL)
SELECT Member_ID, feature, value FROM f
WHERE EXISTS (SELECT 1 FROM allow a WHERE a.kind = f.kind AND a.code = lower(trim(f.name)))"""

LATEST_RECORDS_SQL = "WITH " + _FEEDS + """,
r AS (
  SELECT Member_ID, 'diagnostic' AS kind, code AS concept, dx_time AS t FROM dx
  UNION ALL SELECT Member_ID, 'medication', drug_name, order_time FROM meds
  UNION ALL SELECT Member_ID, 'lab', result_name, result_time FROM numeric_labs)
SELECT Member_ID, kind, concept, max(t) AS record_time FROM r WHERE t IS NOT NULL GROUP BY ALL"""
