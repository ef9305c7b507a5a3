"""Reference SQL (DuckDB dialect) stating what the similarity jobs return."""

from wardline.plans.phenotyping_sql import LATEST_RECORDS_SQL

_GRAPH = "WITH latest AS (" + LATEST_RECORDS_SQL + """),
known AS (
  SELECT l.* FROM latest l JOIN patient p ON try_cast(l.Member_ID AS BIGINT) = p.subject_id),
concepts AS (
  SELECT kind, concept AS name,
         (SELECT max(subject_id) FROM patient)
           + row_number() OVER (ORDER BY CASE kind WHEN 'diagnostic' THEN 0 WHEN 'lab' THEN 1 ELSE 2 END, concept) AS vertex_id
  FROM (SELECT DISTINCT kind, concept FROM known)),
members AS (
  SELECT DISTINCT try_cast(k.Member_ID AS BIGINT) AS patient_id, c.vertex_id AS concept_id, k.kind, k.record_time
  FROM known k JOIN concepts c ON k.kind = c.kind AND k.concept = c.name),
degree AS (SELECT patient_id, count(*) AS d FROM members GROUP BY patient_id),
people AS (SELECT p.subject_id AS patient_id, coalesce(d.d, 0) AS d FROM patient p LEFT JOIN degree d ON p.subject_id = d.patient_id),
shared AS (
  SELECT a.patient_id AS src, b.patient_id AS dst, count(*) AS i
  FROM members a JOIN members b ON a.concept_id = b.concept_id AND a.patient_id <> b.patient_id
  GROUP BY ALL),
pairs AS (
  SELECT x.patient_id AS src, y.patient_id AS dst,
         CASE WHEN x.d + y.d - coalesce(s.i, 0) = 0 THEN 0.0
              ELSE coalesce(s.i, 0) / (x.d + y.d - coalesce(s.i, 0)) END AS similarity
  FROM people x JOIN people y ON x.patient_id <> y.patient_id
  LEFT JOIN shared s ON s.src = x.patient_id AND s.dst = y.patient_id)"""

GRAPH_VERTICES_SQL = _GRAPH + """
SELECT subject_id AS vertex_id, 'patient' AS kind, NULL::VARCHAR AS name FROM patient
UNION ALL SELECT vertex_id::BIGINT, kind, name FROM concepts"""

GRAPH_EDGES_SQL = _GRAPH + """
SELECT patient_id AS src, concept_id::BIGINT AS dst, kind, record_time FROM members
UNION ALL SELECT concept_id::BIGINT, patient_id, kind, record_time FROM members"""

JACCARD_ALL_PAIRS_SQL = _GRAPH + """
SELECT src, dst, similarity FROM pairs WHERE src < dst"""

_SOURCE = "(SELECT min(patient_id) FROM members)"

JACCARD_TOP_K_SQL = _GRAPH + f""",
ranked AS (
  SELECT dst AS patient_id, similarity, row_number() OVER (ORDER BY similarity DESC, dst) AS rank
  FROM pairs WHERE src = {_SOURCE})
SELECT rank::INTEGER AS rank, patient_id, similarity FROM ranked WHERE rank <= 10"""

SIMILAR_PATIENTS_BATCH_SQL = _GRAPH + """,
ranked AS (
  SELECT src AS patient_id, dst AS neighbor_id, similarity,
         row_number() OVER (PARTITION BY src ORDER BY similarity DESC, dst) AS rank
  FROM pairs)
SELECT patient_id, rank::INTEGER AS rank, neighbor_id, similarity FROM ranked WHERE rank <= 10"""
