"""Reference SQL (DuckDB dialect) stating what the mortality jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names; the test suite runs it and compares with the job.
"""

_DEATHS = """deaths AS (
  SELECT patient_id, min(timestamp) AS outcome_date FROM mortality_events
  WHERE label = 1 AND patient_id IS NOT NULL GROUP BY patient_id)"""

_INDEX = _DEATHS + """,
last_day AS (SELECT patient_id, max(timestamp) AS last_day FROM patient_events GROUP BY patient_id),
idx AS (
  SELECT coalesce(l.patient_id, d.patient_id) AS patient_id,
         CASE WHEN d.patient_id IS NOT NULL THEN d.outcome_date - 30 ELSE l.last_day END AS index_date,
         CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM last_day l FULL JOIN deaths d ON l.patient_id = d.patient_id)"""

_WINDOWED = _INDEX + """,
windowed AS (
  SELECT e.patient_id, i.label, e.event_id, e.timestamp AS event_date, e.value
  FROM patient_events e JOIN idx i ON e.patient_id = i.patient_id
  WHERE e.timestamp BETWEEN i.index_date - 2000 AND i.index_date),
counts AS (
  SELECT patient_id, label, event_id, count(*) AS n FROM windowed
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)"""

_SCALED = _WINDOWED + """,
encoded AS (
  SELECT c.patient_id, c.label, m.idx, c.n::DOUBLE AS value
  FROM counts c JOIN event_feature_map m ON c.event_id = m.event_id),
scaled AS (
  SELECT patient_id, label, idx,
         CASE WHEN max(value) OVER (PARTITION BY idx) = 0 THEN 0.0
              ELSE value / max(value) OVER (PARTITION BY idx) END AS value
  FROM encoded)"""

READ_OUTCOMES_SQL = "WITH " + _DEATHS + """
SELECT patient_id, outcome_date, 1 AS label FROM deaths"""

ALIVE_EVENTS_SQL = "WITH " + _DEATHS + """
SELECT * FROM patient_events WHERE patient_id NOT IN (SELECT patient_id FROM deaths)"""

DECEASED_EVENTS_SQL = "WITH " + _DEATHS + """
SELECT * FROM patient_events WHERE patient_id IN (SELECT patient_id FROM deaths)"""

INDEX_DATES_SQL = "WITH " + _INDEX + """
SELECT patient_id, index_date, label FROM idx"""

ALIGN_EVENTS_SQL = "WITH " + _INDEX + """
SELECT e.patient_id, e.event_id, e.value, i.label, (i.index_date - e.timestamp)::INTEGER AS time_difference
FROM patient_events e JOIN idx i ON e.patient_id = i.patient_id"""

OBSERVATION_WINDOW_SQL = "WITH " + _WINDOWED + """
SELECT patient_id, event_id, event_date, value FROM windowed"""

DROP_MISSING_VALUES_SQL = """
SELECT * FROM patient_events WHERE value IS NOT NULL AND NOT isnan(value)"""

AGGREGATE_EVENTS_SQL = "WITH " + _WINDOWED + """
SELECT patient_id, event_id, n FROM counts"""

BUILD_VOCABULARY_SQL = "WITH " + _WINDOWED + """
SELECT event_id, (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx
FROM (SELECT DISTINCT event_id FROM counts)"""

ENCODE_FEATURES_SQL = "WITH " + _SCALED + """
SELECT patient_id, idx, value FROM encoded"""

MAX_SCALE_SQL = "WITH " + _SCALED + """
SELECT patient_id, idx AS feature_id, value AS feature_value FROM scaled"""

LABEL_SAMPLES_SQL = "WITH " + _SCALED + """
SELECT patient_id, label, count(*) AS n_features FROM scaled GROUP BY patient_id, label"""

MORTALITY_FEATURE_ETL_SQL = "WITH " + _SCALED + """
SELECT patient_id, label, idx, value FROM scaled"""

ASSEMBLE_VECTORS_SQL = "WITH " + _SCALED + """
SELECT patient_id, label,
       (SELECT greatest(count(*), max(idx) + 1) FROM event_feature_map)::INTEGER AS size,
       list({'idx': idx, 'value': value} ORDER BY idx) AS features
FROM scaled GROUP BY patient_id, label"""

_PROFILE = _DEATHS + """,
profile AS (
  SELECT e.patient_id,
         CASE WHEN d.patient_id IS NOT NULL THEN 'deceased' ELSE 'alive' END AS cohort,
         count(*) AS n_events, count(DISTINCT e.timestamp) AS n_days,
         (max(e.timestamp) - min(e.timestamp))::BIGINT AS length
  FROM patient_events e LEFT JOIN deaths d ON e.patient_id = d.patient_id
  GROUP BY e.patient_id, cohort)"""

EVENT_COUNT_STATS_SQL = "WITH " + _PROFILE + """
SELECT cohort, avg(n_events)::DOUBLE AS avg_events, min(n_events) AS min_events, max(n_events) AS max_events
FROM profile GROUP BY cohort"""

ENCOUNTER_COUNT_STATS_SQL = "WITH " + _PROFILE + """
SELECT cohort, avg(n_days)::DOUBLE AS avg_encounters, min(n_days) AS min_encounters, max(n_days) AS max_encounters
FROM profile GROUP BY cohort"""

RECORD_LENGTH_STATS_SQL = "WITH " + _PROFILE + """
SELECT cohort, avg(length)::DOUBLE AS avg_length, median(length)::DOUBLE AS median_length,
       min(length) AS min_length, max(length) AS max_length
FROM profile GROUP BY cohort"""

EVENT_STATISTICS_REPORT_SQL = "WITH " + _PROFILE + """,
long AS (
  SELECT cohort, 'event_count' AS metric, n_events AS x FROM profile
  UNION ALL SELECT cohort, 'encounter_count', n_days FROM profile
  UNION ALL SELECT cohort, 'record_length', length FROM profile)
SELECT cohort, metric, avg(x)::DOUBLE AS avg_value, median(x)::DOUBLE AS median_value,
       min(x)::BIGINT AS min_value, max(x)::BIGINT AS max_value
FROM long GROUP BY cohort, metric"""

TOP_CODES_SQL = "WITH " + _DEATHS + """,
coded AS (
  SELECT CASE WHEN d.patient_id IS NOT NULL THEN 'deceased' ELSE 'alive' END AS cohort,
         CASE WHEN starts_with(e.event_id, 'DIAG') THEN 'DIAG'
              WHEN starts_with(e.event_id, 'LAB') THEN 'LAB'
              WHEN starts_with(e.event_id, 'DRUG') THEN 'DRUG' END AS kind,
         e.event_id
  FROM patient_events e LEFT JOIN deaths d ON e.patient_id = d.patient_id),
counted AS (SELECT cohort, kind, event_id, count(*) AS n FROM coded WHERE kind IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cohort, kind ORDER BY n DESC, event_id) AS rank FROM counted)
SELECT cohort, kind, rank::INTEGER AS rank, event_id, n FROM ranked WHERE rank <= 5"""

READ_EVENT_LOG_SQL = """
SELECT patient_id, event_id,
       CASE WHEN starts_with(event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(event_id, 'DRUG') THEN 'DRUG' ELSE 'LAB' END AS kind,
       event_description, timestamp AS event_date,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM patient_events
WHERE patient_id IS NOT NULL AND event_id IS NOT NULL AND timestamp IS NOT NULL
  AND (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG') OR starts_with(event_id, 'LAB'))"""

KFOLD_FOLDS_SQL = "WITH " + _SCALED + """,
patients AS (SELECT DISTINCT patient_id FROM scaled),
ranked AS (SELECT patient_id, row_number() OVER (ORDER BY patient_id) - 1 AS r, count(*) OVER () AS n FROM patients),
sized AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM ranked)
SELECT patient_id,
       (CASE WHEN r < rem * (q + 1) THEN r // (q + 1) ELSE rem + (r - rem * (q + 1)) // q END)::INTEGER AS fold
FROM sized"""

READ_SVMLIGHT_SQL = MORTALITY_FEATURE_ETL_SQL
