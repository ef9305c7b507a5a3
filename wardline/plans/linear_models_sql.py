"""Reference SQL (DuckDB dialect) for the linear scoring and evaluation jobs."""

from wardline.plans.mortality_sql import _SCALED

_LINEAR = "WITH " + _SCALED + """,
z AS (SELECT patient_id, label, sum((((idx % 7) - 3) / 10.0) * value ORDER BY idx) AS z FROM scaled GROUP BY patient_id, label),
lin AS (
  SELECT patient_id, label::INTEGER AS label,
         CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END AS probability
  FROM z)"""

LINEAR_SCORE_SQL = _LINEAR + """
SELECT patient_id, label, probability, (probability > 0.5)::INTEGER AS prediction FROM lin"""

ENSEMBLE_SCORE_SQL = "WITH " + _SCALED + """,
z AS (
  SELECT patient_id, label, m, sum(((((idx + m) % 7) - 3) / 10.0) * value ORDER BY idx) AS z
  FROM scaled, range(1, 6) t(m) GROUP BY patient_id, label, m),
e AS (
  SELECT patient_id, label::INTEGER AS label,
         sum(CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END ORDER BY m) / count(*) AS probability
  FROM z GROUP BY patient_id, label)
SELECT patient_id, label, probability, (probability > 0.5)::INTEGER AS prediction FROM e"""

CLASSIFICATION_METRICS_SQL = _LINEAR + """,
c AS (
  SELECT count(*) FILTER (label = 1 AND probability > 0.5)::DOUBLE AS tp,
         count(*) FILTER (label = 0 AND probability > 0.5)::DOUBLE AS fp,
         count(*) FILTER (label = 0 AND NOT probability > 0.5)::DOUBLE AS tn,
         count(*) FILTER (label = 1 AND NOT probability > 0.5)::DOUBLE AS fn
  FROM lin),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r"""

# Over the scored patients themselves, as a table ``scored``: another engine's exponential
# can differ in the last digit, and then merge or split operating points.
ROC_CURVE_SQL = """
SELECT threshold,
       (SELECT count(*) FILTER (label <> 1 AND probability >= threshold) FROM scored)
         / nullif((SELECT count(*) FILTER (label <> 1) FROM scored), 0) AS fpr,
       (SELECT count(*) FILTER (label = 1 AND probability >= threshold) FROM scored)
         / nullif((SELECT count(*) FILTER (label = 1) FROM scored), 0) AS tpr
FROM (SELECT DISTINCT probability AS threshold FROM scored)"""

ROC_AUC_SQL = _LINEAR + """,
pos AS (SELECT probability FROM lin WHERE label = 1),
neg AS (SELECT probability FROM lin WHERE label <> 1)
SELECT CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL ELSE
         (SELECT sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END)
          FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg"""
