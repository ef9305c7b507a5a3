"""Reference SQL (DuckDB dialect) stating what the signal jobs return."""

from wardline.sources.tables import SIGNAL_WIDTH

_SAMPLES = ", ".join(f"X{i}" for i in range(1, SIGNAL_WIDTH + 1))

_SIGNALS = f"""
signals AS (SELECT segment, [{_SAMPLES}]::FLOAT[] AS signal, (y - 1)::INTEGER AS label FROM seizure_signals WHERE y IS NOT NULL),
scored AS (
  SELECT segment, label,
         list_transform(range(5), lambda c: -abs(list_sum(list_transform(signal, lambda x: abs(x::DOUBLE))) / len(signal) / 50 - c)) AS logits
  FROM signals WHERE list_count(signal) = len(signal)),
probs AS (
  SELECT segment, label,
         list_transform(logits, lambda v: exp(v - list_max(logits)) / list_sum(list_transform(logits, lambda u: exp(u - list_max(logits))))) AS p
  FROM scored),
pred AS (SELECT *, (list_position(p, list_max(p)) - 1)::INTEGER AS prediction FROM probs)"""

READ_SIGNALS_SQL = "WITH " + _SIGNALS + """
SELECT segment, signal, label FROM signals"""

MULTICLASS_METRICS_SQL = "WITH " + _SIGNALS + """
SELECT avg(-ln(p[label + 1])) AS loss, 100.0 * avg((prediction = label)::INTEGER) AS accuracy, count(*) AS n FROM pred"""

CONFUSION_MATRIX_SQL = "WITH " + _SIGNALS + """,
c AS (SELECT label, prediction, count(*) AS n FROM pred GROUP BY ALL)
SELECT label, prediction, n, n / sum(n) OVER (PARTITION BY label) AS rate FROM c"""
