"""DuckDB statement of the standardised phenotype vectors, as a dense grid.

Every patient gets every feature (absent = 0); each feature is centred by its
mean and divided by its sample deviation over all patients, 0 when the
deviation is 0 or undefined; values are listed in feature-name order.
"""

from wardline.plans.phenotyping_sql import DOMAIN_FEATURES_SQL, _FEEDS

_DOMAIN_SELECT = DOMAIN_FEATURES_SQL[len("WITH " + _FEEDS):]

STANDARDIZE_SQL = "WITH " + _FEEDS + ", f AS (" + _DOMAIN_SELECT + """),
p AS (SELECT DISTINCT Member_ID FROM f),
names AS (SELECT DISTINCT feature FROM f),
grid AS (
  SELECT p.Member_ID, names.feature, coalesce(f.value, 0) AS x
  FROM p CROSS JOIN names LEFT JOIN f ON f.Member_ID = p.Member_ID AND f.feature = names.feature),
stats AS (SELECT feature, avg(x) AS m, stddev_samp(x) AS s FROM grid GROUP BY feature)
SELECT Member_ID, list(CASE WHEN s > 0 THEN (x - m) / s ELSE 0 END ORDER BY feature) AS features
FROM grid JOIN stats USING (feature) GROUP BY Member_ID"""
