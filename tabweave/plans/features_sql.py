"""DuckDB reference queries for the exact jobs in :mod:`tabweave.plans.features`."""

from tabweave.plans.catalog_sql import FEATURE_ROWS

STANDARDISE_FEATURES = f"""
WITH {FEATURE_ROWS}
SELECT row_id, list(x - mean ORDER BY i) AS centred,
       CASE WHEN count(spread) > 0 THEN list((x - mean) / (spread + 1e-6) ORDER BY i) END AS standardised
FROM feature_cells JOIN (SELECT i, avg(x) AS mean, stddev_samp(x) AS spread FROM feature_cells GROUP BY i) USING (i)
GROUP BY row_id"""

FEATURE_COVARIANCE = f"""
WITH {FEATURE_ROWS}
SELECT a.is_real, a.i AS feature_i, b.i AS feature_j, count(*) AS n_rows, avg(a.x) AS mean_i,
       covar_samp(a.x, b.x) AS covariance
FROM feature_cells a JOIN feature_cells b USING (row_id) GROUP BY ALL"""

BATCH_CORRELATION = f"""
WITH {FEATURE_ROWS},
standard AS (
    SELECT *, (x - avg(x) OVER side) / (stddev_samp(x) OVER side + 1e-6) AS z
    FROM feature_cells WINDOW side AS (PARTITION BY run_id, epoch, is_real, i))
SELECT a.run_id, a.epoch, a.is_real, a.i AS feature_i, b.i AS feature_j, count(*) AS n_rows,
       avg(a.z * b.z) AS correlation
FROM standard a JOIN standard b USING (row_id) WHERE a.i <= b.i GROUP BY ALL HAVING count(*) > 1"""

BATCH_STD_FEATURE = f"""
WITH {FEATURE_ROWS},
spreads AS (
    SELECT run_id, epoch, is_real, avg(spread) AS batch_std
    FROM (SELECT run_id, epoch, is_real, i, stddev_samp(x) AS spread FROM feature_cells GROUP BY ALL) GROUP BY ALL)
SELECT row_id, batch_std, CASE WHEN batch_std IS NOT NULL THEN features || [batch_std] END AS extended_features
FROM feature_rows JOIN spreads USING (run_id, epoch, is_real)"""
