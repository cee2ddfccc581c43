"""DuckDB reference queries for the jobs in :mod:`tabweave.plans.drift`."""

from tabweave.plans.catalog_sql import CLEAN_PAYMENTS, distances

MONTHLY_DRIFT = f"""
WITH {CLEAN_PAYMENTS},
dated AS (
    SELECT channel, strftime(make_timestamp(CAST(paid_at AS BIGINT) * 1000000), '%Y-%m') AS paid_month, amount AS x
    FROM single_payments),
paired AS (
    SELECT *, true AS is_a FROM dated
    UNION ALL SELECT channel, months.paid_month, x, false
    FROM dated JOIN (SELECT DISTINCT channel, paid_month FROM dated) months USING (channel))
SELECT channel, paid_month, n_a AS n_rows, wasserstein, ks,
       list_reduce(list(ks) OVER (PARTITION BY channel ORDER BY paid_month), lambda s,
              x: 9e-1 * s + 1e-1 * x) AS smoothed_ks
FROM ({distances("FROM paired", "channel, paid_month")})"""

MERCHANT_DRIFT = f"""
WITH {CLEAN_PAYMENTS},
halves AS (SELECT merchant_id, amount AS x, paid_at < epoch(TIMESTAMP '2024-07-01') AS is_a FROM single_payments)
SELECT merchant_id, n_a AS n_early, n_b AS n_recent, wasserstein, ks
FROM ({distances("FROM halves", "merchant_id")}) WHERE n_a > 0 AND n_b > 0"""
