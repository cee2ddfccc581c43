"""DuckDB SQL for the jobs in :mod:`tabweave.plans.objectives`."""

from tabweave.plans.catalog_sql import (
    CLEAN_LOANS,
    FEATURE_ROWS,
    LOAN_LEVELS,
    LOAN_MEASURES,
    LOGIT_ENTRIES,
    expand_template,
    normal_scores_sql,
    valid_vector_sql,
    unpivot_sql,
)

CRITIC_LOSSES = """
WITH sides AS (
    SELECT run_id, epoch, is_real, count(*) AS n, avg(critic_score) AS mean, avg(critic_score * critic_score) AS square,
           avg(greatest(0, 1 - if(is_real, critic_score, -critic_score))) AS hinge
    FROM critic_rows WHERE isfinite(critic_score) GROUP BY ALL)
SELECT run_id, epoch, r.n AS n_real, s.n AS n_synthetic, r.mean - s.mean AS w_distance, r.hinge + s.hinge AS hinge_loss,
       r.square + s.square AS drift, 5e-4 * drift - w_distance AS critic_loss, -s.mean AS adversarial_loss
FROM sides r JOIN sides s USING (run_id, epoch) WHERE r.is_real AND NOT s.is_real"""

GENERATOR_OBJECTIVE = f"""
WITH {FEATURE_ROWS},
cells AS (
    SELECT *, x - lag(x) OVER (PARTITION BY run_id, epoch, is_real, i ORDER BY row_id) AS step
    FROM feature_cells WHERE isfinite(critic_score)),
sides AS (
    SELECT a.run_id, a.epoch, a.is_real, a.i, b.i AS j, avg(a.critic_score) AS score, avg(a.x) AS mean,
           avg(a.step) AS step,
           covar_samp(a.x, b.x) AS covariance
    FROM cells a JOIN cells b USING (row_id) GROUP BY ALL HAVING count(*) > 1)
SELECT run_id, epoch, -avg(s.score) AS adversarial_loss, avg(pow(r.mean - s.mean, 2)) AS feature_gap,
       avg(pow(r.covariance - s.covariance, 2)) AS covariance_gap, avg(pow(r.step - s.step, 2)) AS delta_gap,
       adversarial_loss + feature_gap + covariance_gap + 5 * least(1, epoch / 100) * delta_gap AS total
FROM sides r JOIN sides s USING (run_id, epoch, i, j) WHERE r.is_real AND NOT s.is_real GROUP BY run_id, epoch"""

RECONSTRUCTION_ERROR = f"""
WITH {CLEAN_LOANS},
outputs AS MATERIALIZED (SELECT * FROM autoencoder_rows WHERE {valid_vector_sql("recon", 5)})
SELECT row_id, loan_id, pow(list_distance(recon, [{expand_template("@_score", LOAN_MEASURES)}]), 2) / 5 AS mse,
       avg(mse) OVER (PARTITION BY run_id, epoch) AS batch_mse
FROM outputs JOIN ({normal_scores_sql("clean_loans", LOAN_MEASURES)}) USING (loan_id)"""

CATEGORY_LOG_LOSS = f"""
WITH {LOGIT_ENTRIES},
losses AS (
    SELECT *, if(-log_p < 1e-9, 0, -log_p) AS loss
    FROM logit_entries JOIN ({unpivot_sql("loans", LOAN_LEVELS, "VARCHAR", "loan_id,")}) USING (loan_id, field_name, x)
    QUALIFY count(*) OVER (PARTITION BY row_id) = 3)
SELECT run_id, epoch, count(DISTINCT row_id) AS n_rows,
       {expand_template("avg(loss) FILTER (field_name = '@') AS @_loss", LOAN_LEVELS)}, avg(loss) AS log_loss
FROM losses GROUP BY ALL"""

LATENT_KL = f"""
WITH entries AS (
    SELECT run_id, epoch, i, mu[i] AS m, least(greatest(logvar[i], -6), 6) AS v
    FROM autoencoder_rows, range(1, 9) AS places(i) WHERE {valid_vector_sql("mu", 8)} AND {valid_vector_sql("logvar", 8)})
SELECT run_id, epoch, max(n) AS n_rows, list(divergence ORDER BY i) AS dimension_kl, avg(divergence) AS kl
FROM (SELECT run_id, epoch, i, count(*) AS n, avg(-0.5 * (1 + v - m * m - exp(v))) AS divergence FROM entries
       GROUP BY ALL)
GROUP BY ALL"""

PREDICTED_SHARE_KL = f"""
WITH {CLEAN_LOANS}, {LOGIT_ENTRIES},
shares AS (
    SELECT field_name, x, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS p
    FROM ({unpivot_sql("clean_loans", LOAN_LEVELS, "VARCHAR")}) JOIN logit_levels USING (field_name, x)
    GROUP BY field_name, x),
predicted AS (
    SELECT run_id, epoch, field_name, x, count(*) AS n_rows, greatest(avg(exp(log_p)), 1e-12) AS q FROM logit_entries
    GROUP BY ALL)
SELECT run_id, epoch, field_name, n_rows, avg(coalesce(p * ln(p / q), 0)) AS kl
FROM predicted LEFT JOIN shares USING (field_name, x) GROUP BY ALL"""
