"""DuckDB SQL for the jobs in :mod:`tabweave.plans.run_history`."""

from tabweave.plans.catalog_sql import VALIDATION_STATES, expand_template

_EPOCHS = """batches AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, epoch, batch_no) - 1 AS n_lost
    FROM (SELECT DISTINCT * FROM train_steps)
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, batch_no ORDER BY entry_id DESC) = 1),
    epochs AS (
    SELECT run_id, epoch, count(*) AS n_batches, CAST(sum(n_lost) AS BIGINT) AS n_replaced,
           avg(w_est) FILTER (isfinite(w_est)) AS w_distance, avg(d_loss) FILTER (isfinite(d_loss)) AS d_loss,
           count(*) FILTER (isfinite(g_loss)) AS n_g_steps,
                  coalesce(sum(g_loss) FILTER (isfinite(g_loss)), 0) AS g_loss_sum
    FROM batches GROUP BY run_id, epoch)"""

EPOCH_MEANS = f"WITH {_EPOCHS} SELECT * FROM epochs"

CRITIC_SCHEDULE = f"""
WITH RECURSIVE {_EPOCHS},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step,
           if(n_critic_initial >= 1, n_critic_initial, 4) AS top
    FROM epochs LEFT JOIN train_runs USING (run_id) WHERE w_distance IS NOT NULL),
followed(run_id, step, w_smooth, n_critic) AS (
    SELECT run_id, step - 1, CAST(NULL AS DOUBLE), top FROM steps WHERE step = 1
    UNION ALL
    SELECT run_id, step, s, n + CASE WHEN s < 15e-3 AND n < top THEN 1 WHEN s > 4e-2 AND n > 1 THEN -1 ELSE 0 END
    FROM (SELECT e.*, f.n_critic AS n, coalesce(9e-1 * f.w_smooth + 1e-1 * e.w_distance, e.w_distance) AS s
          FROM followed f JOIN steps e ON e.run_id = f.run_id AND e.step = f.step + 1))
SELECT run_id, epoch, w_distance, w_smooth, n_critic, g_loss_sum / greatest(1, n_batches / n_critic) AS g_loss
FROM steps JOIN followed USING (run_id, step)"""

ADVERSARIAL_EARLY_STOP = f"""
WITH RECURSIVE {_EPOCHS},
steps AS (
    SELECT run_id, epoch, -d_loss AS x, coalesce(patience, 320) AS patience,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
    FROM epochs LEFT JOIN train_runs USING (run_id) WHERE d_loss IS NOT NULL),
followed(run_id, step, s, misses, best_epoch, best) AS (
    SELECT run_id, step, x, 0, epoch, x FROM steps WHERE step = 1
    UNION ALL
    SELECT run_id, step, s, if(s > best + 1e-4, 0, misses + 1), if(s > best + 1e-4, epoch, best_epoch),
           if(s > best + 1e-4, s, best)
    FROM (SELECT e.*, 9e-1 * f.s + 1e-1 * e.x AS s, f.misses, f.best_epoch, f.best
          FROM followed f JOIN steps e ON e.run_id = f.run_id AND e.step = f.step + 1 WHERE f.misses < e.patience))
SELECT run_id, misses >= patience AS stopped, epoch AS last_epoch, misses, best_epoch, best AS best_value
FROM followed JOIN steps USING (run_id, step) QUALIFY step = max(step) OVER (PARTITION BY run_id)"""

VALIDATION_EARLY_STOP = f"""
WITH RECURSIVE {VALIDATION_STATES}
SELECT run_id, misses > 20 AS stopped, step AS n_checks, epoch AS last_epoch, misses, best_epoch,
       CASE WHEN best_epoch IS NOT NULL THEN best END AS best_swd
FROM followed QUALIFY step = max(step) OVER (PARTITION BY run_id)"""

AUTOENCODER_OBJECTIVE = f"""
WITH RECURSIVE {VALIDATION_STATES},
terms AS (
    SELECT run_id, epoch, if(isfinite(kl_max), kl_max, 0.5) AS top, coalesce(beta_warmup, 30) AS warmup,
           {expand_template("CASE WHEN isfinite(loss_terms.@) THEN loss_terms.@ END AS @",
                 ["mse", "log_loss", "kl", "sliced", "corr_gap", "share_kl"])}
    FROM checks LEFT JOIN train_runs USING (run_id))
SELECT run_id, epoch, if(warmup > 0, top * least(1, epoch / warmup), top) AS beta, mse + 2 * log_loss AS reconstruction,
       kl + 5 * sliced + 10 * corr_gap + 2 * share_kl AS penalty, reconstruction + beta * penalty AS total
FROM terms"""

HISTORY_UPSERT = f"""
WITH RECURSIVE {_EPOCHS}, {VALIDATION_STATES}
SELECT run_id, epoch, metric, avg(x) AS metric_value, count(*) AS n_values
FROM (SELECT run_id, epoch, 'w_distance' AS metric, w_est AS x FROM batches
      UNION ALL SELECT run_id, epoch, 'd_loss', d_loss FROM batches
      UNION ALL SELECT run_id, epoch, 'swd', swd FROM checks)
WHERE isfinite(x) GROUP BY ALL"""
