"""DuckDB reference queries for the final results of the jobs in :mod:`tabweave.plans.streams`."""

from tabweave.plans.catalog_sql import (
    CLEAN_PAYMENTS,
    VALIDATION_STATES,
    LOAN_MEASURES,
    LOANS_AND_CANDIDATES,
    expand_template,
    fitted_scores_sql,
    jensen_shannon_sql,
    sorted_clipped_sql,
    valid_vector_sql,
    unpivot_sql,
)

_FIT_PREDICATE = "received_at < '2024-07-01'"

STREAM_ENCODE_PAYMENTS = f"""
WITH {CLEAN_PAYMENTS}
SELECT payment_id, amount_score, fee_score, units_score,
       {expand_template("list_position(@_levels, @) - 1 AS @_code", ["channel", "sector"])}
FROM ({fitted_scores_sql("single_payments", ["amount", "fee", "units"], _FIT_PREDICATE)}),
     (SELECT {expand_template("list_sort(list(DISTINCT @)) AS @_levels", ["channel", "sector"])} FROM single_payments
            WHERE {_FIT_PREDICATE})"""

STREAM_LEVEL_SHARES = f"""
WITH {CLEAN_PAYMENTS}
SELECT field_name, x AS level_text, CAST(row_number() OVER (PARTITION BY field_name ORDER BY x) - 1 AS INT) AS code,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share
FROM ({unpivot_sql("single_payments", ["channel", "sector", "abroad"], "VARCHAR")}) GROUP BY field_name, x"""

STREAM_DAILY_DRIFT = f"""
WITH {CLEAN_PAYMENTS},
dated AS (SELECT *, DATE '1970-01-01' + CAST(floor(paid_at / 86400) AS INT) AS paid_day FROM single_payments),
days AS (SELECT paid_day, count(*) AS n_rows, avg(amount) AS mean_amount FROM dated GROUP BY ALL),
paired AS (
    SELECT paid_day, channel AS x, true AS is_a FROM dated
    UNION ALL SELECT paid_day, channel, false FROM single_payments, days WHERE {_FIT_PREDICATE})
SELECT days.*, jsd FROM days JOIN ({jensen_shannon_sql("FROM paired", "paid_day")}) USING (paid_day)"""

STREAM_CANDIDATE_FIDELITY = f"""
WITH {LOANS_AND_CANDIDATES},
cuts AS (
    SELECT field_name, list(x) AS edges
    FROM ({sorted_clipped_sql("clean_loans", LOAN_MEASURES)}), range(1, 10) AS deciles(k)
    WHERE sorted_index = k * (n - 1) // 10 GROUP BY ALL),
binned AS (
    SELECT maker, field_name, is_a, len(list_filter(edges, lambda edge: edge < cells.x)) AS x
    FROM ({unpivot_sql("paired", LOAN_MEASURES, "DOUBLE", "maker, is_a,")}) cells JOIN cuts USING (field_name))
SELECT maker, field_name, n_b AS n_synthetic, jsd FROM ({jensen_shannon_sql("FROM binned", "maker, field_name")})"""

STREAM_BEST_CHECKPOINT = f"""
WITH RECURSIVE {VALIDATION_STATES}
SELECT run_id, epoch, best AS swd, epoch = max(epoch) OVER (PARTITION BY run_id) AS is_best
FROM followed WHERE step > 0 AND misses = 0"""

STREAM_SYNTH_REQUESTS = f"""
SELECT DISTINCT request_id,
       CASE WHEN n_rows IS NULL OR n_rows < 0 THEN 'bad_size'
            WHEN NOT isfinite(temperature) OR temperature < 0 THEN 'bad_temperature'
            WHEN NOT {valid_vector_sql("column_temperatures", 5)} OR list_min(column_temperatures) < 0 THEN 'bad_list'
            ELSE 'served' END AS status,
       CAST(if(status = 'served', n_rows, 0) AS BIGINT) AS rows_written
FROM synth_requests"""
