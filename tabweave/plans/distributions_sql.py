"""DuckDB reference queries for the exact jobs in :mod:`tabweave.plans.distributions`."""

from tabweave.functions.normal import normal_quantile_sql
from tabweave.plans.catalog_sql import (
    CLEAN_LOANS,
    CLEAN_PAYMENTS,
    DECLARED_LOAN_VALUES,
    LOAN_MEASURES,
    LOANS_AND_CANDIDATES,
    OPENED_SECONDS,
    PAYMENT_MEASURES,
    expand_template,
    fitted_scores_sql,
    normal_scores_sql,
    sorted_clipped_sql,
    unpivot_sql,
)

_PAYMENT_SCORES = normal_scores_sql("clean_payments", PAYMENT_MEASURES)
_SORTED_PAYMENTS = sorted_clipped_sql("clean_payments", PAYMENT_MEASURES)

QUANTILE_BOUNDS = f"""
WITH {CLEAN_PAYMENTS}
SELECT field_name, count(*) AS n_rows, quantile_cont(x, 0.0025) AS lower_bound, quantile_cont(x, 0.9975) AS upper_bound,
       count(*) FILTER (x < clipped) AS n_below, count(*) FILTER (x > clipped) AS n_above,
       avg(x) AS raw_mean, avg(clipped) AS clipped_mean
FROM ({_SORTED_PAYMENTS}) GROUP BY field_name"""

EMPIRICAL_DISTRIBUTION = f"""
WITH {CLEAN_PAYMENTS}
SELECT field_name, sorted_index, clipped AS field_value FROM ({_SORTED_PAYMENTS})"""

RANK_GAUSS_SCORES = f"""
WITH {CLEAN_PAYMENTS}
SELECT payment_id, amount_rank, {expand_template("@_score", PAYMENT_MEASURES)} FROM ({_PAYMENT_SCORES})"""

RANK_GAUSS_BY_MERCHANT = f"""
WITH {CLEAN_PAYMENTS}
SELECT payment_id, merchant_id, n_rows, {expand_template("@_score", PAYMENT_MEASURES)}
FROM ({normal_scores_sql("clean_payments", PAYMENT_MEASURES, "merchant_id")})"""

SCORE_AGAINST_FITTED = f"""
WITH {LOANS_AND_CANDIDATES}
SELECT candidate_id, maker, {expand_template("@_score", LOAN_MEASURES)}
FROM ({fitted_scores_sql("sides", LOAN_MEASURES, "maker IS NULL")}) WHERE maker IS NOT NULL"""

GAUSS_ROUND_TRIP = f"""
WITH {CLEAN_LOANS},
ranked AS (SELECT loan_id, {expand_template("@_rank AS @", LOAN_MEASURES)} FROM ({normal_scores_sql("clean_loans", LOAN_MEASURES)})),
placed AS (
    SELECT loan_id, field_name, CAST(2 * x AS BIGINT) * (n - 1) // (2 * (n + 1)) AS sorted_index
    FROM ({unpivot_sql("ranked", LOAN_MEASURES, "DOUBLE", "loan_id,")}), (SELECT count(*) AS n FROM clean_loans))
SELECT loan_id, {DECLARED_LOAN_VALUES}
FROM placed JOIN ({sorted_clipped_sql("clean_loans", LOAN_MEASURES)}) USING (field_name, sorted_index) GROUP BY loan_id"""

SCORE_CORRELATION = f"""
WITH {CLEAN_PAYMENTS},
scores AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, {expand_template("@_score AS @", PAYMENT_MEASURES)} FROM ({_PAYMENT_SCORES})),
cells AS ({unpivot_sql("scores", PAYMENT_MEASURES, "DOUBLE", "row_no,")})
SELECT a.field_name AS field_a, b.field_name AS field_b,
       CASE WHEN field_a = field_b THEN 1 WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) ELSE 0 END AS correlation
FROM cells a JOIN cells b USING (row_no) GROUP BY 1, 2"""

ROW_DELTAS = f"""
WITH {CLEAN_PAYMENTS}
SELECT payment_id, lag(payment_id) OVER sequence AS previous_id,
       {expand_template("@_score - lag(@_score) OVER sequence AS @_delta", PAYMENT_MEASURES)}
FROM ({_PAYMENT_SCORES}) WINDOW sequence AS (ORDER BY payment_id) QUALIFY previous_id IS NOT NULL"""

REFRESH_FITTED_COUNTS = f"""
WITH {CLEAN_PAYMENTS}
SELECT field_name, x AS field_value, count(*) FILTER (received_at < '2024-10-01') AS n_before, count(*) AS n_after,
       CAST(sum(count(*)) OVER (PARTITION BY field_name ORDER BY x) - count(*) AS BIGINT) AS n_below
FROM ({unpivot_sql("single_payments", ["amount", "fee", "units"], "DOUBLE", "received_at,")}) GROUP BY field_name, x"""

SAVED_TRANSFORMER_ROUND_TRIP = f"""
WITH {CLEAN_LOANS},
given AS (
    SELECT * REPLACE ({OPENED_SECONDS} AS opened_on) FROM loan_candidates, (SELECT count(*) AS total FROM clean_loans)),
fitted AS MATERIALIZED ({sorted_clipped_sql("clean_loans", LOAN_MEASURES)}),
runs AS (SELECT field_name, x, min(sorted_index) AS below, count(*) AS equal FROM fitted GROUP BY ALL),
ranked AS (
    SELECT candidate_id, cells.field_name,
           if(isfinite(cells.x), coalesce(2 * below + if(cells.x = runs.x, equal, 2 * equal), 0) + 1, NULL) AS doubled,
           doubled / 2 / (total + 1) AS share, doubled * (total - 1) // (2 * (total + 1)) AS sorted_index
    FROM ({unpivot_sql("given", LOAN_MEASURES, "DOUBLE", "candidate_id, total,")}) cells
    ASOF LEFT JOIN runs ON cells.field_name = runs.field_name AND cells.x >= runs.x)
SELECT candidate_id, {expand_template("max(score) FILTER (field_name = '@') AS @_score", LOAN_MEASURES)}, {DECLARED_LOAN_VALUES}
FROM (SELECT *, {normal_quantile_sql("share")} AS score FROM ranked) LEFT JOIN fitted USING (field_name, sorted_index)
GROUP BY candidate_id"""
