"""DuckDB SQL for the exact jobs in :mod:`tabweave.plans.fidelity`."""

from tabweave.plans.catalog_sql import (
    FEATURE_ROWS,
    LOAN_LEVELS,
    LOAN_MEASURES,
    LOANS_AND_CANDIDATES,
    distances,
    expand_template,
    fitted_scores_sql,
    jensen_shannon_sql,
    valid_vector_sql,
    unpivot_sql,
)

_ALIGNED = f"""aligned AS (
    SELECT maker, field_name, x AS level_text, m, count(*) FILTER (is_a) AS n_real,
           count(*) FILTER (NOT is_a) AS n_synthetic,
           count(*) FILTER (is_a) / (SELECT count(*) FROM clean_loans) AS p,
                  count(*) OVER (PARTITION BY maker, field_name) AS k
    FROM ({unpivot_sql("paired", LOAN_LEVELS, "VARCHAR", "maker, is_a,")}) JOIN makers USING (maker)
    GROUP BY maker, field_name, x, m HAVING bool_or(is_a)),
    divergences AS (
    SELECT maker, field_name, count(*) AS n_levels, count(*) FILTER (n_synthetic = 0) AS n_absent,
           CASE WHEN min(n_synthetic) > 0 THEN avg(p * ln(p * m / nullif(n_synthetic, 0))) END AS kl,
           avg(p * ln(p * (m + k) / (n_synthetic + 1))) AS smoothed_kl
    FROM aligned GROUP BY ALL)"""

# One row per maker and pair of score columns, with the synthetic (s) and real (r) statistics.
_SCORE_PAIRS = f"""scored AS (
    SELECT maker, [{expand_template("@_score", LOAN_MEASURES)}] AS scores
    FROM ({fitted_scores_sql("sides", LOAN_MEASURES, "maker IS NULL")})),
    pair_statistics AS (
    SELECT maker, i, j, count(*) AS n, avg(scores[i]) AS mean, covar_samp(scores[i], scores[j]) AS covariance,
           if(isfinite(corr(scores[i], scores[j])), corr(scores[i], scores[j]), 0) AS pearson,
           covar_pop(scores[i], scores[j]) / (stddev_samp(scores[i]) + 1e-6) / (stddev_samp(scores[j]) + 1e-6) AS damped
    FROM scored, range(1, 6) AS firsts(i), range(1, 6) AS seconds(j) GROUP BY ALL),
    score_pairs AS (
    SELECT s.maker, i, j, s, r FROM pair_statistics s JOIN pair_statistics r USING (i, j)
    WHERE s.maker IS NOT NULL AND r.maker IS NULL)"""


def _unit_directions(weights_expr: str, dim: int) -> str:
    return f"""(
        SELECT direction_id, list_transform(w, lambda entry: entry / sqrt(list_sum([v * v FOR v IN w]))) AS unit
        FROM (SELECT direction_id, {weights_expr} AS w FROM probe_directions)
        WHERE {valid_vector_sql("w", dim)} AND len(list_filter(w, lambda entry: entry != 0)) > 0)"""


FIDELITY_REPORT = f"""
WITH {LOANS_AND_CANDIDATES}
SELECT maker, field_name, n_a AS n_real, n_b AS n_synthetic, wasserstein, ks, jsd
FROM ({distances(unpivot_sql("paired", LOAN_MEASURES, "DOUBLE", "maker, is_a,"), "maker, field_name")}
      UNION ALL BY NAME
             {jensen_shannon_sql(unpivot_sql("paired", LOAN_LEVELS, "VARCHAR", "maker, is_a,"), "maker, field_name")})"""

SEGMENT_FIDELITY = f"""
WITH {LOANS_AND_CANDIDATES}
SELECT maker, product, field_name, n_a AS n_real, n_b AS n_synthetic, wasserstein, ks
FROM ({distances(unpivot_sql("paired", LOAN_MEASURES, "DOUBLE", "maker, product, is_a,"), "maker, product, field_name")})"""

ALIGNED_LEVEL_COUNTS = f"""
WITH {LOANS_AND_CANDIDATES}, {_ALIGNED}
SELECT maker, field_name, level_text, n_real, n_synthetic, p AS real_share, n_synthetic / m AS synthetic_share
FROM aligned"""

CATEGORY_KL = f"WITH {LOANS_AND_CANDIDATES}, {_ALIGNED} SELECT * FROM divergences"

CRAMERS_V_GAP = f"""
WITH {LOANS_AND_CANDIDATES},
levels AS ({unpivot_sql("paired", LOAN_LEVELS, "VARCHAR", "maker, is_a, coalesce(loan_id, candidate_id) AS id,")}),
observed AS (
    SELECT maker, is_a, l.field_name AS field_a, r.field_name AS field_b, l.x AS a, r.x AS b, count(*) AS n
    FROM levels l JOIN levels r USING (maker, is_a, id) WHERE l.field_name > r.field_name GROUP BY ALL),
expected AS (
    SELECT *, n_a * n_b / total AS e
    FROM (SELECT maker, is_a, field_a, field_b, a, sum(n) AS n_a FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT maker, is_a, field_a, field_b, b, sum(n) AS n_b FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT maker, is_a, field_a, field_b, sum(n) AS total FROM observed GROUP BY ALL)),
strengths AS (
    SELECT maker, is_a, field_a, field_b,
           sqrt(sum(pow(coalesce(n, 0) - e, 2) / e) / max(total)
                / nullif(least(count(DISTINCT a), count(DISTINCT b)) - 1, 0)) AS v
    FROM expected NATURAL LEFT JOIN observed GROUP BY ALL)
SELECT maker, field_a, field_b, max(v) FILTER (is_a) AS v_real, max(v) FILTER (NOT is_a) AS v_synthetic,
       abs(v_real - v_synthetic) AS gap
FROM strengths GROUP BY maker, field_a, field_b"""

COVARIANCE_GAP = f"""
WITH {LOANS_AND_CANDIDATES}, {_SCORE_PAIRS}
SELECT maker, max(s.n) AS n_synthetic, avg(pow(s.mean - r.mean, 2)) AS mean_gap,
       avg(pow(s.covariance - r.covariance, 2)) AS covariance_gap
FROM score_pairs WHERE i <= 4 AND j <= 4 GROUP BY maker"""

CORRELATION_GAP = f"""
WITH {LOANS_AND_CANDIDATES}, {_SCORE_PAIRS}
SELECT maker, max(s.n) AS n_synthetic, avg(gap) AS correlation_gap, max(gap) AS max_gap
FROM (SELECT *, abs(s.damped - if(i = j, 1, r.pearson)) AS gap FROM score_pairs) GROUP BY maker"""

SLICED_WASSERSTEIN = f"""
WITH {FEATURE_ROWS},
projections AS (
    SELECT direction_id, is_real AS is_a, list_dot_product(features, unit) AS x
    FROM feature_rows, {_unit_directions("weights", 16)})
SELECT direction_id, wasserstein AS distance, avg(wasserstein) OVER () AS swd
FROM ({distances("FROM projections", "direction_id")}) WHERE n_a > 0 AND n_b > 0"""

RANK_MAKERS = f"""
WITH {LOANS_AND_CANDIDATES}, {_ALIGNED}, {_SCORE_PAIRS},
projections AS (
    SELECT makers.maker, direction_id, scored.maker IS NULL AS is_a, list_dot_product(scores, unit) AS x
    FROM scored JOIN makers ON coalesce(scored.maker = makers.maker, true), {_unit_directions("weights[1:5]", 5)})
SELECT maker, swd, corr_gap, share_kl, 5 * swd + 10 * corr_gap + 2 * share_kl AS total,
       CAST(row_number() OVER (ORDER BY round(total, 11), maker) AS INT) AS place
FROM (SELECT maker, avg(wasserstein) AS swd FROM ({distances("FROM projections", "maker, direction_id")})
       GROUP BY maker)
JOIN (SELECT maker, avg(abs(s.pearson - r.pearson)) AS corr_gap FROM score_pairs GROUP BY maker) USING (maker)
JOIN (SELECT maker, sum(smoothed_kl) AS share_kl FROM divergences GROUP BY maker) USING (maker)"""

COPIED_ROWS = f"""
WITH {LOANS_AND_CANDIDATES}
SELECT maker, CAST(sum(made) AS BIGINT) AS n_synthetic, count(*) AS n_distinct,
       CAST(sum(if(known > 0, made, 0)) AS BIGINT) AS n_copied, count(*) FILTER (known = 1) AS n_exposed
FROM (SELECT maker, {expand_template("@", LOAN_MEASURES + LOAN_LEVELS)},
             count(*) FILTER (is_a) AS known, count(*) FILTER (NOT is_a) AS made
      FROM paired GROUP BY ALL)
WHERE made > 0 GROUP BY maker"""
