"""DuckDB SQL for the exact jobs in :mod:`tabweave.plans.release`."""

from tabweave.plans.catalog_sql import (
    CLEAN_LOANS,
    CLEAN_TRIALS,
    LOAN_LEVELS,
    LOAN_MEASURES,
    OPENED_SECONDS,
    expand_template,
    fitted_scores_sql,
)

_LOANS_AND_TRIALS = (
    "(SELECT * FROM clean_loans UNION ALL BY NAME SELECT * FROM clean_trials)"
)
_SQUARED_SCORE_DISTANCE = expand_template(
    "(c.@_score - l.@_score) * (c.@_score - l.@_score)", LOAN_MEASURES, " + "
)

CLOSEST_REAL_LOAN = f"""
WITH {CLEAN_LOANS}, {CLEAN_TRIALS},
scored AS MATERIALIZED ({fitted_scores_sql(_LOANS_AND_TRIALS, LOAN_MEASURES, "maker IS NULL")}),
pairs AS (
    SELECT c.candidate_id, c.maker, l.loan_id,
           {_SQUARED_SCORE_DISTANCE} + {expand_template("if(c.@ = l.@, 0, 2)", LOAN_LEVELS, " + ")} AS square
    FROM scored c, scored l WHERE c.maker IS NOT NULL AND l.maker IS NULL)
SELECT candidate_id, maker, min({{'square': square, 'id': loan_id}}).id AS loan_id, sqrt(min(square)) AS distance,
       sqrt(min(square, 2)[2]) AS second_distance
FROM pairs GROUP BY candidate_id, maker"""

RELEASE_SYNTHETIC_ROWS = f"""
WITH {CLEAN_LOANS},
delivered AS (
    {expand_template("SELECT '@' AS source_table, * FROM @", ["loan_candidates", "trial_candidates"], " UNION ALL ")}),
dated AS (SELECT * REPLACE ({OPENED_SECONDS} AS opened_on) FROM delivered),
all_loans AS (SELECT * REPLACE ({OPENED_SECONDS} AS opened_on) FROM loans),
faults AS (
    SELECT *,
        CASE {expand_template("WHEN isfinite(@) IS NOT TRUE THEN '@'", LOAN_MEASURES, " ")}
             {expand_template("WHEN @ IS NULL THEN '@'", LOAN_LEVELS, " ")} END AS missing,
        EXISTS (FROM all_loans l WHERE {expand_template("l.@ = dated.@", LOAN_MEASURES + LOAN_LEVELS, " AND ")}) AS is_copy,
        CASE {expand_template("WHEN @ NOT IN (SELECT @ FROM clean_loans) THEN '@'", LOAN_LEVELS, " ")} END AS unseen,
        CASE {expand_template("WHEN @ NOT BETWEEN @_low AND @_high THEN '@'", LOAN_MEASURES, " ")} END AS outside
    FROM dated, (SELECT {expand_template("min(@) AS @_low, max(@) AS @_high", LOAN_MEASURES)} FROM clean_loans))
SELECT source_table, candidate_id, maker,
       CASE WHEN missing IS NOT NULL THEN 'incomplete' WHEN is_copy THEN 'copied'
            WHEN unseen IS NOT NULL THEN 'unknown_level' WHEN outside IS NOT NULL THEN 'out_of_range'
            ELSE 'released' END AS status,
       coalesce(missing, if(is_copy, NULL, coalesce(unseen, outside))) AS field_name
FROM faults"""
