"""DuckDB reference queries for the jobs in :mod:`tabweave.plans.encoding`."""

from tabweave.functions.normal import normal_quantile_sql
from tabweave.plans.catalog_sql import (
    CLEAN_LOANS,
    CLEAN_PAYMENTS,
    DECLARED_LOAN_VALUES,
    LOAN_LEVELS,
    LOAN_MEASURES,
    LOGIT_ENTRIES,
    expand_template,
    normal_scores_sql,
    sorted_clipped_sql,
    valid_vector_sql,
    unpivot_sql,
)

_FITTED_LEVELS = f"(SELECT {expand_template('list_sort(list(DISTINCT @)) AS @_levels', LOAN_LEVELS)} FROM clean_loans)"
_ONE_HOT = expand_template(
    "list_transform(@_levels, lambda known: CAST(known IS NOT DISTINCT FROM @ AS INT))",
    LOAN_LEVELS,
    " || ",
)


def _decoded(temperatures: list[float]) -> str:
    """Build SQL that maps each scaled score to the last sorted value whose normal quantile does not exceed it."""
    return f"""
        SELECT row_id, {DECLARED_LOAN_VALUES}
        FROM (SELECT row_id, unnest({list(LOAN_MEASURES)}) AS field_name, unnest(recon) * unnest({temperatures}) AS z
              FROM autoencoder_rows WHERE {valid_vector_sql("recon", 5)})
        ASOF JOIN (SELECT field_name, clipped,
                          CASE WHEN u = 0 THEN CAST('-inf' AS DOUBLE)
                               WHEN u = 1 THEN -({normal_quantile_sql("pow(2, -54)")})
                               ELSE {normal_quantile_sql("u")} END AS z
                   FROM (SELECT *, sorted_index / greatest(n - 1, 1) AS u
                         FROM ({sorted_clipped_sql("clean_loans", LOAN_MEASURES)}))) USING (field_name, z)
        GROUP BY row_id"""


CATEGORY_SHARES = f"""
WITH {CLEAN_PAYMENTS}
SELECT field_name, x AS level_text, row_number() OVER (PARTITION BY field_name ORDER BY x) - 1 AS code,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share,
              count(*) OVER (PARTITION BY field_name) AS n_levels
FROM ({unpivot_sql("clean_payments", ["channel", "sector", "abroad", "merchant_id"], "VARCHAR")}) GROUP BY field_name, x"""

ENCODE_TRAINING_MATRIX = f"""
WITH {CLEAN_LOANS}
SELECT loan_id, [{expand_template("@_score", LOAN_MEASURES)}] || CAST({_ONE_HOT} AS DOUBLE[]) AS encoded
FROM ({normal_scores_sql("clean_loans", LOAN_MEASURES)}), {_FITTED_LEVELS}"""

ENCODE_WITH_FITTED_LEVELS = f"""
WITH {CLEAN_LOANS}
SELECT candidate_id, {expand_template("list_position(@_levels, @) - 1 AS @_code", LOAN_LEVELS)}, {_ONE_HOT} AS one_hot,
       {expand_template("CAST(@ IS NOT NULL AND @_code IS NULL AS INT)", LOAN_LEVELS, " + ")} AS n_unseen
FROM loan_candidates, {_FITTED_LEVELS}"""

DECODE_MODEL_OUTPUTS = f"""
WITH {CLEAN_LOANS}, {LOGIT_ENTRIES},
likeliest AS (
    SELECT row_id, {expand_template("arg_min(x, place) FILTER (field_name = '@') AS @", LOAN_LEVELS)}
    FROM logit_entries WHERE shifted = 0 GROUP BY row_id)
SELECT * REPLACE (CAST(defaulted AS BOOLEAN) AS defaulted) FROM ({_decoded([1] * 5)}) JOIN likeliest USING (row_id)"""

DECODE_WITH_TEMPERATURES = f"WITH {CLEAN_LOANS} {_decoded([1, 1.5, 1.25, 0.5, 0.75])}"
