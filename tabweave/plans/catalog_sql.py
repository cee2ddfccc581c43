"""Shared DuckDB SQL fragments for the single-node reference queries of the exact jobs.

These queries favour obvious correctness over performance: they sort whole columns and use
expensive joins. The tests compare the Spark job outputs against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from tabweave.functions.normal import normal_quantile_sql

PAYMENT_MEASURES = ("amount", "fee", "units", "paid_at")
LOAN_MEASURES = ("age", "income", "principal", "rate", "opened_on")
LOAN_LEVELS = ("product", "grade", "defaulted")


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Render ``template`` once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def seconds(column: str, fmt: str) -> str:
    """Build SQL that parses a string column to epoch seconds, or null unless it matches ``fmt`` exactly."""
    parsed = f"try_strptime({column}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {column} THEN epoch({parsed}) END"


def valid_vector_sql(vector: str, width: int) -> str:
    """Build a predicate that checks a list contains exactly ``width`` finite numbers."""
    return f"(len({vector}) = {width} AND len(list_filter({vector}, lambda entry: isfinite(entry))) = {width})"


def unpivot_sql(
    table: str, columns: Iterable[str], sql_type: str, id_columns: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` into ``field_name`` and ``x``, preceded by ``id_columns``."""
    return expand_template(
        f"SELECT {id_columns} '@' AS field_name, CAST(@ AS {sql_type}) AS x FROM {table}",
        columns,
        " UNION ALL ",
    )


def normal_scores_sql(
    table: str, columns: Iterable[str], partition_by: str = "1"
) -> str:
    """Build SQL that adds ``n_rows`` and each column's ``<name>_rank`` and ``<name>_score`` to ``table``."""
    ranks = expand_template(
        f"rank() OVER (PARTITION BY {partition_by} ORDER BY @)"
        f" + (count(*) OVER (PARTITION BY {partition_by}, @) - 1) / 2 AS @_rank",
        columns,
    )
    return f"""
        SELECT *, {expand_template(normal_quantile_sql("@_share") + " AS @_score", columns)}
        FROM (SELECT *, {expand_template("@_rank / (n_rows + 1) AS @_share", columns)}
              FROM (SELECT *, count(*) OVER (PARTITION BY {partition_by}) AS n_rows, {ranks} FROM {table}))"""


def fitted_scores_sql(table: str, columns: Iterable[str], fit_predicate: str) -> str:
    """Build SQL that adds a ``<name>_score`` per column, ranked against the rows matching ``fit_predicate``."""
    count = f"sum(CAST({fit_predicate} AS INT))"
    rank_fractions = expand_template(
        f"({count} OVER (ORDER BY @) - ({count} OVER (PARTITION BY @) - 1) / 2) / ({count} OVER () + 1) AS @_share",
        columns,
    )
    scores = expand_template(normal_quantile_sql("@_share") + " AS @_score", columns)
    return f"SELECT *, {scores} FROM (SELECT *, {rank_fractions} FROM {table})"


def distances(rows: str, keys: str) -> str:
    """Build SQL for ``n_a``, ``n_b``, ``wasserstein`` and ``ks`` per key, from values ``x`` split by ``is_a``."""
    return f"""
        SELECT {keys}, CAST(sum(a) AS BIGINT) AS n_a, CAST(sum(b) AS BIGINT) AS n_b,
               sum(gap * width) AS wasserstein, max(gap) AS ks
        FROM (SELECT *, coalesce(lead(x) OVER upto - x, 0) AS width,
                     abs(sum(a) OVER upto / nullif(sum(a) OVER whole, 0)
                         - sum(b) OVER upto / nullif(sum(b) OVER whole, 0)) AS gap
              FROM (SELECT {keys}, x, count(*) FILTER (is_a) AS a, count(*) FILTER (NOT is_a) AS b
                    FROM ({rows}) GROUP BY ALL)
              WINDOW whole AS (PARTITION BY {keys}), upto AS (PARTITION BY {keys} ORDER BY x))
        GROUP BY ALL"""


def jensen_shannon_sql(rows: str, keys: str) -> str:
    """Build SQL for ``n_a``, ``n_b`` and ``jsd`` per key, from categories ``x`` split by ``is_a``."""
    return f"""
        SELECT {keys}, CAST(sum(a) AS BIGINT) AS n_a, CAST(sum(b) AS BIGINT) AS n_b,
               sum(CASE WHEN p = 0 THEN 0 ELSE p * ln(2 * p / (p + q)) END
                   + CASE WHEN q = 0 THEN 0 ELSE q * ln(2 * q / (p + q)) END) / 2 AS jsd
        FROM (SELECT *, a / nullif(sum(a) OVER whole, 0) AS p, b / nullif(sum(b) OVER whole, 0) AS q
              FROM (SELECT {keys}, x, count(*) FILTER (is_a) AS a, count(*) FILTER (NOT is_a) AS b
                    FROM ({rows}) GROUP BY ALL)
              WINDOW whole AS (PARTITION BY {keys}))
        GROUP BY ALL"""


def sorted_clipped_sql(table: str, columns: Iterable[str]) -> str:
    """Build SQL listing each value ``x`` of ``columns`` with ``sorted_index``, ``n``, the bounds and ``clipped``."""

    def quantile_sql(probability: str) -> str:
        position = f"{probability} * (n - 1)"
        low, high = (
            f"max(x) FILTER (sorted_index = {round_fn}({position})) OVER whole"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * ({position} - floor({position}))"

    return f"""
        SELECT *, least(greatest(x, lower_bound), upper_bound) AS clipped
        FROM (SELECT *, {quantile_sql("25e-4")} AS lower_bound, {quantile_sql("9975e-4")} AS upper_bound
              FROM (SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY x) - 1 AS sorted_index,
                           count(*) OVER (PARTITION BY field_name) AS n
                    FROM ({unpivot_sql(table, columns, "DOUBLE")}))
              WINDOW whole AS (PARTITION BY field_name))"""


PAID_SECONDS = seconds("paid_at", "%Y/%m/%d %H:%M")
OPENED_SECONDS = seconds("opened_on", "%Y-%m-%d")

# In the clean tables, datetime columns hold epoch seconds.
CLEAN_PAYMENTS = f"""clean_payments AS (
    SELECT * REPLACE ({PAID_SECONDS} AS paid_at) FROM payments
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount) AND isfinite(fee) AND {PAID_SECONDS} IS NOT NULL),
    single_payments AS (SELECT DISTINCT * FROM clean_payments)"""

_CLEAN_LOAN_TABLE = f"""
    SELECT * REPLACE ({OPENED_SECONDS} AS opened_on) FROM @
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(income) AND isfinite(principal) AND isfinite(rate)
      AND {OPENED_SECONDS} IS NOT NULL"""

CLEAN_LOANS = f"clean_loans AS ({expand_template(_CLEAN_LOAN_TABLE, ['loans'])})"
CLEAN_TRIALS = (
    f"clean_trials AS ({expand_template(_CLEAN_LOAN_TABLE, ['trial_candidates'])})"
)

# `sides` unions the loans (null maker) and candidates; `paired` replicates the loans for each maker.
LOANS_AND_CANDIDATES = f"""{CLEAN_LOANS},
    clean_candidates AS ({expand_template(_CLEAN_LOAN_TABLE, ["loan_candidates"])}),
    makers AS (SELECT maker, count(*) AS m FROM clean_candidates GROUP BY ALL),
    sides AS (SELECT * FROM clean_loans UNION ALL BY NAME SELECT * FROM clean_candidates),
    paired AS (SELECT clean_loans.*, maker, true AS is_a FROM clean_loans, makers
               UNION ALL BY NAME SELECT *, false AS is_a FROM clean_candidates)"""

# Pivot (field_name, clipped) rows into the continuous loan fields, in their declared types and formats.
DECLARED_LOAN_VALUES = """
    CAST(round_even(max(clipped) FILTER (field_name = 'age'), 0) AS BIGINT) AS age,
    round_even(max(clipped) FILTER (field_name = 'income') * 100, 0) / 100 AS income,
    round_even(max(clipped) FILTER (field_name = 'principal') * 100, 0) / 100 AS principal,
    round_even(max(clipped) FILTER (field_name = 'rate') * 1000, 0) / 1000 AS rate,
    strftime(DATE '1970-01-01' + CAST(floor(max(clipped) FILTER (field_name = 'opened_on') / 86400) AS INT),
             '%Y-%m-%d') AS opened_on"""

# One row per element of each valid logit vector, with its field, category and log-probability.
LOGIT_ENTRIES = f"""logit_levels AS (
    SELECT unnest(range(1, 14)) AS place,
           unnest(['auto', 'business', 'card', 'home', 'study', 'A', 'B', 'C', 'D', 'E', 'F', 'false', 'true']) AS x,
           CASE WHEN place <= 5 THEN 'product' WHEN place <= 11 THEN 'grade' ELSE 'defaulted' END AS field_name),
    logit_entries AS (
    SELECT *, shifted - ln(sum(exp(shifted)) OVER (PARTITION BY row_id, field_name)) AS log_p
    FROM (SELECT *, logits[place] - max(logits[place]) OVER (PARTITION BY row_id, field_name) AS shifted
          FROM autoencoder_rows, logit_levels WHERE {valid_vector_sql("logits", 13)}))"""

FEATURE_ROWS = f"""feature_rows AS MATERIALIZED (SELECT * FROM critic_rows WHERE {valid_vector_sql("features", 16)}),
    feature_cells AS (SELECT *, features[i + 1] AS x
           FROM feature_rows, (SELECT CAST(range AS INT) AS i FROM range(16)))"""

# Each run's validation checks in epoch order, with the early-stopping state after each. Requires WITH RECURSIVE.
VALIDATION_STATES = """checks AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
    FROM (SELECT * FROM validation_checks
           QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY entry_id DESC) = 1)),
    followed(run_id, step, epoch, misses, best_epoch, best) AS (
        SELECT DISTINCT run_id, CAST(0 AS BIGINT), 0, 0, CAST(NULL AS INT), 1e9 FROM checks
        UNION ALL
        SELECT run_id, step, epoch, if(better, 0, misses + 1), if(better, epoch, best_epoch), if(better, swd, best)
        FROM (SELECT c.*, f.misses, f.best_epoch, f.best,
               coalesce(isfinite(swd) AND swd < f.best - 1e-4, false) AS better
              FROM followed f JOIN checks c ON c.run_id = f.run_id AND c.step = f.step + 1 WHERE f.misses <= 20))"""
