"""DuckDB SQL for the exact jobs in :mod:`tabweave.plans.preparation`."""

from tabweave.plans.catalog_sql import (
    CLEAN_LOANS,
    CLEAN_PAYMENTS,
    OPENED_SECONDS,
    PAID_SECONDS,
    expand_template,
)
from tabweave.plans.preparation import COMMON_DATETIME_FORMATS

_LEDGER_COLUMNS = ("revenue", "cost", "stock", "payroll", "debt", "margin")

# Unpivot both real tables to one row per cell, with its validation error, if any.
_CELLS = f"""cells AS (
    SELECT *, CASE WHEN x IS NULL THEN 'null'
                   WHEN field_name IN ('amount', 'fee', 'income', 'principal', 'rate')
                        AND NOT isfinite(TRY_CAST(x AS DOUBLE)) THEN 'non_finite'
                   WHEN field_name IN ('paid_at', 'opened_on') AND moment IS NULL THEN 'bad_date' END AS fault
    FROM (SELECT * FROM (SELECT 'payments' AS source_table, row_number() OVER () AS row_no, {PAID_SECONDS} AS moment,
                                CAST(COLUMNS(*) AS VARCHAR) FROM payments)
          UNPIVOT INCLUDE NULLS (x FOR field_name IN (COLUMNS(* EXCLUDE (source_table, row_no, moment))))
          UNION ALL
          SELECT * FROM (SELECT 'loans' AS source_table, row_number() OVER () AS row_no, {OPENED_SECONDS} AS moment,
                                CAST(COLUMNS(*) AS VARCHAR) FROM loans)
          UNPIVOT INCLUDE NULLS (x FOR field_name IN (COLUMNS(* EXCLUDE (source_table, row_no, moment))))))"""

INGEST_CSV_LINES = rf"""
WITH split AS (
    SELECT line_id, list_transform(string_split(line_text, ','),
                                   lambda piece: regexp_replace(trim(piece, ' '), '(?s)^"(.*)"$', '\1')) AS fields
    FROM csv_lines WHERE trim(line_text, ' ') != '' AND line_text != '{",".join(_LEDGER_COLUMNS)}'),
parsed AS (
    SELECT *, len(list_filter(fields, lambda f: f IN ('', 'NA', 'NaN', 'null'))) AS n_missing,
           list_transform(fields, lambda f: CASE
               WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END) AS numbers
    FROM split),
judged AS (
    SELECT *, CASE WHEN len(fields) != 6 OR list_count(numbers) + n_missing != 6 THEN 'malformed'
                   WHEN n_missing > 0 THEN 'incomplete' ELSE 'ok' END AS status
    FROM parsed)
SELECT line_id, status,
       {", ".join(f"if(status = 'malformed', NULL, numbers[{i}]) AS {name}" for i, name in enumerate(_LEDGER_COLUMNS, 1))}
FROM judged"""

VALIDATE_FIELD_SPECS = f"""
WITH {_CELLS},
gaps AS (
    SELECT source_table, field_name,
           count(*) FILTER (fault = 'null' OR fault = 'non_finite' AND isnan(TRY_CAST(x AS DOUBLE))) AS n
    FROM cells GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN data_type IN ('int', 'decimal') THEN 'num' WHEN data_type = 'datetime' THEN 'dt'
                   WHEN data_type IN ('categorical', 'boolean') THEN 'cat' WHEN data_type = 'string' THEN 'str'
              END AS field_role,
           CASE WHEN field_role IS NULL THEN 'unknown_type'
                WHEN n IS NULL THEN 'no_such_column'
                WHEN count(*) OVER (PARTITION BY spec_name, field_name) > 1 THEN 'repeated_field'
                WHEN field_role = 'dt'
                       AND coalesce(contains(regexp_replace(datetime_format, '%[YmdHMS]', '', 'g'), '%'), true)
                    THEN 'bad_format'
                ELSE 'ok' END AS status
    FROM field_specs LEFT JOIN gaps USING (source_table, field_name))
SELECT field_id, spec_name, field_name, field_role, status,
       CASE WHEN status = 'ok' THEN CAST(row_number() OVER (
           PARTITION BY spec_name, field_role, status ORDER BY field_no, field_id) - 1 AS INT) END AS role_index,
       CASE WHEN status != 'ok' THEN NULL WHEN data_type = 'int' THEN 0
            WHEN data_type = 'decimal' THEN coalesce(decimal_places, 2) END AS places,
       CASE WHEN status = 'ok' THEN n END AS n_missing
FROM judged"""

CLEAN_REAL_TABLE = f"""
WITH {CLEAN_PAYMENTS}
SELECT payment_id, paid_at, amount, fee, units, channel, sector, abroad, memo
FROM payments WHERE payment_id IN (SELECT payment_id FROM clean_payments)"""

MISSING_VALUE_REPORT = f"""
WITH {_CELLS}
SELECT source_table, field_name, count(*) AS n_rows,
       {expand_template("count(*) FILTER (fault = '@') AS n_@", ["null", "non_finite", "bad_date"])},
       count(fault) FILTER (n_faults = 1) AS n_sole_fault, count(*) FILTER (n_faults = 0) AS n_complete
FROM (SELECT *, count(fault) OVER (PARTITION BY source_table, row_no) AS n_faults FROM cells)
GROUP BY ALL"""

CSV_EXPORT_ROUND_TRIP = f"""
WITH {CLEAN_LOANS}
SELECT * FROM loans WHERE loan_id IN (SELECT loan_id FROM clean_loans)"""

DATETIME_SECONDS = f"""
SELECT payment_id, CAST({PAID_SECONDS} AS BIGINT) AS paid_seconds,
       CAST(floor(epoch(received_at)) AS BIGINT) AS received_seconds,
       {expand_template("strftime(make_timestamp(@_seconds * 1000000), '%Y-%m-%dT%H:%M:%S') AS @_text", ["paid", "received"])}
FROM payments"""

_FORMATTED = " UNION ALL ".join(
    f"SELECT payment_id, {format_no} AS format_no, strftime(moment, '{fmt}') AS paid_text,"
    f" CAST(epoch(strptime(paid_text, '{fmt}')) AS BIGINT) AS parsed_seconds FROM times"
    for format_no, fmt in enumerate(COMMON_DATETIME_FORMATS, 1)
)

DATETIME_FORMAT_ROUND_TRIP = f"""
WITH times AS (
    SELECT DISTINCT payment_id, make_timestamp(CAST({PAID_SECONDS} AS BIGINT) * 1000000) AS moment
    FROM payments WHERE moment IS NOT NULL)
{_FORMATTED}"""
