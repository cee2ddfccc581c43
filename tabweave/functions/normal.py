"""Standard normal PDF, CDF and quantile function as SQL expressions, since Spark has no built-ins for them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr

from tabweave.functions.columns import evaluate_once, quote

# Numerator and denominator coefficients for the quantile function, highest degree first (Wichura 1988, AS 241).
_CENTRAL_COEFFS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852545925,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)

# Numerator and denominator coefficients for the lower-tail probability, highest degree first (Hart 1968).
_TAIL_AREA_COEFFS = (
    (
        3.52624965998911e-02,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ),
    (
        8.83883476483184e-02,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ),
)

_SQRT_TWO_PI = math.sqrt(2 * math.pi)
_CDF_COLUMNS_PER_METHOD = 16


def normal_quantile_sql(u: str) -> str:
    """Build a self-contained SQL expression for the standard normal quantile of ``u``, portable to most engines."""
    return _quantile_sql(f"({u})", _quantile_argument_sql(f"({u})"))


def with_normal_quantile(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the standard normal quantile of ``probability``, which must be strictly between 0 and 1.

    The polynomial argument is computed in a separate non-nullable column. Inlining it would make
    the generated method too large for the JVM to JIT-compile.
    """
    prepared_df = df.withColumn("_u", probability).withColumn(
        "_x", expr(f"coalesce({_quantile_argument_sql('_u')}, 0e0)")
    )
    return prepared_df.withColumn(output_col, expr(_quantile_sql("_u", "_x"))).drop(
        "_u", "_x"
    )


def with_normal_cdf(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the z-scores in ``columns`` with their standard normal CDF values. A z-score of 0 gives exactly 0.5."""
    if len(columns) > _CDF_COLUMNS_PER_METHOD:
        # An array transform is slower per value, but its generated code does not grow with the column count.
        array_sql = f"transform(array({', '.join(map(quote, columns))}), z -> {_share('z', 'least(abs(z), 4e1)')})"
        cdf_df = df.withColumn("_shares", evaluate_once(expr(array_sql)))
        return cdf_df.withColumns(
            {name: expr(f"get(_shares, {i})") for i, name in enumerate(columns)}
        ).drop("_shares")
    abs_exprs, cdf_exprs = {}, {}
    for i, name in enumerate(columns):
        z, abs_z = quote(name), f"_size{i}"
        abs_exprs[abs_z] = expr(f"least(abs({z}), 4e1)")
        cdf_exprs[name] = expr(_share(z, abs_z))
    return df.withColumns(abs_exprs).withColumns(cdf_exprs).drop(*abs_exprs)


def normal_density(z: Column) -> Column:
    """Return the standard normal PDF at ``z``."""
    return exp(F.pow(z, 2) * -0.5) / _SQRT_TWO_PI


def _share(z: str, abs_z: str) -> str:
    return f"abs(double({z} > 0) - exp(-5e-1 * {abs_z} * {abs_z}) * {_rational_sql(_TAIL_AREA_COEFFS, abs_z)})"


def _piecewise_sql(u: str, central: str, tail: str, far_tail: str) -> str:
    return (
        f"CASE WHEN abs({u} - 5e-1) <= 425e-3 THEN {central}"
        f" WHEN least({u}, 1e0 - {u}) >= {math.exp(-25):.17e} THEN {tail} ELSE {far_tail} END"
    )


def _quantile_argument_sql(u: str) -> str:
    tail_arg = f"sqrt(-ln(least({u}, 1e0 - {u})))"
    return _piecewise_sql(
        u,
        f"180625e-6 - ({u} - 5e-1) * ({u} - 5e-1)",
        f"{tail_arg} - 16e-1",
        f"{tail_arg} - 5e0",
    )


def _quantile_sql(u: str, x: str) -> str:
    tail_exprs = (
        f"sign({u} - 5e-1) * {_rational_sql(coeffs, x)}"
        for coeffs in (_TAIL_COEFFS, _FAR_TAIL_COEFFS)
    )
    return _piecewise_sql(
        u, f"({u} - 5e-1) * {_rational_sql(_CENTRAL_COEFFS, x)}", *tail_exprs
    )


def _rational_sql(polynomials: Sequence[Sequence[float]], x: str) -> str:
    def horner(coefficients: Sequence[float]) -> str:
        sql = f"{coefficients[0]:.17e}"
        for coefficient in coefficients[1:]:
            sql = f"({sql} * {x} + {coefficient:.17e})"
        return sql

    return " / ".join(map(horner, polynomials))
