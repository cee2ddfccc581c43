"""Gaussian copula synthesizer: exact marginal distributions combined through a correlation matrix.

Fitting takes two aggregations with no iteration, and generation uses projections and joins. Prefer this
synthesizer for very large tables, high-cardinality categorical fields and per-group models.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    flatten,
    lit,
    sequence,
    transform,
)

from tabweave.functions.arrow import matrix_to_vectors, vectors_to_matrix
from tabweave.functions.columns import (
    add_codegen_barrier,
    col,
    evaluate_once,
    double_array_literal,
)
from tabweave.functions.draws import normal
from tabweave.functions.normal import (
    normal_density,
    with_normal_cdf,
    with_normal_quantile,
)
from tabweave.functions.vectors import assemble_vector
from tabweave.operators.lookups import staged_lookup_join, repeat_rows
from tabweave.operators.margins import (
    MANY_FIELDS,
    Margins,
    Position,
    with_cumulative_counts,
    lower_position,
    share_position,
    value_counts,
)
from tabweave.operators.moments import compute_moments
from tabweave.operators.sampling import sample_by_frequency
from tabweave.spec import TableSpec
from tabweave.synthesizers.base import (
    Source,
    Synthesizer,
    fitted_fields,
    encode_free_text,
)
from tabweave.workspace import stage


class CopulaSynthesizer(Synthesizer):
    """Models each field as a step function of a latent normal variable, with correlation between the variables."""

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        spec: TableSpec,
        by: Sequence[str] = (),
        joint_levels: bool = True,
    ) -> CopulaSynthesizer:
        """Fit a single model, or one model per ``by`` group using the same few Spark jobs.

        If ``joint_levels`` is true, categorical fields are included in the correlation matrix; otherwise they
        are sampled independently. String fields without a provider are sampled from their source values.
        """
        if set(by) & set(spec.names):
            raise ValueError(
                "a column cannot be both a group key and a generated field"
            )
        fields = fitted_fields(spec)
        source, staged = Source.clean(rows, spec, fields, by)
        staged, tables = encode_free_text(staged, fields)
        cumulative_df = with_cumulative_counts(
            value_counts(staged.frame, fields, by), by
        )
        margins = Margins(stage(_with_latent_means(cumulative_df)), fields, by)
        joint_fields = spec.modelled if joint_levels else spec.continuous
        settings = {"joint": joint_fields.names}
        width = len(joint_fields)
        if not joint_fields:
            return cls(source, margins, settings, {"factor": np.empty(0)}, tables)

        latent_df = margins.replace(
            staged.frame.select(*map(col, [*by, *joint_fields.names])),
            joint_fields,
            col("score"),
        )
        moments_df = compute_moments(
            latent_df, assemble_vector(joint_fields.names), width, by
        )
        covariance = transform(flatten("covariance"), lambda x: coalesce(x, lit(0.0)))
        if not by:
            factor = compute_cholesky_factors(
                np.array(moments_df.select(covariance).collect()[0]), width
            )[0]
            return cls(source, margins, settings, {"factor": factor}, tables)

        @arrow_udf("array<double>")
        def factorise(covariances: pa.Array) -> pa.Array:
            return matrix_to_vectors(
                compute_cholesky_factors(
                    vectors_to_matrix(covariances, width * width), width
                )
            )

        # Stage the covariances first: Spark cannot plan a Python UDF whose argument contains nested lambdas.
        covariance_df = stage(
            moments_df.select(*map(col, by), covariance.alias("_factor"))
        ).frame
        factors = stage(covariance_df.withColumn("_factor", factorise("_factor")))
        return cls(source, margins, settings, tables={**tables, "factors": factors})

    def generate_per_group(
        self, n_rows: int | None = None, temperature: float = 1.0, seed: int = 42
    ) -> DataFrame:
        """Generate ``n_rows`` rows per group (default: its source size) with the group key, ``row_no`` and fields."""
        group_sizes_df = self.margins.group_sizes()
        keys_df = repeat_rows(
            group_sizes_df, F.col("n_rows") if n_rows is None else lit(n_rows), "row_no"
        ).drop("n_rows")
        return self.fill(keys_df, [*self.margins.by, "row_no"], seed, temperature)

    def draw(self, rows: DataFrame) -> DataFrame:
        """Sample correlated noise. Temperature scales continuous scores but does not affect level frequencies."""
        joint_cols = self.settings["joint"]
        seed_col = F.col("_bits")
        if "factors" in self.tables:
            rows = staged_lookup_join(rows, self.tables["factors"], self.margins.by)
        correlate = (
            _correlate_in_numpy if len(joint_cols) > MANY_FIELDS else _correlate_in_sql
        )
        scaled_scores = {
            name: col(name) * col("_temperature") for name in self.spec.continuous.names
        }
        sampled_df = (
            correlate(rows, joint_cols, self.weights.get("factor"))
            .withColumns(scaled_scores)
            .drop("_factor")
        )
        categorical_cols = self.spec.categorical.names
        if set(categorical_cols) <= set(joint_cols):
            positions = {name: share_position(col(name)) for name in categorical_cols}
            return self.margins.values_at(
                with_normal_cdf(sampled_df, categorical_cols), positions
            )
        return sample_by_frequency(sampled_df, self.margins, categorical_cols, seed_col)

    def _position(self, probability: Column) -> Position:
        # lower_position never selects the last position, so a small group would lose its maximum value.
        return (
            share_position(probability)
            if self.margins.by
            else lower_position(probability)
        )


def compute_cholesky_factors(covariances: np.ndarray, width: int) -> np.ndarray:
    """Compute Cholesky factors of the latent correlation matrices from flattened covariances of the latent means.

    Ties attenuate correlation: the covariance of two fields' latent means is approximately the latent
    correlation times the product of their variances. Dividing by that product recovers the dependence
    that heavily tied and categorical fields would otherwise lose.
    """
    covariances = covariances.reshape(-1, width, width)
    variances = np.einsum("gii->gi", covariances)
    attenuation = variances[:, :, None] * variances[:, None, :]
    correlations = np.divide(
        covariances, attenuation, out=np.zeros_like(attenuation), where=attenuation > 0
    )
    # Round to remove floating-point differences caused by summation order.
    correlations = np.where(
        np.eye(width, dtype=bool), 1.0, correlations.clip(-1, 1).round(6)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    positive_definite = (
        eigenvectors * eigenvalues.clip(min=1e-4)[:, None, :]
    ) @ eigenvectors.transpose(0, 2, 1)
    factors = np.linalg.cholesky(positive_definite)
    return (factors / np.linalg.norm(factors, axis=2, keepdims=True)).reshape(
        -1, width * width
    )


def _correlate_in_sql(
    rows: DataFrame, names: Sequence[str], factor: np.ndarray | None
) -> DataFrame:
    """Add latent columns ``names`` by multiplying noise by ``factor``, or by each row's ``_factor`` if it is None."""
    noise_exprs = {f"_noise{i}": normal(col("_bits"), i) for i in range(len(names))}
    latent_exprs = {
        name: expr(
            " + ".join(
                f"get(_factor, {i * len(names) + j}) * _noise{j}" for j in range(i + 1)
            )
        )
        for i, name in enumerate(names)
    }
    rows = add_codegen_barrier(rows.withColumns(noise_exprs))
    if factor is not None:
        rows = rows.withColumn("_factor", double_array_literal(factor))
    return rows.withColumns(latent_exprs).drop(*noise_exprs)


def _correlate_in_numpy(
    rows: DataFrame, names: Sequence[str], factor: np.ndarray | None
) -> DataFrame:
    """Correlate the same noise as :func:`_correlate_in_sql` in NumPy, for matrices too large to expand in SQL."""
    width = len(names)

    @arrow_udf("array<double>")
    def apply_factors(noise: pa.Array, row_factors: pa.Array) -> pa.Array:
        factors = (
            vectors_to_matrix(row_factors, width * width) if factor is None else factor
        ).reshape(-1, width, width)
        return matrix_to_vectors(
            (factors @ vectors_to_matrix(noise, width)[:, :, None])[:, :, 0]
        )

    noise = transform(
        sequence(lit(0), lit(width - 1)), lambda i: normal(col("_bits"), i)
    )
    latent_vector = apply_factors(
        "_hidden", col("_factor") if factor is None else double_array_literal([])
    )
    latent_df = rows.withColumn("_hidden", evaluate_once(noise)).withColumn(
        "_hidden", latent_vector
    )
    return latent_df.withColumns(
        {name: expr(f"get(_hidden, {i})") for i, name in enumerate(names)}
    ).drop("_hidden")


def _with_latent_means(df: DataFrame) -> DataFrame:
    """Add ``score``, the mean of a standard normal truncated to each value's quantile interval."""
    # The upper bound is mirrored, which preserves its density by symmetry; the density is 0 at either infinity.
    for name, tail_count in (
        ("_from", "n_below"),
        ("_to", "n_total - n_below - n_rows"),
    ):
        df = with_normal_quantile(
            df, expr(f"greatest(({tail_count}) / n_total, 1e-300)"), name
        )
    density_diff = normal_density(col("_from")) - normal_density(col("_to"))
    return df.withColumn("score", density_diff * expr("n_total / n_rows")).drop(
        "_from", "_to"
    )
