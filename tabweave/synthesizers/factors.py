"""Linear encoder and decoder for high-dimensional vectors, based on principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tabweave.functions.columns import col
from tabweave.functions.vectors import affine
from tabweave.operators.moments import compute_moments
from tabweave.sources import files


@dataclass(frozen=True)
class FactorModel:
    """PCA model: the affine subspace of a given dimension that minimises squared reconstruction error."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: str, width: int, n_factors: int
    ) -> FactorModel:
        """Fit from one distributed covariance aggregation, collecting only the ``width`` by ``width`` result."""
        if not 0 < n_factors <= width:
            raise ValueError(
                f"cannot find {n_factors} factors in vectors of width {width}"
            )
        moments = (
            compute_moments(df, col(vector_col), width)
            .select("mean", "covariance")
            .collect()
        )
        mean, covariance = (
            moments[0] if moments else (np.zeros(width), np.zeros((width, width)))
        )
        axes = np.linalg.eigh(np.nan_to_num(np.array(covariance, float)))[1].T[::-1][
            :n_factors
        ]
        # Eigenvector signs are arbitrary; make the largest-magnitude entry positive so refits are comparable.
        dominant_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(np.array(mean), axes * np.sign(dominant_loadings))

    def encode(self, vector_col: str) -> Column:
        """Project the vectors in ``vector_col`` onto the principal components."""
        return affine(vector_col, self.axes, -self.axes @ self.mean)

    def decode(self, factors_col: str) -> Column:
        """Reconstruct vectors from the factors in ``factors_col``."""
        return affine(factors_col, self.axes.T, self.mean)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_json(
            spark, path, {"mean": self.mean.tolist(), "axes": self.axes.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model."""
        return cls(
            **{
                name: np.array(values)
                for name, values in files.read_json(spark, path).items()
            }
        )
