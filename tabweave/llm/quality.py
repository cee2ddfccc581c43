"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

The optimiser is FTRL-Proximal (McMahan et al., 2013). Spark partitions a bounded sample of labelled texts
into shards, trains on one shard per task, and averages the sparse weights by feature.
Scoring takes one sparse dot product per document and needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tabweave.llm.features import (
    SparseRows,
    count_features,
    build_examples,
    sqrt_normalise,
    sigmoid,
    join_texts,
)
from tabweave.llm.texts import (
    build_byte_class_table,
    hash_ngrams,
    hash_words,
    map_texts,
    text_bytes,
)
from tabweave.sources import files
from tabweave.workspace import stage

_HASH_BITS = 18
# Tokens are runs of letters and digits, or runs of other printable characters. Case is preserved.
_WORDS_AND_SYMBOLS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"[\x21-\x7e]")
# A text gets an indicator feature for each threshold its repeated n-gram ratio reaches; 0 acts as the bias term.
_REPETITION_THRESHOLDS = np.array([0.0, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
_N_FEATURES = (1 << _HASH_BITS) + len(_REPETITION_THRESHOLDS)


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters for the classifier.

    At most ``max_rows`` labelled documents are sampled by a hash of their id and split into shards of about
    ``shard_rows``. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    max_rows: int = 20_000
    shard_rows: int = 2_500
    epochs: int = 5
    alpha: float = 3.0
    beta: float = 0.3
    l1: float = 0.2
    l2: float = 0.02
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A linear model with one weight per hashed feature. It takes 2 MB regardless of corpus size."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
    ) -> QualityClassifier:
        """Train on the ``text`` of ``documents`` and the ``quality`` of ``labels``, joined on ``doc_id``.

        Labels other than 0 and 1, null ids and other columns are ignored. Labels are deduplicated, and a
        document with conflicting labels counts once per class. Without labels, every text scores 0.5.
        """
        valid_labels = labels.filter(col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        labelled = valid_labels.join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
        with_sample_key = labelled.withColumn(
            "draw", xxhash64("doc_id", lit(config.seed))
        )
        sample = stage(
            with_sample_key.orderBy("draw", "doc_id", "quality").limit(config.max_rows)
        )
        n_shards = max(1, math.ceil(sample.n_rows / config.shard_rows))

        shards = join_texts(sample, documents).withColumn(
            "shard", pmod("draw", lit(n_shards)).cast("int")
        )
        shard_weights = (
            shards.repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _train_shard(shard, config),
                "feature bigint, weight double",
            )
        )
        mean_weights = (
            shard_weights.groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
        weights = np.zeros(_N_FEATURES)
        weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
        return cls(weights)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is of good quality. Null is scored as an empty string."""
        weights = self.weights
        return map_texts(
            text,
            lambda texts: pa.array(sigmoid(_featurise(texts).dot(weights))),
            "double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new file."""
        files.write_bytes(spark, path, self.weights.astype("<f8").tobytes())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by :meth:`save`."""
        return cls(np.frombuffer(files.read_bytes(spark, path), "<f8"))


def _featurise(texts: pa.Array) -> SparseRows:
    """Extract hashed unigrams and bigrams, plus indicators for repetition, which no single n-gram captures."""
    words = hash_words(*text_bytes(texts), _WORDS_AND_SYMBOLS)
    counts = count_features([words, hash_ngrams(words, 2)], _HASH_BITS)
    n_ngrams = np.bincount(counts.rows, counts.values, counts.n_rows)
    repetition_ratio = (
        n_ngrams - np.bincount(counts.rows, minlength=counts.n_rows)
    ) / np.maximum(n_ngrams, 1)
    rows, threshold_idx = np.nonzero(
        repetition_ratio[:, None] >= _REPETITION_THRESHOLDS
    )
    return SparseRows(
        counts.n_rows,
        np.concatenate([counts.rows, rows]),
        np.concatenate([counts.features, (1 << _HASH_BITS) + threshold_idx]),
        np.concatenate([sqrt_normalise(counts).values, np.ones(len(rows))]),
    )


def _train_shard(shard: pa.Table, config: FtrlConfig) -> pa.Table:
    shard = shard.sort_by([("draw", "ascending"), ("quality", "ascending")])
    examples = build_examples(shard["text"], _featurise)
    labels = shard["quality"].to_numpy()
    z = np.zeros(_N_FEATURES)
    sq_grad_sums = np.zeros(_N_FEATURES)
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for row in rng.permutation(len(examples)):
            features, values = examples[row]
            active_z = z[features]
            active_sq_grad_sums = sq_grad_sums[features]
            grad_norms = np.sqrt(active_sq_grad_sums)
            weights = _ftrl_weights(active_z, grad_norms, config)
            gradient = (sigmoid(weights @ values) - labels[row]) * values
            active_sq_grad_sums += gradient**2
            z[features] = (
                active_z
                + gradient
                - (np.sqrt(active_sq_grad_sums) - grad_norms) / config.alpha * weights
            )
            sq_grad_sums[features] = active_sq_grad_sums
    weights = _ftrl_weights(z, np.sqrt(sq_grad_sums), config)
    nonzero_features = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_features, "weight": weights[nonzero_features]})


def _ftrl_weights(
    z: np.ndarray, grad_norms: np.ndarray, config: FtrlConfig
) -> np.ndarray:
    """Return the weights minimising the regularised loss so far: exactly 0 where the accumulator ``|z| <= l1``."""
    denominator = (config.beta + grad_norms) / config.alpha + config.l2
    return np.copysign(np.maximum(np.abs(z) - config.l1, 0), -z) / denominator
