"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed words and byte trigrams.
A classifier that only separates French from Spanish can focus its weights on the features that distinguish
them. Spark trains each classifier in a separate task; prediction reads whole texts and needs no shuffle.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64

from tabweave.llm.arrays import RaggedArray, to_ragged
from tabweave.llm.features import (
    SparseRows,
    count_features,
    build_examples,
    sqrt_normalise,
    sigmoid,
    join_texts,
)
from tabweave.llm.texts import build_byte_class_table, hash_words, map_texts, text_bytes
from tabweave.sources import files
from tabweave.workspace import stage

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes of closely related languages. Any other code is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_HASH_BITS = 17
_LETTERS = build_byte_class_table(rb"[a-z\x80-\xff]")
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte_class else 0x20 for byte, byte_class in enumerate(_LETTERS)
)
# Spark applies a window's row limit before the shuffle only if the limit is at most 1,000.
_ROWS_PER_STRATUM = 500
# A text on an SVM's margin (decision value 1) gets a confidence of 0.98 from that classifier.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class SvmConfig:
    """SVM training hyperparameters.

    At most ``max_rows_per_language`` documents per language are used, sampled by a hash of their id.
    ``cost`` weights the hinge loss. Training stops once every dual variable is within ``tolerance`` of its optimum.
    """

    max_rows_per_language: int = 1_500
    cost: float = 1.0
    tolerance: float = 0.1
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A trained model: languages grouped by family, and a weight row per pair from :func:`_one_vs_one_pairs`."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        config: SvmConfig = SvmConfig(),
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``; ``doc_id`` is only used for sampling.

        Rows with a null id or language are dropped, duplicate rows count once and other columns are ignored.
        """
        sample = stage(_sample_ids(documents, config))
        family_by_lang = {
            lang: name for name, members in families.items() for lang in members
        }
        langs_by_family: dict[str, list[str]] = {}
        for lang in sorted(
            row.lang for row in sample.frame.select("lang").distinct().collect()
        ):
            langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
        class_pairs = _one_vs_one_pairs(list(langs_by_family.values()))
        weights = np.zeros((len(class_pairs), 1 << _HASH_BITS), np.float32)
        if class_pairs:
            label_rows = [
                (lang, classifier_id, label)
                for classifier_id, pair in enumerate(class_pairs)
                for label, members in zip((1, -1), pair, strict=True)
                for lang in members
            ]
            labels = documents.sparkSession.createDataFrame(
                pa.table(list(zip(*label_rows)), ["lang", "machine", "side"])
            )
            trained = (
                join_texts(sample, documents)
                .join(broadcast(labels), "lang")
                .withColumn("machine", col("machine").cast("int"))
                .repartitionById(len(class_pairs), "machine")
                .groupBy("machine")
                .applyInArrow(
                    lambda rows: _train_svm(rows, config),
                    "machine int, weights array<float>",
                )
                .toArrow()
            )
            weights[trained["machine"].to_numpy()] = to_ragged(
                trained["weights"]
            ).values.reshape(-1, 1 << _HASH_BITS)
        return cls(list(langs_by_family.values()), weights)

    def predict(self, text: Column) -> Column:
        """Return a struct with the predicted ``lang`` of the whole text and a confidence ``score`` from 0 to 1.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties resolve to the first code in alphabetical order.
        """
        predict_block = partial(_predict_block, self.families, self.weights)
        return map_texts(text, predict_block, "struct<lang: string, score: double>")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        np.save(buffer := io.BytesIO(), self.weights)
        files.write_bytes(spark, f"{folder}/weights.npy", buffer.getvalue())
        files.write_json(spark, f"{folder}/families.json", self.families)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageIdentifier:
        """Load a model written by :meth:`save`."""
        weights = np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/weights.npy")))
        return cls(files.read_json(spark, f"{folder}/families.json"), weights)


def _predict_block(
    families: Sequence[Sequence[str]], weights: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    langs = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores = np.zeros(len(texts))
    if families:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        matrix = _featurise(texts)
        classifiers = iter(weights)
        predicted_family, family_confidence = _predict_one_vs_one(
            matrix, len(families), classifiers
        )
        for family_index, members in enumerate(families):
            in_family = has_letter & (predicted_family == family_index)
            predicted_lang, confidence = _predict_one_vs_one(
                matrix.only(in_family), len(members), classifiers
            )
            langs[in_family] = np.array(members, object)[predicted_lang[in_family]]
            scores[in_family] = (family_confidence * confidence)[in_family]
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"]
    )


def _one_vs_one_pairs(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """List each classifier's positive and negative languages: family pairs first, then pairs within each family."""
    language_pairs = [
        ([first], [second])
        for members in families
        for first, second in combinations(members, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _predict_one_vs_one(
    matrix: SparseRows, n_classes: int, classifiers: Iterator[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the class with the largest minimum pairwise margin and the confidence for that margin."""
    min_margins = np.full((n_classes, matrix.n_rows), np.inf)
    for first, second in combinations(range(n_classes), 2):
        margins = matrix.dot(next(classifiers))
        min_margins[first] = np.minimum(min_margins[first], margins)
        min_margins[second] = np.minimum(min_margins[second], -margins)
    return min_margins.argmax(axis=0), sigmoid(
        _CONFIDENCE_SLOPE * min_margins.max(axis=0)
    )


def _sample_ids(documents: DataFrame, config: SvmConfig) -> DataFrame:
    n_strata = math.ceil(config.max_rows_per_language / _ROWS_PER_STRATUM)
    hashed = (
        documents.select("doc_id", "lang")
        .dropna()
        .withColumn("draw", xxhash64("doc_id", lit(config.seed)))
    )
    stratum_window = Window.partitionBy("lang", pmod("draw", lit(n_strata))).orderBy(
        "draw", "doc_id"
    )
    ranked = hashed.withColumn("place", row_number().over(stratum_window))
    return (
        ranked.filter(col("place") <= config.max_rows_per_language // n_strata)
        .drop("place")
        .distinct()
    )


def _featurise(texts: pa.Array) -> SparseRows:
    """Extract hashed word and byte trigram features from lowercased text, with non-letters replaced by spaces."""
    lower = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", lower, "  ", ""))
    data = data.translate(_NON_LETTERS_TO_SPACE)
    trigrams = np.ndarray(
        len(data), "<u4", b" " + data + b"  ", strides=(1,)
    ) & np.uint32(0xFFFFFF)
    trigrams *= np.uint32(0x9E3779B1)
    return sqrt_normalise(
        count_features(
            [hash_words(data, offsets, _LETTERS), RaggedArray(offsets, trigrams)],
            _HASH_BITS,
        )
    )


def _train_svm(rows: pa.Table, config: SvmConfig) -> pa.Table:
    """Train a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008)."""
    rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
    vectors = build_examples(rows["text"], _featurise)
    labels = rows["side"].to_pylist()
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(config.seed)
    largest_step = math.inf
    while largest_step > config.tolerance:
        largest_step = 0.0
        for row in rng.permutation(len(labels)).tolist():
            features, values = vectors[row]
            # Feature vectors have unit norm, so the optimal step equals the hinge slack.
            slack = 1.0 - labels[row] * float(weights.take(features) @ values)
            step = min(max(duals[row] + slack, 0.0), config.cost) - duals[row]
            if step:
                duals[row] += step
                weights[features] += step * labels[row] * values
                largest_step = max(largest_step, abs(step))
    return pa.table(
        {
            "machine": rows["machine"][:1],
            "weights": pa.array([weights], pa.list_(pa.float32())),
        }
    )
