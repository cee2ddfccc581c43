"""Test the language and quality classifiers on held-out texts. The languages and low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabweave.llm.language import LanguageIdentifier, SvmConfig
from tabweave.llm.quality import FtrlConfig, QualityClassifier
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_words, create_documents_df

LABELS_SCHEMA = "doc_id bigint, quality int"
# Closely related languages share most of their syllables.
SYLLABLES = {
    "da": "sk en er de og af øj",
    "nb": "sk en er de og av øy",
    "sv": "sk en ar de och av ä",
    "es": "la de que os ción ñ",
    "pt": "la de que os ção nh",
    "xx": "жи ко ма ну",
}


def values(spark, texts, column_fn):
    return [
        row[0]
        for row in create_documents_df(spark, texts)
        .select(column_fn(col("text")))
        .collect()
    ]


def generate_language_samples(rng, count):
    langs = rng.choices(list(SYLLABLES), k=count)
    return langs, [
        " ".join(generate_words(rng, rng.randint(15, 60), SYLLABLES[lang]))
        for lang in langs
    ]


@pytest.fixture(scope="module")
def identifier(spark, tmp_path_factory):
    langs, texts = generate_language_samples(random.Random(0), 600)
    rows = [
        *zip(range(600), texts, langs),
        (600, None, "da"),
        (601, "", "es"),
        (602, "la", None),
        (None, "la", "zz"),
    ]
    documents = spark.createDataFrame(
        rows + rows[:9], f"{DOCUMENTS_SCHEMA}, lang string"
    ).withColumn("side", lit(0))
    model_dir = f"{tmp_path_factory.mktemp('languages')}/model"
    LanguageIdentifier.fit(documents, config=SvmConfig(max_rows_per_language=80)).save(
        spark, model_dir
    )
    return LanguageIdentifier.load(spark, model_dir)


def test_distinguishes_closely_related_languages(spark, identifier):
    assert (
        identifier.families == [["da", "nb", "sv"], ["es", "pt"], ["xx"]]
        and len(identifier.weights) == 3 + 3 + 1
    )
    langs, texts = generate_language_samples(random.Random(1), 400)
    predictions = values(spark, [text.upper() for text in texts], identifier.predict)
    assert (
        np.mean(
            [prediction.lang == lang for prediction, lang in zip(predictions, langs)]
        )
        >= 0.98
    )
    assert all(0 < prediction.score <= 1 for prediction in predictions)


def test_language_prediction_uses_full_text_and_requires_a_letter(spark, identifier):
    rng = random.Random(2)
    mixed_text = " ".join(
        generate_words(rng, 5_000, SYLLABLES["sv"])
        + generate_words(rng, 200_000, SYLLABLES["pt"])
    )
    *non_alpha_preds, mixed_pred = values(
        spark, [None, "", " 12 ?! ½ 😀", mixed_text], identifier.predict
    )
    assert non_alpha_preds == [("und", 0.0)] * 3 and mixed_pred.lang == "pt"


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "la", "es")], ("es", 1.0))]
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    model = LanguageIdentifier.fit(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, lang string")
    )
    assert values(spark, ["word"], model.predict) == [expected]


def generate_quality_samples(rng, count):
    corruption_fns = [
        lambda w: " | ".join(w),
        lambda w: "!! ".join(w).upper(),
        lambda w: " ".join([w[0] * 3] * len(w)),
    ]
    labels = rng.choices([0, 1], [1, 3], k=count)
    return labels, [
        (" ".join if is_clean else rng.choice(corruption_fns))(generate_words(rng, 60))
        for is_clean in labels
    ]


def test_quality_classifier_is_accurate_and_independent_of_partitioning(
    spark, tmp_path
):
    labels, texts = generate_quality_samples(random.Random(0), 600)
    documents = create_documents_df(spark, [*texts, None, ""]).withColumn(
        "quality", lit(1)
    )
    edge_cases = [(0, labels[0]), (600, 0), (601, None), (None, 1), (9999, 0)]
    labels_df = spark.createDataFrame([*enumerate(labels), *edge_cases], LABELS_SCHEMA)
    config = FtrlConfig(max_rows=500, shard_rows=200)
    QualityClassifier.fit(documents, labels_df, config).save(
        spark, f"{tmp_path}/weights"
    )
    model = QualityClassifier.load(spark, f"{tmp_path}/weights")
    refit_model = QualityClassifier.fit(
        documents.union(documents).repartition(7), labels_df, config
    )
    assert (
        np.allclose(model.weights, refit_model.weights)
        and np.mean(model.weights != 0) < 0.01
    )

    labels, texts = generate_quality_samples(random.Random(1), 300)
    *scores, null_score, empty_score, junk_suffix_score = values(
        spark, [*texts, None, "", texts[0] + " | x" * 300_000], model.score
    )
    assert np.mean((np.array(scores) >= 0.7) == labels) >= 0.98
    assert 0 <= null_score == empty_score <= 1 and junk_suffix_score < 0.5


def test_quality_score_is_one_half_without_training_labels(spark):
    model = QualityClassifier.fit(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert values(spark, ["word", None], model.score) == [0.5, 0.5]
