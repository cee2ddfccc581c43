"""Helpers for generating small synthetic test corpora."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_words(
    rng: random.Random, count: int, syllables: str = "ba ko mi tu re sa lo ne di fu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def create_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
