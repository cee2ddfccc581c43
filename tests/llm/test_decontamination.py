"""Test phrase and proximity search against a brute-force scan of every position."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tabweave.llm.decontamination import measure_contamination, drop_contaminated
from tabweave.llm.phrase_index import PhraseIndex, _Windows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_words,
    create_documents_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_contamination(text, items, width, slop):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for window in (
            item_words[i : i + width]
            for i in range(min(len(item_words), max(len(item_words) - width + 1, 1)))
        ):
            for start in (i for i, word in enumerate(words) if word == window[0]):
                positions = iter(
                    range(start, min(start + len(window) + slop, len(words)))
                )
                matches = [
                    next((pos for pos in positions if words[pos] == word), None)
                    for word in window
                ]
                if None not in matches:
                    hit_positions.update(range(start, matches[-1] + 1))
                    matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    phrases = [generate_words(rng, length) for length in (2, 9, 10, 11, 30, 30)]
    items = [(7 + i, ", ".join(words)) for i, words in enumerate(phrases)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "la " * 12),
        (None, "Über 9"),
        items[0],
        (7, "other words"),
    ]
    rows = [
        (100, None),
        (101, ""),
        (102, "LA-" * 40),
        (103, "über 9"),
        (None, "Über 9"),
        (None, "la"),
    ]
    rows += [
        (104, " ".join(phrases[2][:5])),
        (105, " ".join(phrases[2][5:])),
        *[(106, "other words")] * 2,
    ]
    rows += [(107, " ".join(generate_words(rng, 20_000) + phrases[4]))]
    for doc_id in range(80):
        leaked_words = apply_random_edits(
            rng, rng.choice(phrases)[rng.randint(0, 1) :], rng.randint(0, 3)
        ) + rng.choice([[], phrases[3]])
        rows.append(
            (
                doc_id,
                " ".join(generate_words(rng, rng.randint(0, 9)) + leaked_words).upper(),
            )
        )
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "segment", lit("clashes")
    )
    return (
        rows,
        items,
        documents,
        PhraseIndex.build(documents, f"{tmp_path_factory.mktemp('index')}/words", 2000),
    )


@pytest.mark.parametrize(("width", "slop"), [(10, 0), (10, 2), (3, 1), (1, 0)])
def test_contamination_matches_brute_force(spark, corpus, width, slop):
    rows, items, _, index = corpus
    actual = measure_contamination(
        index, spark.createDataFrame(items, ITEMS_SCHEMA), width, slop
    ).collect()
    expected = [
        (doc_id, *compute_expected_contamination(text, items, width, slop))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_search_results_are_independent_of_block_size(spark, corpus):
    _, items, _, index = corpus
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    assert set(index.search(benchmark, block_bytes=500).collect()) == set(
        index.search(benchmark).collect()
    )


def test_items_with_null_ids_are_distributed_across_blocks(spark, corpus, monkeypatch):
    block_sizes, original_init = [], _Windows.__init__

    def init_spy(windows, items, width):
        block_sizes.append(len(items))
        original_init(windows, items, width)

    monkeypatch.setattr(_Windows, "__init__", init_spy)
    benchmark = spark.range(60).selectExpr(
        "bigint(null) AS item_id", "concat('other words ', id) AS text"
    )
    corpus[3].search(benchmark, block_bytes=1200)
    assert sum(block_sizes) == 60 and max(block_sizes) < 35


def test_drops_only_contaminated_documents(spark, corpus, either_plan):
    rows, items, documents, index = corpus
    clean_df = drop_contaminated(
        documents, index, spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    contaminated_ids = {
        doc_id
        for doc_id, text in rows
        if compute_expected_contamination(text, items, 10, 0)[1]
    }
    assert clean_df.columns == documents.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        i for i, _ in rows if i not in contaminated_ids
    )


def test_empty_tables(spark, corpus, tmp_path):
    _, items, _, index = corpus
    assert {
        row.n_hit
        for row in measure_contamination(
            index, spark.createDataFrame([], ITEMS_SCHEMA)
        ).collect()
    } == {0}
    empty_index = PhraseIndex.build(create_documents_df(spark, []), f"{tmp_path}/index")
    assert (
        measure_contamination(
            empty_index, spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
