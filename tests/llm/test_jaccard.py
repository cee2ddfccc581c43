"""Test the similarity join and connected components against brute force, and check the PartEnum signature guarantee."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabweave.llm import jaccard
from tabweave.llm.arrays import RaggedArray, mix, lengths_to_offsets
from tabweave.llm.components import connected_components
from tabweave.llm.jaccard import drop_near_duplicates, similarity_join
from tabweave.llm.partenum import PartEnum
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_words,
    create_documents_df,
)
from tests.support import LARGE_TABLE_CONF, count_size_estimate_digits, settings


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(texts, threshold_pct):
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        for w in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    labels = find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(i for edge in edges for i in edge)
    return [
        (i, len(shingles), labels[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    corpus = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "ÉTÉ",
        "été",
        "a\xa0b",
        "a b",
        "x " * 900,
    ]
    boilerplate = generate_words(rng, 60)
    for length in (1, 5, 8, 9, 13, 14, 24, 50, 90, 150, 400):
        original = generate_words(rng, length)
        corpus += [
            " ".join(
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
            )
            for _ in range(14)
        ]
        corpus += [" ".join(original[:-1]), " ".join(boilerplate + original)]
    chain_words = generate_words(rng, 300)
    corpus += [
        " ".join(chain_words[start : start + 104]) for start in range(0, 190, 10)
    ]
    long_doc_words = generate_words(rng, 20_000)
    corpus += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:16_001]),
        *[" ".join(boilerplate)] * 90,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("scheme", "block_rows", "plan"),
    [(PartEnum(), 1024, {}), (PartEnum(60, cells=4, surplus=1), 4, LARGE_TABLE_CONF)],
)
def test_similarity_join_matches_brute_force(spark, texts, scheme, block_rows, plan):
    conflicting_cols_df = create_documents_df(spark, texts).withColumns(
        {name: lit(1) for name in ("size", "set", "first", "n_links")}
    )
    with settings(spark, plan):
        joined = similarity_join(
            conflicting_cols_df, scheme, block_rows=block_rows
        ).collect()
    assert sorted(map(tuple, joined)) == brute_force_clusters(texts, scheme.percent)


def test_two_stage_signature_shuffle_preserves_all_matches(spark, texts, monkeypatch):
    monkeypatch.setattr("tabweave.llm.screening._KEYS_PER_BUCKET", 700)
    monkeypatch.setattr("tabweave.llm.screening._DIRECT_BUCKETS", 12)
    monkeypatch.setattr(
        "tabweave.llm.jaccard.spread_scan", lambda df: df.repartition(5)
    )
    assert sorted(
        map(tuple, similarity_join(create_documents_df(spark, texts)).collect())
    ) == brute_force_clusters(texts, 80)


@pytest.mark.parametrize(("count_links", "n_changes"), [(True, 2), (False, 4)])
def test_large_cluster_matches_brute_force_with_few_comparisons(
    spark, monkeypatch, count_links, n_changes
):
    def make_variant(variant_id, n_edits):
        positions = rng.sample(range(len(original)), n_edits)
        return " ".join(
            f"new{variant_id}" if pos in positions else word
            for pos, word in enumerate(original)
        )

    def compare_tile_spy(tile, threshold_pct):
        blocks = tile["block"].to_pylist()
        n_pairs.add(
            blocks.count(tile["low"][0].as_py()) * blocks.count(tile["high"][0].as_py())
        )
        return compare_tile(tile, threshold_pct)

    rng = random.Random(3)
    compare_tile = jaccard._compare_tile
    n_pairs = spark.sparkContext.accumulator(0)
    # With 180 shingles, a four-edit variant and the original just meet the threshold, as do two two-edit variants.
    original = generate_words(rng, 184)
    variants = [
        make_variant(variant_id, n_edits)
        for variant_id, n_edits in enumerate([0, *[n_changes] * 600, *[3, 5, 6, 9] * 4])
    ]
    variants += variants[:30]
    rng.shuffle(variants)
    monkeypatch.setattr(jaccard, "_compare_tile", compare_tile_spy)
    joined = similarity_join(
        create_documents_df(spark, variants), block_rows=32, count_links=count_links
    ).collect()
    assert sorted(map(tuple, joined)) == [
        row if count_links else row[:3] for row in brute_force_clusters(variants, 80)
    ]
    assert 0 < n_pairs.value < 50 * len(variants)


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(50, 2, 1), PartEnum(95, 5, 1), PartEnum(100)]
)
def test_sets_at_threshold_share_guaranteed_number_of_signatures(scheme):
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 200), *rng.integers(200, 5000, 50)]:
        features = mix(rng.integers(1 << 62, size=union_size))
        n_differing = union_size * (100 - scheme.percent) // 100
        offset = rng.choice([0, n_differing // 2])
        pair = [features[offset:], features[: union_size - n_differing + offset]]
        signatures = scheme.sign(
            RaggedArray(
                lengths_to_offsets([len(feature_set) for feature_set in pair]),
                np.concatenate(pair),
            )
        )
        hashes = np.split(signatures.hashes.values, signatures.hashes.offsets[1:-1])
        band = signatures.band[:2].max()
        left, right = np.flatnonzero(signatures.band == band)
        assert (
            len(np.intersect1d(hashes[left], hashes[right]))
            >= scheme.fewest_shared(signatures)[[left, right]].max()
            >= 1
        )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (4, "a b c", 1),
        (4, "a b c", 1),
        (4, "z", 2),
        (7, "A B C", 3),
        (None, "a b c", 4),
    ]
    rows += [(8, None, 5), (9, "", 6)]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, component_id int")
    )
    assert deduped_df.columns == ["doc_id", "text", "component_id"]
    assert sorted(row.component_id for row in deduped_df.collect()) == [1, 4, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert similarity_join(create_documents_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
        (100, 500),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_plan_size_estimate_stays_bounded_across_connected_components_iterations(spark):
    components_df = connected_components(
        spark.range(12).selectExpr("id", "id + 1 AS next")
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 13), 0)
    assert count_size_estimate_digits(components_df) < 30
