"""Test that shards are balanced, row positions are contiguous, and resharding moves little data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tabweave.llm import sharding
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_words, create_documents_df


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(4000)]
    rows = list(
        enumerate(
            [
                *texts,
                *texts[:300],
                None,
                "",
                "é",
                *["one text, a third of all rows " * 4] * 2000,
            ]
        )
    )
    return spark.createDataFrame(
        [*rows, *rows[:5], (None, "a")], DOCUMENTS_SCHEMA
    ).withColumn("shard", lit("clashes"))


def compute_shard_skew(rows, n_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert set(shard_sizes) == set(range(n_shards))
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_shards_are_balanced_with_contiguous_positions_and_colocated_duplicates(
    documents, either_plan
):
    records = sharding.with_size_and_group(documents)
    slot_map = sharding.plan_shards(records, 8)
    rows = sharding.number_within_shards(
        sharding.assign_shards(records, slot_map)
    ).collect()
    assert len(rows) == documents.count() and all(
        row.size == len((row.text or "").encode()) + 1 for row in rows
    )
    assert compute_shard_skew(rows, 8) < 1.001
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.position for row in rows if row.shard == shard) == list(
            range(count)
        )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [n for n in shards_per_text.values() if n > 1] == [8]


def test_resharding_moves_little_data_and_keeps_old_versions_readable(
    spark, documents, tmp_path
):
    records = sharding.with_size_and_group(documents)
    map_dir = str(tmp_path)
    for n_shards in (8, 8, 9, 3):
        sharding.plan_shards(
            records, n_shards, sharding.SlotMap.load(spark, map_dir)
        ).save(spark, map_dir)
    slot_maps = [
        sharding.SlotMap.load(spark, map_dir, version) for version in (1, 2, 3, 4)
    ]
    initial, replanned, scaled_up, scaled_down = (
        sharding.assign_shards(records, slot_map).collect() for slot_map in slot_maps
    )

    def compute_moved_fraction(before, after):
        return sum(a.size for a, b in zip(before, after) if a.shard != b.shard) / sum(
            row.size for row in before
        )

    assert (
        compute_moved_fraction(initial, replanned) < 0.001
        and compute_moved_fraction(replanned, scaled_up) < 1 / 9 + 0.005
    )
    assert (
        compute_shard_skew(scaled_up, 9) < 1.01
        and compute_shard_skew(scaled_down, 3) < 1.01
    )
    with pytest.raises(FileExistsError):
        slot_maps[0].save(spark, map_dir)


def test_written_shards_contain_all_documents(spark, documents, tmp_path):
    sharding.write_shards(
        documents,
        sharding.plan_shards(sharding.with_size_and_group(documents), 3),
        f"{tmp_path}/shards",
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(written_df.select("doc_id", "text").collect()) == Counter(
        documents.select("doc_id", "text").collect()
    )


def test_slots_are_distributed_evenly_for_empty_input(spark):
    records = sharding.with_size_and_group(create_documents_df(spark, []))
    slot_map = sharding.plan_shards(records, 8)
    assert set(Counter(slot_map.shards).values()) == {512}
    assert (
        sharding.number_within_shards(
            sharding.assign_shards(records, slot_map)
        ).collect()
        == []
    )
