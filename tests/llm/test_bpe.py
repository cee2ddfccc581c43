"""Test byte-pair encoding against tiktoken and a naive implementation, and the rank queue against a sort."""

import base64
import os
import random
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabweave.llm.bpe import BytePairCodec
from tabweave.llm.jobs import RANK_FILE
from tabweave.llm.rank_queue import RankQueue
from tests.llm.corpora import create_documents_df

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def codec(rank_file):
    return BytePairCodec.from_rank_file(rank_file)


@pytest.fixture(scope="module")
def expected(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text("''  \n\t\xa0\x1cstrevmldS1²!é世😀\0") | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, texts):
    ids = codec.encode_block(pa.array(texts))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert codec.decode_block(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken(codec, expected):
    code_points = (
        cp for cp in range(0, sys.maxunicode // 4, 7) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    assert codec.encode_block(pa.array([text])).to_pylist() == [expected(text)]


def test_very_long_pre_tokens(codec, expected):
    texts = [
        "a" * 50_001,
        " " * 20_000 + "x",
        "=-" * 9_000,
        "".join(random.Random(0).choices("etaoinsh", k=60_000)),
    ]
    assert codec.encode_block(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(4))
def test_merges_lowest_rank_first_and_leftmost_on_ties(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 45)

    def naive_encode(text):
        parts = [bytes([byte]) for byte in text.encode()]
        while pairs := [
            (tokens.index(a + b), i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in tokens
        ]:
            rank, pos = min(pairs)
            parts[pos : pos + 2] = [tokens[rank]]
        return [tokens.index(part) for part in parts]

    texts = ["".join(rng.choices("ab", k=rng.randint(6, 30))) for _ in range(60)]
    assert BytePairCodec(tokens).encode_block(pa.array(texts)).to_pylist() == list(
        map(naive_encode, texts)
    )


def test_rank_queue_pops_buckets_in_rank_order():
    ranks = np.random.default_rng(0).choice(
        [0, 63, 64, 4095, 4096, 299_999, 300_000], 200
    )
    queue, popped = RankQueue(300_000), []
    queue.push(ranks[:50], np.arange(50))
    queue.push(ranks[50:], np.arange(50, 200))
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in positions]
    assert popped == sorted(
        (rank, position) for position, rank in enumerate(ranks) if rank < 300_000
    )


def test_column_api_handles_null_empty_duplicate_and_special_token_texts(
    spark, codec, expected
):
    texts = [None, "", "It's <|endoftext|>", "It's <|endoftext|>", "word " * 100_000]
    ids = codec.encode(col("text"))
    rows = (
        create_documents_df(spark, texts)
        .select(ids, codec.decode(ids), codec.round_trip(col("text")))
        .collect()
    )
    expected_rows = [(expected(text or ""), (text or "").encode()) for text in texts]
    assert [row[:2] for row in rows] == [tuple(row[2]) for row in rows] == expected_rows
    assert create_documents_df(spark, []).select(ids).collect() == []


def test_unknown_ids_decode_to_null(spark, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None],), ([-1],), ([50_256],), ([64],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(codec.decode(col("ids"))).collect()] == [
        b"",
        None,
        None,
        None,
        b"a",
    ]
