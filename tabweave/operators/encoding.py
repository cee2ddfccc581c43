"""Encode rows as feature vectors for a network, and decode its output blocks into categorical levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    assert_true,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    posexplode,
    when,
    xxhash64,
)

from tabweave.functions.columns import col, texts
from tabweave.functions.draws import add_gumbel_noise
from tabweave.functions.vectors import argmax, one_hot, shifted, assemble_vector
from tabweave.operators.margins import Margins


@dataclass(frozen=True)
class LevelBlocks:
    """The layout of a vector with one block per categorical field and one entry per level."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def from_margins(
        cls, margins: Margins, names: Sequence[str] | None = None
    ) -> LevelBlocks:
        """Collect the fitted levels in code order. They fit in memory, as the network already has weights for each."""
        names = margins.spec.categorical.names if names is None else list(names)
        levels: dict[str, list[str]] = {name: [] for name in names}
        if names:
            fitted_df = margins.table.frame.filter(
                F.col("field_name").isin(names) & (F.col("n_rows") > 0)
            )
            for _, name, text in sorted(
                fitted_df.select("code", "field_name", "level_text").collect()
            ):
                levels[name].append(text)
        return cls(levels)

    @property
    def sizes(self) -> list[int]:
        """The length of each block."""
        return [len(levels) for levels in self.levels.values()]

    @property
    def width(self) -> int:
        """The length of the whole vector."""
        return sum(self.sizes)

    def block(self, vector: Column, name: str) -> Column:
        """Return the slice of ``vector`` for the given field."""
        index = list(self.levels).index(name)
        return F.slice(vector, sum(self.sizes[:index]) + 1, self.sizes[index])

    def code(self, name: str, value: Column) -> Column:
        """Return the code of ``value``, or null if it is not a known level of the field."""
        return (
            nullif(
                array_position(texts(self.levels[name]), value.cast("string")), lit(0)
            )
            - 1
        ).cast("int")

    def level(self, name: str, code: Column) -> Column:
        """Return the level for ``code`` as a string."""
        return get(texts(self.levels[name]), code.cast("int"))

    def one_hot(self) -> Column:
        """One-hot encode the fields' code columns into a single ``array<int>``."""
        return _one_hot_blocks(dict(zip(self.levels, self.sizes, strict=True)))

    def likeliest(self, logits: Column, name: str) -> Column:
        """Return the level with the highest logit in the field's block."""
        return self.level(name, argmax(self.block(logits, name)))

    def drawn(self, logits: Column, name: str, random_bits: Column) -> Column:
        """Sample a level from the softmax of the field's block, using the Gumbel-max trick."""
        block = self.block(logits, name)
        noisy_logits = add_gumbel_noise(
            shifted(block, array_max(block)), xxhash64(random_bits, lit(name))
        )
        return self.level(name, argmax(noisy_logits))


class RowEncoder:
    """Encodes a row as its continuous fields' normal scores followed by one-hot blocks.

    Codes are looked up with joins and only block sizes are collected, so fields can have any cardinality.
    """

    def __init__(self, margins: Margins) -> None:
        self.margins = margins
        self.sizes = {
            name: margins.n_levels(name) for name in margins.spec.categorical.names
        }

    def encode(
        self, df: DataFrame, keep_cols: Sequence[str], seen: bool = False
    ) -> DataFrame:
        """Return ``keep_cols`` and the ``encoded`` feature vector. For ``seen``, see :meth:`Margins.ranks`."""
        numeric_df = self.margins.codes(self.margins.transform(df, seen))
        blocks = _one_hot_blocks(self.sizes).cast("array<double>")
        encoded = concat(assemble_vector(self.margins.spec.continuous.names), blocks)
        return numeric_df.select(*map(col, keep_cols), encoded.alias("encoded"))

    def encode_levels(
        self, df: DataFrame, keep_cols: Sequence[str], strict: bool = False
    ) -> DataFrame:
        """Return ``keep_cols``, a ``<field>_code`` for each categorical field, ``one_hot`` and ``n_unseen``.

        A null or unseen level gets a null code and an all-zero block. With ``strict``, an unseen level
        fails the job instead.
        """
        names = list(self.sizes)
        n_non_null = sum((col(name).isNotNull().cast("int") for name in names), lit(0))
        coded_df = self.margins.codes(df.withColumn("_given", n_non_null))
        coded_df = coded_df.withColumn("n_unseen", F.col("_given") - n_non_null)
        if strict:
            message = concat_ws(
                " ",
                lit("unseen level in row"),
                *(col(name).cast("string") for name in keep_cols),
            )
            coded_df = coded_df.filter(
                assert_true(F.col("n_unseen") == 0, message).isNull()
            )
        codes = [col(name).cast("int").alias(f"{name}_code") for name in names]
        return coded_df.select(
            *map(col, keep_cols),
            *codes,
            _one_hot_blocks(self.sizes).alias("one_hot"),
            "n_unseen",
        )

    def layout(self) -> DataFrame:
        """Return the ``field_name`` and ``level_text`` (null for a score) of each ``position`` in an encoded row."""
        margins_df = self.margins.table.frame
        score_cols = self.margins.spec.continuous.names
        offsets = zip(
            self.sizes,
            accumulate(self.sizes.values(), initial=len(score_cols)),
            strict=False,
        )
        offset = coalesce(
            *(when(F.col("field_name") == name, start) for name, start in offsets),
            lit(None),
        )
        levels_df = margins_df.filter("n_rows > 0").select(
            (offset + F.col("code")).cast("int"), "field_name", "level_text"
        )
        scores_df = margins_df.sparkSession.range(1).select(
            posexplode(texts(score_cols)), lit(None).cast("string")
        )
        return (
            scores_df.union(levels_df)
            .toDF("position", "field_name", "level_text")
            .filter("position IS NOT NULL")
        )


def _one_hot_blocks(sizes: Mapping[str, int]) -> Column:
    blocks = [one_hot(col(name).cast("int"), size) for name, size in sizes.items()]
    return concat(array().cast("array<int>"), *blocks)
