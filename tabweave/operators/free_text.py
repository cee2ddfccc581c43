"""Replace free text with short hash keys, so that counting, sorting and sampling never shuffle the text itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, base64, explode, md5, unhex

from tabweave.functions.columns import col
from tabweave.operators.lookups import staged_lookup_join
from tabweave.workspace import Staged, stage

KEY_BYTES = 24


def hash_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Replace the values in ``text_cols`` with their 128-bit hashes."""
    return df.withColumns({name: _key(col(name)) for name in text_cols})


def build_text_lookup(df: DataFrame, text_cols: Sequence[str]) -> Staged:
    """Stage a lookup table of each distinct ``text`` in ``text_cols`` and its ``text_key``."""
    texts_df = df.select(explode(array(*map(col, text_cols))).alias("text")).distinct()
    return stage(texts_df.withColumn("text_key", _key(F.col("text"))))


def restore_text_columns(
    df: DataFrame, lookup: Staged, text_cols: Sequence[str]
) -> DataFrame:
    """Restore the text replaced by :func:`hash_text_columns`. Call this last, as it increases the row size."""
    for name in text_cols:
        column_lookup = Staged(
            lookup.frame.toDF("_text", name), lookup.n_rows, lookup.n_bytes
        )
        df = (
            staged_lookup_join(df, column_lookup, [name])
            .withColumn(name, F.col("_text"))
            .drop("_text")
        )
    return df


def _key(text: Column) -> Column:
    return base64(unhex(md5(text.cast("binary"))))
