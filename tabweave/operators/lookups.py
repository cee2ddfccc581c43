"""Lookup joins and row replication that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tabweave.functions.columns import col, hashable_columns
from tabweave.workspace import Staged, get_parallelism, stage, get_max_task_rows

_CHUNK_SIZE = 8192
_SAMPLES_PER_TASK = 200


def lookup_join(
    df: DataFrame,
    table: DataFrame | Staged,
    on: Sequence[str] | Mapping[str, Column],
    condition: Column | None = None,
    probes: DataFrame | None = None,
    how: str = "left",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``df`` using the ``on`` keys and an optional extra ``condition``.

    ``on`` lists columns present on both sides, or maps columns of ``table`` to expressions over ``df``.

    A table measured as small is broadcast if ``may_broadcast`` is set. Otherwise hot keys are salted
    across several tasks, and their lookup rows are replicated for each salt. Hot keys are detected by
    sampling ``df``, or ``probes`` if given as a cheaper source of the same keys. The estimate only
    affects how work is distributed, never the result.
    """
    key_exprs = on if isinstance(on, Mapping) else {name: col(name) for name in on}
    join_keys = {f"_key{i}": expr for i, expr in enumerate(key_exprs.values())}
    table = stage(table).view(
        lambda frame: frame.withColumnsRenamed(
            dict(zip(key_exprs, join_keys, strict=True))
        )
    )
    is_broadcast = may_broadcast and table.is_small
    right = table.frame.hint("broadcast" if is_broadcast else "merge")
    if (
        not is_broadcast
        and (
            hot_keys := _find_hot_keys(df if probes is None else probes, join_keys)
        ).n_rows
    ):
        # The row and its partition ID are stable across task retries; the partition ID spreads out duplicate rows.
        salt = pmod(F.hash(spark_partition_id(), *hashable_columns(df)), "_ways")
        df = (
            _with_salt_counts(df, join_keys, hot_keys)
            .withColumn("_salt", salt)
            .drop("_ways")
        )
        lookup_df = _with_salt_counts(
            table.frame, {name: F.col(name) for name in join_keys}, hot_keys
        )
        right = (
            lookup_df.withColumn("_way", F.expr("explode(sequence(0, _ways - 1))"))
            .drop("_ways")
            .hint("merge")
        )
        join_keys["_way"] = F.col("_salt")
    key_conditions = [col(name) == expr for name, expr in join_keys.items()]
    return df.join(
        right,
        reduce(
            and_, key_conditions if condition is None else [*key_conditions, condition]
        ),
        how,
    ).drop(*join_keys, "_salt")


def staged_lookup_join(df: DataFrame, table: Staged, on: Sequence[str]) -> DataFrame:
    """Run :func:`lookup_join` on an expensive ``df``, staging it so hot key detection does not recompute it."""
    return lookup_join(df if table.is_small else stage(df).frame, table, on)


def map_cells(
    df: DataFrame,
    cells: Sequence[Column],
    keep: Sequence[str],
    add_result: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a ``_results`` array with one element per expression in ``cells``, for any number of cells.

    The cells are exploded into rows of ``keep`` and ``_cell``, ``add_result`` adds ``_result``, and the
    results are collected and joined back by row ID. The IDs are staged so task retries cannot change them.
    With a single cell, the source row is carried through as a struct instead.
    """
    if len(cells) == 1:
        row_struct = struct(*map(col, df.columns)).alias("_whole")
        mapped = add_result(
            stage(df).frame.select(row_struct, *map(col, keep), cells[0].alias("_cell"))
        )
        return mapped.select("_whole.*", array("_result").alias("_results"))
    indexed = stage(df.withColumn("_row", monotonically_increasing_id())).frame
    mapped = add_result(
        indexed.select(
            "_row", *map(col, keep), posexplode(array(*cells)).alias("_place", "_cell")
        )
    )
    sorted_results = sort_array(collect_list(struct("_place", "_result")))["_result"]
    # A row's cells are spread across tasks, so partial aggregation before the shuffle would only sort and spill.
    by_row = (
        mapped.select("_row", "_place", "_result").repartition("_row").groupBy("_row")
    )
    return indexed.join(
        by_row.agg(sorted_results.alias("_results")).hint("merge"), "_row"
    )


def repeat_rows(df: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""

    def explode_range(start: str, length: str, step: int) -> Column:
        return F.expr(
            f"explode(sequence({start}, least({start} + {length}, _times) - 1, {step}L))"
        )

    chunks = (
        df.withColumn("_times", n_copies.cast("bigint"))
        .filter("_times > 0")
        .withColumn("_stretch", explode_range("0L", "_times", _CHUNK_SIZE**2))
        .withColumn(
            "_chunk", explode_range("_stretch", str(_CHUNK_SIZE**2), _CHUNK_SIZE)
        )
        .repartition(get_parallelism(df.sparkSession), *hashable_columns(df), "_chunk")
    )
    return chunks.withColumn(
        index_col, explode_range("_chunk", str(_CHUNK_SIZE), 1)
    ).drop("_times", "_stretch", "_chunk")


def build_range_index(
    runs: Staged,
    keep: Sequence[str | Column],
    start: str,
    length: str,
    block_width: str,
) -> Staged:
    """Index run-length encoded rows so that a range lookup can run as an equi-join.

    ``start``, ``length`` and ``block_width`` are SQL expressions. A run covers ``length`` positions from
    ``start`` and is emitted, with its ``_first`` and ``_last`` position, once per ``_block`` it overlaps.
    Using the mean run length as ``block_width`` at most doubles the row count and gives two runs per
    block on average, however skewed the run lengths are.
    """
    ranges = runs.frame.filter(f"{length} > 0").select(
        *keep,
        F.expr(f"{start} AS _first"),
        F.expr(f"{start} + {length} - 1 AS _last"),
        F.expr(f"{block_width} AS _width"),
    )
    if runs.n_rows <= get_max_task_rows(ranges.sparkSession):
        blocks = ranges.withColumn(
            "_block", F.expr("explode(sequence(_first div _width, _last div _width))")
        )
    else:
        replicated = repeat_rows(
            ranges, F.expr("_last div _width - _first div _width + 1"), "_block"
        )
        blocks = replicated.withColumn("_block", F.expr("_block + _first div _width"))
    return stage(blocks.drop("_width"))


def join_range_index(
    df: DataFrame, index: Staged, on: Mapping[str, Column], position: str
) -> DataFrame:
    """Join the :func:`build_range_index` run containing the SQL ``position``. ``on`` must include ``_block``."""
    in_range = F.expr(f"_first <= {position} AND {position} <= _last")
    return lookup_join(df, index, on, in_range).drop("_first", "_last")


def _find_hot_keys(df: DataFrame, join_keys: Mapping[str, Column]) -> Staged:
    """Return keys estimated to exceed the per-task row limit, as ``_hot<key>``, with their salt count ``_ways``."""
    max_task_rows = get_max_task_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_task_rows)
    sample = df.select(
        *(expr.alias(f"_hot{name}") for name, expr in join_keys.items())
    ).sample(fraction, seed=0)
    salt_count = F.expr(f"int(ceil(count(*) / {fraction * max_task_rows})) AS _ways")
    return stage(sample.groupBy(*sample.columns).agg(salt_count).filter("_ways > 1"))


def _with_salt_counts(
    df: DataFrame, join_keys: Mapping[str, Column], hot_keys: Staged
) -> DataFrame:
    keys_match = reduce(
        and_,
        (expr.eqNullSafe(F.col(f"_hot{name}")) for name, expr in join_keys.items()),
    )
    joined = df.join(hot_keys.for_join(), keys_match, "left")
    return joined.select(*map(col, df.columns), F.expr("coalesce(_ways, 1) AS _ways"))
