"""Exact marginal distributions of a table's fields, and mappings between values, ranks and normal scores.

The model is a single distributed table with one row per distinct value, so ties add no overhead and no
column is ever collected onto one node. Both the forward and inverse transforms are joins with that table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, greatest, lit, rint, stack, struct, when

from tabweave.functions.columns import add_codegen_barrier, col
from tabweave.functions.normal import with_normal_cdf, with_normal_quantile
from tabweave.functions.numeric import clip
from tabweave.operators.lookups import (
    join_range_index,
    build_range_index,
    lookup_join,
    staged_lookup_join,
    map_cells,
    repeat_rows,
)
from tabweave.operators.ordering import scan_ordered
from tabweave.spec import Field, TableSpec
from tabweave.workspace import (
    Staged,
    get_broadcast_threshold,
    run_concurrently,
    stage,
    stage_all,
)

# Lower and upper quantiles at which continuous output values are clipped.
LOWER_TAIL, UPPER_TAIL = 0.0025, 0.9975

# With up to this many fields, each low-cardinality one gets its own broadcast join. The rest share one narrow join.
MANY_FIELDS = 16

VALUE_KEY = ["field_name", "field_value", "level_text"]
MEAN_RANK = "n_below + (n_rows + 1) / 2"

Position = Callable[[Column], Column]
"""Maps the fitted row count to a 0-based sorted position."""

_MEAN_RUN_LENGTH = "(n_total + n_levels - 1) div n_levels"
_JOINS_PER_METHOD = 8
_SHARE_TOLERANCE = 1e-14
_MIN_SIZE_RATIO = 8
_RUNS_PER_SEGMENT = 256


def unpivot_fields(
    rows: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value: ``keep``, ``field_name``, and ``field_value`` or ``level_text``."""
    values = rows.select(
        *map(col, keep),
        *(f.model_value(rows).alias(f"_v{i}") for i, f in enumerate(spec)),
    )
    stack_args = [
        expr
        for i, field in enumerate(spec)
        for expr in _value_key(field, col(f"_v{i}"))
    ]
    stacked = stack(lit(len(spec)), *stack_args).alias(*VALUE_KEY)
    return values.select(*map(col, keep), stacked).filter(
        "field_value IS NOT NULL OR level_text IS NOT NULL"
    )


def value_counts(
    rows: DataFrame,
    spec: TableSpec,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``n_rows`` for each group, field and value. All fields share one pre-aggregated shuffle."""
    weighted = rows.withColumn("_weight", lit(1) if weight is None else weight)
    values = unpivot_fields(weighted, spec, [*by, "_weight"])
    return values.groupBy(*map(col, by), *VALUE_KEY).agg(
        F.expr("sum(_weight) AS n_rows")
    )


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n_below``, ``n_total``, ``code`` and ``n_levels`` to the result of :func:`value_counts`."""
    sums = {"rows": col("n_rows"), "levels": F.expr("int(n_rows > 0)")}
    renames = {
        "rows_before": "n_below",
        "rows_total": "n_total",
        "levels_before": "code",
        "levels_total": "n_levels",
    }
    return scan_ordered(
        counts, [*by, "field_name"], ["field_value", "level_text"], sums
    ).withColumnsRenamed(renames)


def with_scores(cumulative_counts: DataFrame) -> DataFrame:
    """Add each value's ``score``: the standard normal quantile of its mean rank divided by ``n + 1``."""
    return with_normal_quantile(
        cumulative_counts, F.expr(f"({MEAN_RANK}) / (n_total + 1)"), "score"
    )


class Margins:
    """The marginal distribution of each field, over a whole table or within each ``by`` group.

    ``table`` has the columns of :func:`value_counts` plus ``n_below``, ``code`` (the value's 0-based index),
    ``n_total``, ``n_levels`` and ``score``, computed over each field's values in ascending order (code point
    order for text). Methods that transform rows replace the field columns and leave other columns unchanged.
    """

    def __init__(self, table: Staged, spec: TableSpec, by: Sequence[str] = ()) -> None:
        self.table = table
        self.spec = spec
        self.by = list(by)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        spec: TableSpec,
        by: Sequence[str] = (),
        weight: Column | None = None,
    ) -> Margins:
        """Fit on rows with no missing values. Rows with ``weight`` 0 only mark their values as seen."""
        return cls.from_cumulated(
            with_cumulative_counts(value_counts(rows, spec, by, weight), by), spec, by
        )

    @classmethod
    def from_cumulated(
        cls, cumulative_counts: DataFrame, spec: TableSpec, by: Sequence[str] = ()
    ) -> Margins:
        """Build the model from the result of :func:`with_cumulative_counts`."""
        return cls(stage(with_scores(cumulative_counts)), spec, by)

    @property
    def n_rows(self) -> int:
        """The number of rows an ungrouped model was fitted on."""
        return max(
            (summary.n_total for summary in self._field_summaries.values()), default=0
        )

    def n_levels(self, name: str) -> int:
        """Return the number of distinct values of a field in an ungrouped model."""
        return self._field_summaries[name].n_levels

    def summary(self) -> DataFrame:
        """Return ``n_total``, ``n_levels`` and interpolated ``lower_bound`` and ``upper_bound`` per group and field."""

        def value_at_sql(position: str) -> str:
            return f"max(if({position} >= n_below AND {position} < n_below + n_rows, field_value, NULL))"

        def quantile_sql(share: float) -> str:
            position = f"{share}D * (n_total - 1)"
            low = value_at_sql(f"floor({position})")
            high = value_at_sql(f"ceil({position})")
            return f"{low} + ({high} - {low}) * ({position} - floor({position}))"

        grouped = self.table.frame.filter("n_rows > 0").groupBy(
            *map(col, self.by), "field_name", "n_total", "n_levels"
        )
        return grouped.agg(
            F.expr(f"{quantile_sql(LOWER_TAIL)} AS lower_bound"),
            F.expr(f"{quantile_sql(UPPER_TAIL)} AS upper_bound"),
        )

    def group_sizes(self) -> DataFrame:
        """Return the ``by`` columns and ``n_rows`` of each fitted group."""
        is_first = F.expr("code = 0 AND n_rows > 0") & (
            col("field_name") == self.spec.names[0]
        )
        return self.table.frame.filter(is_first).select(
            *map(col, self.by), F.expr("n_total AS n_rows")
        )

    def clipped(self) -> DataFrame:
        """Return the continuous rows of ``table`` with each field's bounds and the resulting ``clipped_value``."""
        values = self.table.frame.filter("field_value IS NOT NULL")
        with_bounds = lookup_join(
            values, self.summary().drop("n_total", "n_levels"), [*self.by, "field_name"]
        )
        return with_bounds.withColumn(
            "clipped_value",
            clip(col("field_value"), col("lower_bound"), col("upper_bound")),
        )

    def sorted_values(self) -> DataFrame:
        """Return every clipped continuous value with its 0-based ``sorted_index``. Ties get consecutive indexes."""
        keys = [*map(col, self.by), "field_name"]
        runs = self.clipped().select(*keys, "n_below", "n_rows", "clipped_value")
        return repeat_rows(runs, col("n_rows"), "tie").select(
            *keys,
            F.expr("n_below + tie AS sorted_index"),
            F.expr("clipped_value AS field_value"),
        )

    def ranks(self, rows: DataFrame, seen: bool = False) -> DataFrame:
        """Replace continuous values with their 1-based mean rank among the fitted values.

        An unseen value ranks between its neighbours. Set ``seen`` when there are no unseen values,
        as with the training data itself, to save a pass over ``rows``.
        """
        return (self if seen else self._covering(rows)).replace(
            rows, self.spec.continuous, F.expr(MEAN_RANK)
        )

    def transform(self, rows: DataFrame, seen: bool = False) -> DataFrame:
        """Replace continuous values with normal scores. For ``seen``, see :meth:`ranks`."""
        return (self if seen else self._covering(rows)).replace(
            rows, self.spec.continuous, col("score")
        )

    def inverse(self, scores: DataFrame, of_ranks: bool = False) -> DataFrame:
        """Map each normal score to the clipped value at position ``floor(cdf(score) * (n - 1))``, in its declared type.

        Set ``of_ranks`` if the scores may come from :meth:`transform`; see :func:`restored_position`.
        """
        names = self.spec.continuous.names
        position_fn = restored_position if of_ranks else lower_position
        return self.values_at(
            with_normal_cdf(scores, names),
            {name: position_fn(col(name)) for name in names},
        )

    def codes(self, rows: DataFrame) -> DataFrame:
        """Replace categorical values with their ordinal codes, or null for levels that were not fitted."""
        return self.replace(
            rows, self.spec.categorical, F.expr("if(n_rows > 0, code, NULL)")
        )

    def replace(
        self, rows: DataFrame, fields: TableSpec, replacement: Column
    ) -> DataFrame:
        """Replace each value of ``fields`` with ``replacement``, evaluated on the matching row of ``table``.

        ``rows`` is computed once and shuffled at most once, however many fields are too large to broadcast.
        """
        if not fields:
            return rows
        group_cols = [col(name) for name in self.by]
        projections = {
            field.name: [
                *group_cols,
                col(_value_column(field)).alias(field.name),
                replacement.alias(f"_new{i}"),
            ]
            for i, field in enumerate(fields)
        }
        broadcast_tables = _get_broadcast_tables(self.table, projections)
        joined = rows.withColumns(
            {field.name: field.model_value(rows) for field in fields}
        )
        for join_idx, (name, table) in enumerate(broadcast_tables.items()):
            joined = lookup_join(
                _maybe_break_codegen(joined, join_idx), table, [*self.by, name]
            )
        new_cols = {name: col(f"_new{i}") for i, name in enumerate(fields.names)}
        if large_fields := TableSpec(
            field for field in fields if field.name not in broadcast_tables
        ):
            lookup_cols = [
                *group_cols,
                struct(*VALUE_KEY).alias("_cell"),
                replacement.alias("_result"),
            ]
            lookup = self.table.view(
                lambda df: df.filter(col("field_name").isin(large_fields.names)).select(
                    *lookup_cols
                )
            )
            cells = [
                struct(*_value_key(field, col(field.name))) for field in large_fields
            ]
            joined = map_cells(
                joined,
                cells,
                self.by,
                lambda df: lookup_join(df, lookup, [*self.by, "_cell"]),
            )
            new_cols |= {
                name: F.expr(f"_results[{i}]")
                for i, name in enumerate(large_fields.names)
            }
        return joined.select(
            *(
                new_cols[name].alias(name) if name in new_cols else col(name)
                for name in rows.columns
            )
        )

    def values_at(
        self,
        rows: DataFrame,
        positions: Mapping[str, Position],
        at_most: float = math.inf,
    ) -> DataFrame:
        """Set each named field to its fitted value at a sorted position.

        Continuous values are clipped and converted to their declared type; all others are returned as text. As in
        :meth:`replace`, ``rows`` is computed once and all large fields share one join. If ``at_most``, an upper bound
        on the row count, is far below the number of fitted values, only the requested values are indexed.
        """
        if not positions:
            return rows
        if (
            not (self.by or self.table.is_small)
            and _MIN_SIZE_RATIO * at_most * len(positions) < self.table.n_rows
        ):
            rows = stage(rows).frame
            return self._reached_by(rows, positions).values_at(rows, positions)
        fields = self.spec.select(*positions)
        fields_by_idx = {self.spec.names.index(field.name): field for field in fields}
        with_stats, _ = run_concurrently(
            rows.sparkSession,
            lambda: self._with_summary(rows),
            lambda: self._small_indexes,
        )
        with_positions = with_stats.withColumns(
            {
                f"_at{i}": positions[field.name](col("_n"))
                for i, field in fields_by_idx.items()
            }
        )
        small_fields = {
            i: field
            for i, field in fields_by_idx.items()
            if field.name in self._small_indexes
        }
        joined = self._find_in_turn(with_positions, small_fields)
        if large_fields := {
            i: field for i, field in fields_by_idx.items() if i not in small_fields
        }:
            joined = self._find_together(joined, large_fields)

        clip_sql = "CASE WHEN _new{i} IS NOT NULL THEN least(greatest(_new{i}, _lower{i}), _upper{i}) END"
        clipped = {
            f.name: F.expr((clip_sql if f.is_continuous else "_new{i}").format(i=i))
            for i, f in fields_by_idx.items()
        }
        typed_cols = {
            field.name: field.declared_value(field.name).alias(field.name)
            for field in fields.continuous
        }
        output_names = dict.fromkeys([*rows.columns, *fields.names])
        return joined.withColumns(clipped).select(
            *(typed_cols.get(name, col(name)) for name in output_names)
        )

    def _reached_by(
        self, rows: DataFrame, positions: Mapping[str, Position]
    ) -> Margins:
        """Prune an ungrouped model to the values at the ``positions`` of ``rows``, plus its most frequent values.

        A run no longer than one segment starts in the same segment as any position it covers, or in the previous one.
        """
        segment_width = F.expr(f"{_RUNS_PER_SEGMENT} * ({_MEAN_RUN_LENGTH})")
        stack_args = []
        for name, position_fn in positions.items():
            stack_args += [
                lit(name),
                position_fn(col("_n")),
                F.expr(f"{self._field_summaries[name].width}L"),
            ]
        requested = self._with_summary(rows).select(
            stack(lit(len(positions)), *stack_args).alias("_name", "_at", "_run")
        )
        segment = f"_at div ({_RUNS_PER_SEGMENT} * _run)"
        probes = stage(
            requested.selectExpr(
                "_name", "_at", f"explode(array({segment}, {segment} - 1)) AS _stretch"
            )
        )
        in_run = F.expr(
            f"""field_name = _name AND n_below div ({_RUNS_PER_SEGMENT} * ({_MEAN_RUN_LENGTH})) = _stretch
            AND n_below <= _at AND _at < n_below + n_rows"""
        )
        short_runs = self.table.frame.filter(col("n_rows") <= segment_width)
        long_runs = self.table.frame.filter(col("n_rows") > segment_width)
        pruned = Margins(
            stage(
                short_runs.join(probes.for_join(), in_run, "left_semi").union(long_runs)
            ),
            self.spec,
        )
        pruned._field_summaries = self._field_summaries
        return pruned

    def _find_in_turn(self, df: DataFrame, fields: Mapping[int, Field]) -> DataFrame:
        """For each field index i, add the value at ``_at<i>`` as ``_new<i>``, using one broadcast join per field."""
        for join_idx, (i, field) in enumerate(fields.items()):
            on = {
                **{name: col(name) for name in self.by},
                "_block": F.expr(f"_at{i} div _width{i}"),
            }
            df = join_range_index(
                _maybe_break_codegen(df, join_idx),
                self._small_indexes[field.name],
                on,
                f"_at{i}",
            )
        return df

    def _find_together(self, df: DataFrame, fields: Mapping[int, Field]) -> DataFrame:
        """Look up values like :meth:`_find_in_turn`, using a single join for all fields."""
        cells = [
            struct(
                lit(field.name).alias("name"),
                F.expr(f"_at{i} AS at"),
                F.expr(f"_at{i} div _width{i} AS block"),
            )
            for i, field in fields.items()
        ]
        on = {name: col(name) for name in self.by}
        on |= {"field_name": F.expr("_cell.name"), "_block": F.expr("_cell.block")}
        index = self._index.view(
            lambda runs: runs.filter(
                col("field_name").isin([f.name for f in fields.values()])
            )
        )

        def add_result(cells_df: DataFrame) -> DataFrame:
            runs = join_range_index(cells_df, index, on, "_cell.at")
            return runs.withColumn("_result", struct("field_value", "level_text"))

        new_cols = {
            f"_new{i}": F.expr(f"_results[{k}].{_value_column(f)}")
            for k, (i, f) in enumerate(fields.items())
        }
        return map_cells(df, cells, self.by, add_result).withColumns(new_cols)

    def _covering(self, rows: DataFrame) -> Margins:
        """Return the same distribution with a zero-count entry for each unseen continuous value in ``rows``."""
        fields = self.spec.continuous
        if not fields:
            return self
        keys = [*map(col, self.by), *VALUE_KEY]
        fitted = self.table.frame.filter(col("field_name").isin(fields.names)).select(
            *keys, "n_rows"
        )
        combined = fitted.unionByName(
            unpivot_fields(rows, fields, self.by).withColumn("n_rows", lit(0))
        )
        counts = combined.groupBy(*keys).agg(F.expr("sum(n_rows) AS n_rows"))
        return Margins.from_cumulated(
            with_cumulative_counts(counts, self.by), fields, self.by
        )

    @cached_property
    def _index(self) -> Staged:
        return build_range_index(
            self.table,
            [*map(col, self.by), *VALUE_KEY],
            "n_below",
            "n_rows",
            _MEAN_RUN_LENGTH,
        )

    @cached_property
    def _small_indexes(self) -> dict[str, Staged]:
        keys = [*map(col, self.by), "_block", "_first", "_last"]
        projections = {
            f.name: [*keys, F.expr(f"{_value_column(f)} AS _new{i}")]
            for i, f in enumerate(self.spec)
        }
        return _get_broadcast_tables(self._index, projections)

    @cached_property
    def _field_summaries(self) -> dict[str, Row]:
        if self.by:
            raise ValueError(
                "a grouped model has a size per group; read them from its summary"
            )
        stats = {
            row.field_name: row
            for row in self.summary()
            .withColumn("width", F.expr(_MEAN_RUN_LENGTH))
            .collect()
        }
        empty_stats = Row(
            n_total=0, n_levels=0, width=1, lower_bound=None, upper_bound=None
        )
        return {name: stats.get(name, empty_stats) for name in self.spec.names}

    @cached_property
    def _group_summaries(self) -> Staged:
        stats = {
            "_width": F.expr(_MEAN_RUN_LENGTH),
            "_lower": col("lower_bound"),
            "_upper": col("upper_bound"),
        }
        agg_exprs = [
            F.max(when(col("field_name") == name, value)).alias(f"{prefix}{i}")
            for i, name in enumerate(self.spec.names)
            for prefix, value in stats.items()
        ]
        return stage(
            self.summary()
            .groupBy(*map(col, self.by))
            .agg(F.expr("max(n_total) AS _n"), *agg_exprs)
        )

    def _with_summary(self, rows: DataFrame) -> DataFrame:
        """Add ``_n`` and, for each field index i, its block ``_width<i>`` and bounds ``_lower<i>`` and ``_upper<i>``."""
        if self.by:
            return staged_lookup_join(rows, self._group_summaries, self.by)
        constants = {"_n": F.expr(f"{self.n_rows}L")}
        for i, summary in enumerate(self._field_summaries.values()):
            stats = {
                "_width": summary.width,
                "_lower": summary.lower_bound,
                "_upper": summary.upper_bound,
            }
            constants |= {f"{prefix}{i}": lit(value) for prefix, value in stats.items()}
        return rows.withColumns(constants)


def lower_position(share: Column) -> Position:
    """Return the sorted position of the ``share`` quantile, rounded down: ``floor(share * (n - 1))``."""
    return lambda n: floor(share * (n - 1))


def rank_position(rank: Column) -> Position:
    """Return the exact sorted position for a mean rank's score: ``floor(rank * (n - 1) / (n + 1))``.

    To avoid overflow in the product, this is computed as ``rank`` minus ``2 * rank / (n + 1)``, a term between 0 and 2.
    """
    return lambda n: floor(rank) - ceil(rank * 2 / (n + 1) - (rank - floor(rank)))


def restored_position(share: Column) -> Position:
    """Return :func:`lower_position`, snapping ``share`` to a mean rank's quantile when within rounding error of it.

    This maps a value's score back to the position given by exact arithmetic, never to the previous one.
    """

    def compute_position(n: Column) -> Column:
        rank = rint(share * (n + 1) * 2) / 2
        matches_rank = F.abs(share - rank / (n + 1)) <= _SHARE_TOLERANCE
        return when(matches_rank, rank_position(rank)(n)).otherwise(
            lower_position(share)(n)
        )

    return compute_position


def share_position(share: Column) -> Position:
    """Return the position of the ``share`` quantile. A uniform ``share`` samples fitted rows with equal probability."""
    return lambda n: greatest(ceil(share * n) - 1, lit(0))


def _value_column(field: Field) -> str:
    return "field_value" if field.is_continuous else "level_text"


def _value_key(field: Field, value: Column) -> list[Column]:
    """Build the ``VALUE_KEY`` columns for a model value of ``field``."""
    number, text = (
        (value, F.expr("string(NULL)"))
        if field.is_continuous
        else (F.expr("double(NULL)"), value)
    )
    return [
        lit(field.name).alias("field_name"),
        number.alias("field_value"),
        text.alias("level_text"),
    ]


def _maybe_break_codegen(rows: DataFrame, join_idx: int) -> DataFrame:
    return rows if join_idx % _JOINS_PER_METHOD else add_codegen_barrier(rows)


def _get_broadcast_tables(
    table: Staged, projections: Mapping[str, Sequence[Column | str]]
) -> dict[str, Staged]:
    """Return a projected table per broadcastable field. High-cardinality fields add no cost for the others."""
    spark = table.frame.sparkSession
    if len(projections) > MANY_FIELDS:
        return {}
    if not table.is_small:
        # Skip fields over the broadcast threshold even at 8 bytes per column, and stage the rest in one pass.
        row_counts = dict(table.frame.groupBy("field_name").count().collect())
        threshold = get_broadcast_threshold(spark)
        projections = {
            name: cols
            for name, cols in projections.items()
            if 8 * (1 + len(cols)) * row_counts.get(name, 0) <= threshold
        }
        if (
            len(projections) > 1
            and 2 * sum(row_counts.get(name, 0) for name in projections) < table.n_rows
        ):
            table = stage(table.frame.filter(col("field_name").isin(list(projections))))
    field_dfs = [
        table.frame.filter(col("field_name") == name).select(*cols)
        for name, cols in projections.items()
    ]
    staged = (
        [Staged(lookup, table.n_rows, table.n_bytes) for lookup in field_dfs]
        if table.is_small
        else stage_all(*field_dfs)
    )
    return {
        name: lookup
        for name, lookup in zip(projections, staged, strict=True)
        if lookup.is_small
    }
