"""Shared synthesizer logic: input cleaning, conversion of scores to rows, and model persistence."""

from __future__ import annotations

import io
import json
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tabweave.functions.columns import col
from tabweave.functions.draws import row_seed, uniform
from tabweave.functions.normal import with_normal_cdf
from tabweave.functions.providers import generate_text
from tabweave.functions.vectors import assemble_vector
from tabweave.operators.cleaning import stage_complete_rows
from tabweave.operators.free_text import (
    KEY_BYTES,
    hash_text_columns,
    restore_text_columns,
    build_text_lookup,
)
from tabweave.operators.margins import Margins, Position, lower_position, share_position
from tabweave.operators.sampling import generate_row_numbers
from tabweave.sources import files
from tabweave.sources.tables import IncompleteModelError, load_staged, save_staged
from tabweave.spec import TableSpec
from tabweave.workspace import Staged

LOG = logging.getLogger(__name__)
MANIFEST = "model.json"

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Source:
    """Metadata about the source table a model was fitted on."""

    spec: TableSpec
    level_types: Mapping[str, str]
    row_counts: Mapping[str, int]

    @classmethod
    def clean(
        cls, df: DataFrame, spec: TableSpec, fields: TableSpec, keep_cols: Sequence[str]
    ) -> tuple[Source, Staged]:
        """Validate ``df`` against ``spec``, count and drop incomplete rows, and stage ``keep_cols`` and ``fields``."""
        staged, row_counts = stage_complete_rows(df, spec, fields, keep_cols)
        if staged.n_rows == 0:
            raise ValueError("the table has no complete row to learn from")
        LOG.info("rows read: %s", row_counts)
        level_types = {
            name: df.schema[name].dataType.simpleString()
            for name in spec.categorical.names
        }
        return cls(spec, level_types, row_counts), staged


@dataclass(frozen=True, eq=False)
class Synthesizer(ABC):
    """Base class for fitted models. Output is deterministic given the model, seed and row key.

    State that scales with the data stays distributed in ``margins`` and ``tables``. The size of ``settings``
    and ``weights`` depends on the spec, its levels and the configuration. ``records`` holds the training history.
    """

    source: Source
    margins: Margins
    settings: Mapping[str, Any] = field(default_factory=dict)
    weights: Weights = field(default_factory=dict)
    tables: Mapping[str, Staged] = field(default_factory=dict)
    records: Sequence[Mapping[str, Any]] = ()

    default_temperature: ClassVar[float] = 1.0

    @property
    def spec(self) -> TableSpec:
        """The declared fields, in output order."""
        return self.source.spec

    @property
    def n_fitted(self) -> int:
        """The number of complete rows in the source table."""
        return self.source.row_counts["n_complete"]

    @property
    def spark(self) -> SparkSession:
        """The Spark session that owns the model's tables."""
        return self.margins.table.frame.sparkSession

    def generate(
        self,
        n_rows: int,
        temperature: float | Sequence[float] | None = None,
        seed: int = 42,
        start: int = 0,
        with_scores: bool = False,
    ) -> DataFrame:
        """Generate ``n_rows`` synthetic rows with ``row_no`` (starting at ``start``) and the declared fields.

        A scalar ``temperature`` scales the noise. A list, with one factor per continuous field (numeric,
        then datetime), scales those fields' normal scores instead. ``with_scores`` adds a ``scores`` column
        with the normal scores of each row's continuous values, without affecting the other columns.
        """
        temperature = self.default_temperature if temperature is None else temperature
        row_numbers_df = generate_row_numbers(self.spark, n_rows, start)
        if np.ndim(temperature):
            factors = validate_temperatures(temperature, len(self.spec.continuous))
            return self.fill(
                row_numbers_df,
                ["row_no"],
                seed,
                factors=factors,
                with_scores=with_scores,
                at_most=n_rows,
            )
        [temperature] = validate_temperatures([temperature], 1)
        return self.fill(
            row_numbers_df,
            ["row_no"],
            seed,
            temperature,
            with_scores=with_scores,
            at_most=n_rows,
        )

    def fill(
        self,
        df: DataFrame,
        key: Sequence[str],
        seed: int,
        temperature: Column | float = 1.0,
        factors: Sequence[Column | float] = (),
        with_scores: bool = False,
        at_most: float = math.inf,
    ) -> DataFrame:
        """Generate one synthetic row per input row, keeping the ``key`` columns. Temperatures may vary by row.

        ``at_most`` is an optional upper bound on the row count. It affects the query plan but never the result.
        """
        seeded_df = df.withColumns(
            {
                "_bits": row_seed(seed, "synthesis", *key),
                "_temperature": lit(temperature),
            }
        )
        continuous_cols = self.spec.continuous.names
        seed_col = F.col("_bits")
        scores_df = self.draw(seeded_df).withColumns(
            {name: col(name) * factor for name, factor in zip(continuous_cols, factors)}
        )

        bootstrap_cols = self.margins.spec.strings.names
        positions = {name: self._position(col(name)) for name in continuous_cols}
        positions |= {
            name: share_position(uniform(seed_col, name))
            for name in bootstrap_cols
            if name in self.spec.names
        }
        output_exprs = {
            name: col(name).cast(data_type)
            for name, data_type in self.source.level_types.items()
        }
        for text_field in self.spec.strings:
            if text_field.name not in bootstrap_cols:
                field_seed = xxhash64(seed_col, lit(text_field.name))
                output_exprs[text_field.name] = generate_text(
                    field_seed, text_field.provider or "word", text_field.provider_args
                )
        score_exprs = (
            {"_scores": assemble_vector(continuous_cols)} if with_scores else {}
        )
        values_df = self.margins.values_at(
            with_normal_cdf(scores_df.withColumns(score_exprs), continuous_cols),
            positions,
            at_most,
        )
        return restore_text_columns(
            values_df,
            self.tables.get("texts"),
            [n for n in bootstrap_cols if n in positions],
        ).select(
            *map(col, key),
            *(
                output_exprs.get(name, col(name)).alias(name)
                for name in self.spec.names
            ),
            *(col(name).alias("scores") for name in score_exprs),
        )

    @abstractmethod
    def draw(self, rows: DataFrame) -> DataFrame:
        """Add continuous fields as scores and categorical fields as strings, using ``_bits`` and ``_temperature``."""

    def _position(self, probability: Column) -> Position:
        return lower_position(probability)

    def save(self, path: str) -> None:
        """Save the model to a directory. The manifest is written last, so a partial save is never loaded."""
        if self.is_saved(self.spark, path):
            raise FileExistsError(f"{path} already holds a model")
        tables = {"margins": self.margins.table, **self.tables}
        table_entries = {
            name: save_staged(table, path, name) for name, table in tables.items()
        }
        save_arrays(self.spark, f"{path}/weights", self.weights, self.records)
        manifest = {
            "kind": type(self).__name__,
            "source": {**vars(self.source), "spec": self.spec.to_records()},
            "margins": {"spec": self.margins.spec.to_records(), "by": self.margins.by},
            "settings": self.settings,
            "tables": table_entries,
        }
        files.write_json(self.spark, f"{path}/{MANIFEST}", manifest)

    def save_progress(self, path: str) -> None:
        """Checkpoint the model during training. If ``path`` already holds a model, write only weights and records."""
        if self.is_saved(self.spark, path):
            save_arrays(self.spark, f"{path}/weights", self.weights, self.records)
        else:
            self.save(path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a save to ``path`` has completed."""
        return files.exists(spark, f"{path}/{MANIFEST}")

    @staticmethod
    def load(
        spark: SparkSession,
        path: str,
        providers: Mapping[str, Callable[..., str]] | None = None,
    ) -> Synthesizer:
        """Load a saved model of any type. ``providers`` maps field names to callable string providers."""
        try:
            manifest = files.read_json(spark, f"{path}/{MANIFEST}")
            tables = {
                name: load_staged(spark, path, **entry)
                for name, entry in manifest["tables"].items()
            }
            weights, records = load_latest_arrays(spark, f"{path}/weights")
        except (FileNotFoundError, AnalysisException) as error:
            raise IncompleteModelError(
                f"{path} is not a whole model: {error}"
            ) from error
        source = Source(
            **{
                **manifest["source"],
                "spec": TableSpec.from_records(manifest["source"]["spec"], providers),
            }
        )
        margins_entry = manifest["margins"]
        margins = Margins(
            tables.pop("margins"),
            TableSpec.from_records(margins_entry["spec"]),
            margins_entry["by"],
        )
        model_classes = {
            subclass.__name__: subclass for subclass in Synthesizer.__subclasses__()
        }
        return model_classes[manifest["kind"]](
            source, margins, manifest["settings"], weights, tables, records
        )


def fitted_fields(spec: TableSpec) -> TableSpec:
    """Return the modelled fields plus string fields without a provider, which are sampled from source values."""
    return spec.modelled + (
        text_field for text_field in spec.strings if text_field.provider is None
    )


def encode_free_text(
    staged: Staged, fields: TableSpec
) -> tuple[Staged, dict[str, Staged]]:
    """Replace free text with hash keys. Return the encoded table and the text lookup table, if any."""
    text_cols = fields.strings.names
    lookup_tables = (
        {"texts": build_text_lookup(staged.frame, text_cols)} if text_cols else {}
    )
    n_bytes = staged.n_bytes + KEY_BYTES * len(text_cols) * staged.n_rows
    return (
        Staged(hash_text_columns(staged.frame, text_cols), staged.n_rows, n_bytes),
        lookup_tables,
    )


def validate_temperatures(
    temperatures: Sequence[float], n_expected: int
) -> list[float]:
    """Return ``temperatures`` as floats. Raise ``ValueError`` unless given ``n_expected`` finite, non-negative values."""
    if len(temperatures) != n_expected:
        raise ValueError(
            f"expected {n_expected} temperatures, one per continuous field, but got {len(temperatures)}"
        )
    if not all(0 <= value < math.inf for value in temperatures):
        raise ValueError(
            f"temperatures must be finite and not negative: {list(temperatures)}"
        )
    return [float(value) for value in temperatures]


def save_arrays(
    spark: SparkSession,
    folder: str,
    arrays: Weights,
    records: Sequence[Mapping[str, Any]],
) -> None:
    """Save named arrays and records as a new version. Earlier versions remain intact even if the write fails."""
    buffer = io.BytesIO()
    np.savez(buffer, records=np.array(json.dumps(list(records)).encode()), **arrays)
    files.write_bytes(
        spark,
        f"{folder}/{len(files.glob_paths(spark, folder, '*.npz')):06d}.npz",
        buffer.getvalue(),
    )


def load_latest_arrays(
    spark: SparkSession, folder: str
) -> tuple[Weights, list[dict[str, Any]]]:
    """Load the latest version written by :func:`save_arrays`."""
    versions = files.glob_paths(spark, folder, "*.npz")
    if not versions:
        raise FileNotFoundError(folder)
    arrays = dict(
        np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/{versions[-1]}")))
    )
    return arrays, json.loads(arrays.pop("records").item())
