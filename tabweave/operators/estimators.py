"""The normal score transform as an MLlib pipeline stage that is saved and loaded with its pipeline."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tabweave.functions.numeric import finite_or_null
from tabweave.operators.cleaning import parse_complete_rows
from tabweave.operators.margins import Margins
from tabweave.sources import files
from tabweave.sources.tables import load_staged, save_staged
from tabweave.spec import TableSpec


class _HasSpec(Params):
    fields = Param(
        Params._dummy(),
        "fields",
        "the declared fields, as plain records",
        TypeConverters.toList,
    )

    @property
    def spec(self) -> TableSpec:
        """The continuous fields that this stage transforms."""
        return TableSpec.from_records(self.getOrDefault(self.fields))


class NormalScorer(Estimator, _HasSpec, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the marginal distributions of the continuous fields in ``spec`` on the complete rows."""

    def __init__(self, spec: TableSpec = TableSpec([])) -> None:
        super().__init__()
        self._set(fields=spec.continuous.to_records())

    def _fit(self, dataset: DataFrame) -> NormalScorerModel:
        return NormalScorerModel(
            Margins.fit(parse_complete_rows(dataset, self.spec), self.spec)
        )


class NormalScorerModel(Model, _HasSpec, DefaultParamsReadable, DefaultParamsWritable):
    """Converts continuous values to normal scores with ``transform``, and back with ``inverse``.

    Nulls, non-finite numbers and invalid datetimes become null without affecting the row's other fields.
    """

    def __init__(self, margins: Margins | None = None) -> None:
        super().__init__()
        self.margins = margins
        self._set(fields=margins.spec.to_records() if margins else [])

    def inverse(self, scores_df: DataFrame) -> DataFrame:
        """Convert normal scores back to values of the declared field types."""
        return self.margins.inverse(scores_df, of_ranks=True)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the fitted distributions alongside the params."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved by :meth:`write`."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = {
            field.name: finite_or_null(field.model_value(dataset))
            for field in self.spec
        }
        return self.margins.transform(dataset.withColumns(values))


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        metadata = save_staged(self.instance.margins.table, path, "margins")
        files.write_json(self.sparkSession, f"{path}/margins.json", metadata)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NormalScorerModel:
        model = super().load(path)
        metadata = files.read_json(self.sparkSession, f"{path}/margins.json")
        model.margins = Margins(
            load_staged(self.sparkSession, path, **metadata), model.spec
        )
        return model
