"""Field and table specs that declare each column's type and how models treat it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import rint
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tabweave.functions.columns import col
from tabweave.functions.datetimes import (
    to_epoch_seconds,
    format_epoch_seconds,
    split_format,
)
from tabweave.functions.numeric import round_places

DEFAULT_DECIMAL_PLACES = 2
_CALLABLE = "<callable>"


class FieldType(str, Enum):
    """Supported field types. The values are the names used in serialized specs."""

    INTEGER = "int"
    DECIMAL = "decimal"
    DATETIME = "datetime"
    CATEGORICAL = "categorical"
    BOOLEAN = "boolean"
    STRING = "string"


ROLES = {
    FieldType.INTEGER: "num",
    FieldType.DECIMAL: "num",
    FieldType.DATETIME: "dt",
    FieldType.CATEGORICAL: "cat",
    FieldType.BOOLEAN: "cat",
    FieldType.STRING: "str",
}

_COLUMN_TYPES = {
    "num": (NumericType,),
    "dt": (StringType, DateType, TimestampType, TimestampNTZType, NumericType),
    "cat": (AtomicType,),
    "str": (StringType,),
}


@dataclass(frozen=True)
class Field:
    """Specification of a single column.

    ``decimal_places`` applies to decimals (default 2) and ``datetime_format``, a strftime-style pattern,
    to datetimes. For a string field, ``provider`` may be the name of a built-in provider or a callable,
    which is called with ``provider_args``.
    """

    name: str
    type: FieldType
    decimal_places: int | None = None
    datetime_format: str | None = None
    provider: str | Callable[..., str] | None = None
    provider_args: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "type", FieldType(self.type))
        if self.type is FieldType.DATETIME:
            if not self.datetime_format:
                raise ValueError(
                    f"datetime field {self.name!r} needs a datetime_format"
                )
            split_format(self.datetime_format)

    @property
    def role(self) -> str:
        """The field's modelling role: ``num``, ``dt``, ``cat`` or ``str``."""
        return ROLES[self.type]

    @property
    def is_continuous(self) -> bool:
        """Whether the field is modelled as a continuous variable (numeric or datetime)."""
        return self.role in ("num", "dt")

    def model_value(self, df: DataFrame) -> Column:
        """Cast the column to its model representation: a double (UTC epoch seconds for datetimes) or a string."""
        if self.role == "dt":
            return to_epoch_seconds(
                self.name, df.schema[self.name].dataType, self.datetime_format
            ).cast("double")
        if self.role == "num":
            # Adding zero normalizes -0.0 to 0.0.
            return col(self.name).cast("double") + 0.0
        return col(self.name).cast("string")

    def declared_value(self, col_name: str) -> Column:
        """Convert the double column ``col_name`` to this continuous field's declared type and format."""
        if self.type is FieldType.DATETIME:
            return format_epoch_seconds(col_name, self.datetime_format)
        if self.type is FieldType.INTEGER:
            return rint(col(col_name)).cast("bigint")
        return round_places(
            col(col_name),
            (
                DEFAULT_DECIMAL_PLACES
                if self.decimal_places is None
                else self.decimal_places
            ),
        )


class TableSpec:
    """The declared fields of a table, in output order."""

    def __init__(self, fields: Iterable[Field]) -> None:
        self.fields = tuple(fields)
        self.names = [f.name for f in self.fields]
        duplicates = sorted({name for name in self.names if self.names.count(name) > 1})
        if duplicates:
            raise ValueError(f"fields declared more than once: {duplicates}")

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __len__(self) -> int:
        return len(self.fields)

    def __getitem__(self, name: str) -> Field:
        return {f.name: f for f in self.fields}[name]

    def __add__(self, other: Iterable[Field]) -> TableSpec:
        return TableSpec([*self, *other])

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TableSpec) and self.fields == other.fields

    def __repr__(self) -> str:
        return f"TableSpec({list(self.fields)!r})"

    def select(self, *names: str) -> TableSpec:
        """Return a spec with the named fields, in the given order."""
        return TableSpec(self[name] for name in names)

    def with_roles(self, *roles: str) -> TableSpec:
        """Return the fields with the given roles, ordered by ``roles`` and then by declaration order."""
        return TableSpec(f for role in roles for f in self if f.role == role)

    @property
    def continuous(self) -> TableSpec:
        """Numeric fields followed by datetime fields, matching the score order in an encoded row."""
        return self.with_roles("num", "dt")

    @property
    def categorical(self) -> TableSpec:
        """Categorical and boolean fields."""
        return self.with_roles("cat")

    @property
    def strings(self) -> TableSpec:
        """Free-text fields, which models do not encode."""
        return self.with_roles("str")

    @property
    def modelled(self) -> TableSpec:
        """Continuous fields followed by categorical fields."""
        return self.with_roles("num", "dt", "cat")

    def check(self, df: DataFrame) -> None:
        """Validate the schema of ``df``, raising ``ValueError`` for missing columns or incompatible types."""
        column_types = {column.name: column.dataType for column in df.schema}
        errors = []
        for f in self:
            if f.name not in column_types:
                errors.append(f"{f.name} is missing")
            elif not isinstance(column_types[f.name], _COLUMN_TYPES[f.role]):
                errors.append(
                    f"{f.name} is declared {f.type.value} but holds {column_types[f.name].simpleString()}"
                )
        if errors:
            raise ValueError("the table does not match its spec: " + "; ".join(errors))

    def model_values(
        self, df: DataFrame, passthrough_cols: Iterable[str] = ()
    ) -> DataFrame:
        """Select ``passthrough_cols``, then every field in its model representation. This is idempotent."""
        return df.select(
            *map(col, passthrough_cols),
            *(f.model_value(df).alias(f.name) for f in self),
        )

    def to_records(self) -> list[dict[str, Any]]:
        """Plain data for JSON. Code is never stored, so a callable provider leaves only a marker."""
        return [
            {
                **vars(f),
                "type": f.type.value,
                "provider": _CALLABLE if callable(f.provider) else f.provider,
                "provider_args": dict(f.provider_args),
            }
            for f in self
        ]

    @classmethod
    def from_records(
        cls,
        records: Iterable[Mapping[str, Any]],
        providers: Mapping[str, Callable[..., str]] | None = None,
    ) -> TableSpec:
        """Deserialize the output of :meth:`to_records`. ``providers`` maps field names to callables."""
        fields = []
        for record in records:
            provider = (providers or {}).get(record["name"], record.get("provider"))
            if provider == _CALLABLE:
                raise ValueError(
                    f"field {record['name']!r} used a callable provider; pass it in providers"
                )
            fields.append(Field(**{**record, "provider": provider}))
        return cls(fields)
