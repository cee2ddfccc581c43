"""CSV I/O: lossless round trips for any table and permissive parsing of all-decimal exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat_ws,
    get,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tabweave.functions.columns import col
from tabweave.functions.numeric import finite_or_null
from tabweave.spec import FieldType, TableSpec

# Strings that represent a missing number in raw exports.
MISSING_MARKERS = ("", "NA", "NaN", "null")

# Possessive quantifiers prevent backtracking, keeping matching linear on very long malformed input.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# RFC 4180 quoting. An explicit line separator stops Spark from rewriting line breaks inside values.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(**_DIALECT, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_sep: str = "\n",
) -> DataFrame:
    """Read files in the dialect of :func:`write_csv`; every header must match ``schema``.

    Only an unquoted empty field is null: ``""``, ``NA`` and ``null`` are read as strings. Without a schema,
    column types are inferred at the cost of an extra pass.
    """
    # Spark reads any field equal to nullValue as null, even if quoted, so use a random sentinel that matches no field.
    options = {
        **_DIALECT,
        "lineSep": line_sep,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.options(**options).csv(
        path, schema=schema, enforceSchema=False, inferSchema=schema is None
    )


def read_csv_with_spec(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV files from any source, taking column names from the header and types from ``spec``.

    Empty fields and unparseable numeric or boolean values become null, so those
    rows are counted and dropped as incomplete instead of failing the job.
    """
    df = spark.read.options(**_DIALECT, multiLine=True).csv(path, enforceSchema=False)
    cast_types = {
        FieldType.INTEGER: "double",
        FieldType.DECIMAL: "double",
        FieldType.BOOLEAN: "boolean",
    }
    fields_to_cast = [
        field for field in spec if field.type in cast_types and field.name in df.columns
    ]
    return df.withColumns(
        {
            field.name: col(field.name).try_cast(cast_types[field.type])
            for field in fields_to_cast
        }
    )


def parse_decimal_lines(
    lines: DataFrame, text_col: str, names: Sequence[str]
) -> DataFrame:
    """Parse the raw lines in ``text_col`` into ``status`` and one double column per name.

    Blank lines and headers are skipped wherever they appear. Fields may be space-padded and
    quoted. ``status`` is ``ok``, ``incomplete`` (a value is missing) or ``malformed`` (anything else,
    with all values null). Bad records never fail the job. Spark's CSV reader is not used because it parses
    ``12.5d``, ``0x1p3`` and ``Infinity`` as numbers.
    """
    line = col(text_col)
    tokens = split(line, ",", len(names) + 1)
    fields = transform(
        tokens, lambda token: regexp_replace(trim(token), r'(?s)\A"(.*)"\z', "$1")
    )
    numbers = transform(
        "_fields",
        lambda f: finite_or_null(when(f.rlike(_DECIMAL_PATTERN), f).try_cast("double")),
    )
    n_numbers = size(array_compact("_numbers"))
    n_missing = size(F.filter("_fields", lambda f: f.isin(*MISSING_MARKERS)))
    status = (
        when(size("_fields") != len(names), "malformed")
        .when(n_numbers == len(names), "ok")
        .when(n_numbers + n_missing == len(names), "incomplete")
        .otherwise("malformed")
    )
    parsed_df = (
        lines.filter((trim(line) != "") & (line != ",".join(names)))
        .withColumn("_fields", fields)
        .withColumn("_numbers", numbers)
        .withColumn("status", status)
    )
    values = [
        when(F.col("status") != "malformed", get("_numbers", i)).alias(name)
        for i, name in enumerate(names)
    ]
    return parsed_df.select(*map(col, lines.columns), "status", *values)


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` in line order, partitioned by ``file_name``, with ``line_no`` as the first field."""
    sorted_df = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions(
        "file_name", "line_no"
    )
    numbered_df = sorted_df.select("file_name", concat_ws(",", "line_no", "line_text"))
    numbered_df.write.partitionBy("file_name").text(path, lineSep="\n")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from the output of :func:`write_numbered_lines`."""
    return (
        spark.read.schema("value string, file_name string")
        .text(path, lineSep="\n")
        .selectExpr(
            "file_name",
            "try_cast(substring_index(value, ',', 1) AS int) AS line_no",
            "substr(value, instr(value, ',') + 1) AS line_text",
        )
    )
