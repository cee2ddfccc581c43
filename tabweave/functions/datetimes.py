"""Convert datetimes to and from UTC epoch seconds using strftime-style formats.

Conversions ignore the session time zone, so they are unaffected by daylight saving time.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    try_to_timestamp,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tabweave.functions.columns import col, quote

_MONTHS = "January February March April May June July August September October November December"
_MONTH_NAME = f"split_part('{_MONTHS}', ' ', month({{day}}))"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_WEEKDAY_NAME = f"split_part('{_WEEKDAYS}', ' ', weekday({{day}}) + 1)"
# As in POSIX, two-digit years at or above the pivot map to the 1900s and the rest to the 2000s.
_TWO_DIGIT_YEAR_PIVOT = "69"


class _FormatCode(NamedTuple):
    pattern: str
    shape: str
    text: str


# Each code maps to a Spark parse pattern, a validation regex, and a SQL template that formats it
# from a date (day) and the seconds since midnight (clock). Weekdays are redundant and are not parsed.
_FORMAT_CODES = {
    "%Y": _FormatCode("yyyy", "[0-9]{4}", "lpad(year({day}), 4, '0')"),
    "%y": _FormatCode("yyyy", "[0-9]{2}", "lpad(year({day}) % 100, 2, '0')"),
    "%m": _FormatCode("MM", "[0-9]{2}", "lpad(month({day}), 2, '0')"),
    "%d": _FormatCode("dd", "[0-9]{2}", "lpad(day({day}), 2, '0')"),
    "%H": _FormatCode("HH", "(?:[01][0-9]|2[0-3])", "lpad({clock} div 3600, 2, '0')"),
    "%M": _FormatCode("mm", "[0-5][0-9]", "lpad({clock} div 60 % 60, 2, '0')"),
    "%S": _FormatCode("ss", "[0-5][0-9]", "lpad({clock} % 60, 2, '0')"),
    "%b": _FormatCode("MMM", "[A-Za-z]{3}", f"left({_MONTH_NAME}, 3)"),
    "%B": _FormatCode("MMMM", "[A-Za-z]{3,9}", _MONTH_NAME),
    "%a": _FormatCode(
        "",
        f"(?i:{'|'.join(name[:3] for name in _WEEKDAYS.split())})",
        f"left({_WEEKDAY_NAME}, 3)",
    ),
    "%A": _FormatCode("", f"(?i:{'|'.join(_WEEKDAYS.split())})", _WEEKDAY_NAME),
    "%j": _FormatCode("DDD", "[0-9]{3}", "lpad(dayofyear({day}), 3, '0')"),
    "%I": _FormatCode(
        "hh", "(?:0[1-9]|1[0-2])", "lpad(({clock} div 3600 + 11) % 12 + 1, 2, '0')"
    ),
    "%p": _FormatCode("a", "[AP]M", "if({clock} < 43200, 'AM', 'PM')"),
    "%f": _FormatCode("SSSSSS", "[0-9]{1,6}", "'000000'"),
    "%z": _FormatCode("XX", "(?:Z|[+-][0-9]{4})", "'+0000'"),
    "%%": _FormatCode("%", "%", "'%'"),
}

# Fixed-width numeric codes and the defaults used when a format omits them.
_NUMERIC_CODE_DEFAULTS = {
    "%Y": "1970",
    "%m": "01",
    "%d": "01",
    "%H": "00",
    "%M": "00",
    "%S": "00",
}


def split_format(datetime_format: str) -> list[str]:
    """Split a format into codes and literal text. Raises ``ValueError`` for an unknown code."""
    tokens = re.findall(r"%.?|[^%]+", datetime_format, flags=re.DOTALL)
    unknown = [
        token
        for token in tokens
        if token.startswith("%") and token not in _FORMAT_CODES
    ]
    if unknown:
        raise ValueError(
            f"unknown codes {unknown} in format {datetime_format!r}; known are {' '.join(_FORMAT_CODES)}"
        )
    return tokens


def parse_epoch_seconds(column: str, datetime_format: str) -> Column:
    """Parse a string column to epoch seconds; null unless it is a valid, zero-padded datetime in the exact format."""
    tokens = split_format(datetime_format)
    regex = "".join(
        (
            f"({_FORMAT_CODES[token].shape})"
            if token in _FORMAT_CODES
            else re.escape(token)
        )
        for token in tokens
    )
    codes = [token for token in tokens if token in _FORMAT_CODES]
    is_fixed_width = len(set(codes) & set(_NUMERIC_CODE_DEFAULTS)) == len(codes)
    seconds = (
        _parse_fixed_width(column, tokens)
        if is_fixed_width
        else _parse_with_pattern(column, regex, codes)
    )
    return when(col(column).rlike(rf"\A{regex}\z"), seconds)


def to_epoch_seconds(
    column: str, column_type: DataType, datetime_format: str | None = None
) -> Column:
    """Convert a string, date or timestamp column to epoch seconds, rounding down. Numbers pass through as seconds."""
    value, name = col(column), quote(column)
    if isinstance(column_type, StringType):
        return parse_epoch_seconds(column, datetime_format)
    if isinstance(column_type, TimestampType):
        return unix_seconds(value)
    if isinstance(column_type, DateType):
        return expr(f"unix_date({name}) * 86400L")
    if isinstance(column_type, TimestampNTZType):
        return expr(
            f"unix_date(date({name})) * 86400L + hour({name}) * 3600 + minute({name}) * 60 + second({name})"
        )
    return value


def format_epoch_seconds(column: str, datetime_format: str) -> Column:
    """Format epoch seconds as a UTC string, rounding down to whole seconds."""
    seconds = quote(column)
    date_sql = f"date_from_unix_date(int(floor(floor({seconds}) / 86400)))"
    second_of_day_sql = f"pmod(floor({seconds}), 86400)"
    parts = [
        (
            expr(
                _FORMAT_CODES[token].text.format(day=date_sql, clock=second_of_day_sql)
            )
            if token in _FORMAT_CODES
            else lit(token)
        )
        for token in split_format(datetime_format)
    ]
    return concat(*parts)


def _parse_fixed_width(column: str, tokens: list[str]) -> Column:
    """Parse datetime fields by substring position, which is twice as fast as Spark's general parser."""
    parts = {code: f"'{digits}'" for code, digits in _NUMERIC_CODE_DEFAULTS.items()}
    start = 1
    for token in tokens:
        width = len(_NUMERIC_CODE_DEFAULTS.get(token, token))
        if token in _NUMERIC_CODE_DEFAULTS:
            parts[token] = f"substr({quote(column)}, {start}, {width})"
        start += width
    year, month, day, *time_parts = parts.values()
    hours, minutes, seconds = (f"try_cast({part} AS int)" for part in time_parts)
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    return expr(
        f"unix_date({date}) * 86400L + ({hours} * 3600 + {minutes} * 60 + {seconds})"
    )


def _parse_with_pattern(column: str, regex: str, codes: list[str]) -> Column:
    """Extract the datetime fields, expand two-digit years, default the zone to UTC, and parse with Spark.

    ``regex`` must have one capture group per code.
    """
    parts = []
    patterns = []
    anchored_regex = rf"\A{regex}\z"
    for group, code in enumerate(codes, 1):
        if _FORMAT_CODES[code].pattern:
            part = regexp_extract(col(column), anchored_regex, group)
            century = when(part >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
            parts.append(concat(century, part) if code == "%y" else lit(f"${group}"))
            patterns.append(_FORMAT_CODES[code].pattern)
    if "%z" not in codes:
        parts = [*parts, lit("Z")]
        patterns = [*patterns, _FORMAT_CODES["%z"].pattern]
    normalized = regexp_replace(
        col(column), lit(anchored_regex), concat_ws(" ", *parts)
    )
    return unix_seconds(try_to_timestamp(normalized, lit(" ".join(patterns))))
