"""Infer data types for string columns and the narrowest lossless types for numeric columns.

Inference uses every row, so a single value can determine a column's type. Each inference takes one
scan, in which every task aggregates its rows to a few statistics per column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bool_and,
    col,
    count_if,
    rint,
    struct,
    when,
    zeroifnull,
)

from metricworks.functions.columns import quoted
from metricworks.functions.text import parse_date, parse_number, parse_timestamp

# Placeholders for missing values in manually maintained files.
NULL_MARKERS = ("unknown", "tbd", "n/a")

# Numeric types in order of preference, with their bit widths.
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_NUMBER_BITS = _INTEGER_BITS | {"float": 32, "double": 64}

_INTEGER_PATTERN = r"\A-?\d++\z"
_NUMBER_PATTERN = r"\A-?\d++(\.\d++)?([eE][+-]?\d++)?\z"
# Candidate types for strings, in order of preference. Each maps to a parser that returns null for
# invalid input, and to a wider type, if any, that can represent all of its values.
_TEXT_TYPES: dict[str, tuple[Callable[[Column], Column], str | None]] = {
    "bigint": (
        lambda text: when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint"),
        "double",
    ),
    "double": (
        lambda text: when(text.rlike(_NUMBER_PATTERN), parse_number(text)),
        None,
    ),
    "date": (parse_date, "timestamp_ntz"),
    "timestamp_ntz": (parse_timestamp, None),
}
_TYPE_FLAGS = {name: 1 << i for i, name in enumerate(_TEXT_TYPES)}


@dataclass(frozen=True)
class InferredType:
    """The inferred type of a string column.

    ``lost`` counts the null markers that become null when the column is cast to this type.
    ``misfits`` counts values that do not parse as a number, date or timestamp. A small share of
    them suggests the column could be typed if they were fixed or declared as null markers.
    """

    name: str
    lost: int
    misfits: int


def infer_text_types(
    df: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> dict[str, InferredType]:
    """Infer each string column's type: the first match of bigint, double, date and timestamp_ntz.

    Values are not trimmed. Nulls, empty strings and ``null_markers`` are compatible with every
    type. A column with no compatible type, or with only missing values, stays a string.

    A column's compatible types are the intersection of those of its values, so the result does
    not depend on row order or on how rows are split across files.
    """

    def aggregate_type_stats(index: int) -> Column:
        type_mask = col(f"fits_{index}")
        marker_count = count_if(f"is_marker_{index}")
        return struct(
            zeroifnull(bit_and(type_mask)), marker_count, count_if(type_mask == 0)
        )

    def resolve_type(
        type_mask: int, marker_count: int, unparsed_count: int
    ) -> InferredType:
        name = next(
            (name for name, flag in _TYPE_FLAGS.items() if type_mask & flag), "string"
        )
        return InferredType(name, marker_count if type_mask else 0, unparsed_count)

    fields = list(enumerate(map(quoted, df.columns)))
    classified = df.select(
        *[
            _compatible_type_mask(field, null_markers).alias(f"fits_{i}")
            for i, field in fields
        ],
        *[field.isin(*null_markers).alias(f"is_marker_{i}") for i, field in fields],
    )
    column_stats = classified.agg(*[aggregate_type_stats(i) for i, _ in fields]).first()
    return {name: resolve_type(*stats) for name, stats in zip(df.columns, column_stats)}


def cast_text_columns(
    df: DataFrame,
    types: Mapping[str, InferredType],
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Cast string columns to their inferred types.

    Empty strings become null, as do null markers in columns cast to a non-string type.
    """

    def cast_column(name: str) -> Column:
        field, dtype = quoted(name), types[name].name
        is_missing = field.isin("", *([] if dtype == "string" else null_markers))
        return when(~is_missing, field).cast(dtype).alias(name)

    return df.select(*map(cast_column, df.columns))


def infer_narrowest_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest lossless type for each integer or floating-point column.

    Picks the first of tinyint, smallint, int, bigint, float and double that is no wider than the
    current type and preserves every value. Negative zero counts as 0; NaN and infinities fit a
    float but no integer type. An empty or all-null column keeps its type.
    """
    numeric_types = {name: dtype for name, dtype in df.dtypes if dtype in _NUMBER_BITS}
    if not numeric_types:
        return {}
    column_stats = df.agg(
        *[_value_stats(quoted(name)) for name in numeric_types]
    ).first()
    return {
        name: _choose_narrowest_type(dtype, stats)
        for (name, dtype), stats in zip(numeric_types.items(), column_stats)
    }


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``types``, leaving the others unchanged."""
    return df.withColumns(
        {name: quoted(name).cast(dtype) for name, dtype in types.items()}
    )


def _compatible_type_mask(field: Column, null_markers: Sequence[str]) -> Column:
    """Return a bitmask of the types compatible with a value, or null if the value is missing."""
    # Digits and the minus sign sort before ":", so words are rejected without any regex matching.
    type_mask = when(field.isNull() | field.isin("", *null_markers), None).when(
        field >= ":", 0
    )
    for name, (parse, wider_type) in _TEXT_TYPES.items():
        type_mask = type_mask.when(
            parse(field).isNotNull(), _TYPE_FLAGS[name] | _TYPE_FLAGS.get(wider_type, 0)
        )
    return type_mask.otherwise(0)


def _value_stats(value: Column) -> Column:
    return struct(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        bool_and(rint(value) == value).alias("is_whole"),
        bool_and(value.cast("float").cast("double") == value).alias("fits_float"),
    )


def _choose_narrowest_type(current_type: str, stats: Row) -> str:
    if stats.low is None:
        return current_type
    for name, bits in _INTEGER_BITS.items():
        # Python compares ints with floats exactly, and NaN fails every range check.
        in_range = -(2 ** (bits - 1)) <= stats.low and stats.high < 2 ** (bits - 1)
        if stats.is_whole and in_range and bits <= _NUMBER_BITS[current_type]:
            return name
    return "float" if stats.fits_float else current_type
