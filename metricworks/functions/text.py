"""String normalisation and strict parsing of numbers and dates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

from metricworks.functions.arithmetic import nan_to_null
from metricworks.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PLAIN_NUMBER = r"\A-?\d++(\.\d++)?\z"
_DECIMAL_NUMBER = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"\d\d:\d\d(:\d\d(\.\d++)?)?"


def strip_space(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Strip and lowercase text so that variants of the same label compare equal."""
    return lower(strip_space(text))


def is_plain_number(text: ColumnOrName) -> Column:
    """Check whether the text is only digits, with an optional minus sign and fractional part."""
    return as_column(text).rlike(_PLAIN_NUMBER)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite double, or return null. A plain cast accepts ``NaN``, ``inf`` and ``1d``."""
    number = _null_unless_matches(text, _DECIMAL_NUMBER).try_cast("double")
    # Modulo infinity turns an overflow into NaN. An explicit check would evaluate the regex twice.
    return nan_to_null(number % math.inf)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, or return null. A plain cast would also accept ``2011``."""
    return _null_unless_matches(text, rf"\A{_ISO_DATE}\z").try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with no time zone, or return null. Ignores the session time zone."""
    return _null_unless_matches(text, rf"\A{_ISO_DATE}([ T]{_ISO_TIME})?\z").try_cast(
        "timestamp_ntz"
    )


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text as the given type. Empty and malformed values become null."""
    match data_type:
        case StringType():
            return nullif(text, lit(""))
        case DoubleType():
            return parse_number(text)
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return parse_timestamp(text)
        case _:
            return as_column(text).try_cast(data_type)


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text)
