"""Safe division helpers that return null instead of raising on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_divide

from metricworks.functions.columns import ColumnOrName, as_column


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int | None = None
) -> Column:
    """Divide two columns, optionally rounding half away from zero to ``scale`` decimal places.

    Spark rounds a double using its shortest decimal representation, so a single division of two
    counts rounds the same way as the exact fraction: 29 / 200 becomes 0.15.
    """
    quotient = try_divide(numerator, denominator)
    return quotient if scale is None else F.round(quotient, scale)


def percent(
    part: ColumnOrName, total: ColumnOrName, scale: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, multiplying first to keep rounding exact."""
    return ratio(as_column(part) * 100, total, scale)


def percent_change(
    before: ColumnOrName, after: ColumnOrName, scale: int | None = None
) -> Column:
    """Return the signed percentage change from ``before`` to ``after``."""
    return percent(as_column(after) - as_column(before), before, scale)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))
