"""Calendar labels and elapsed time, independent of the system locale and time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    expr,
    floor,
    get,
    lit,
    make_date,
    make_dt_interval,
    weekday,
)

from metricworks.functions.columns import ColumnOrName, as_column

SEASONS = ("winter", "spring", "summer", "autumn")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
DAY_TYPES = ("weekday", "weekend")

_SECONDS_PER_DAY = 86_400


def season(date: ColumnOrName) -> Column:
    """Return the northern hemisphere meteorological season. Winter starts in December."""
    return _label_at(SEASONS, floor(F.month(date) % 12 / 3))


def season_months(season_name: str) -> list[int]:
    """Return the three month numbers in a season."""
    return [month for month in range(1, 13) if SEASONS[month % 12 // 3] == season_name]


def month_name(month_number: ColumnOrName) -> Column:
    """Return the English name for a month number from 1 to 12."""
    return date_format(make_date(lit(2000), month_number, lit(15)), "MMMM")


def weekday_name(date: ColumnOrName) -> Column:
    """Return the abbreviated day of the week, ``Mon`` to ``Sun``."""
    return _label_at(WEEKDAYS, weekday(date))


def day_type(date: ColumnOrName) -> Column:
    """Return ``weekend`` for Saturday and Sunday, otherwise ``weekday``."""
    return _label_at(DAY_TYPES, weekday(date) >= WEEKDAYS.index("Sat"))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time between two timestamps in 24-hour days, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / _SECONDS_PER_DAY


def within_days(timestamp: ColumnOrName, start: ColumnOrName, days: int) -> Column:
    """Check whether ``timestamp`` is between ``start`` and ``days`` * 24 hours later, inclusive."""
    start = as_column(start)
    return as_column(timestamp).between(start, start + make_dt_interval(lit(days)))


def to_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch.

    Avoids ``timestamp_diff``, which would apply a time zone.
    """
    return ((as_column(timestamp) - _epoch()).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def from_microseconds(microseconds: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * as_column(microseconds)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _label_at(labels: Sequence[str], index: Column) -> Column:
    return get(lit(list(labels)), index.cast("int"))
