"""Event log readers, constants and column expressions shared by the delivery reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from metricworks.sources.inputs import Source
from metricworks.sources.schemas import DELIVERY_EVENTS

# Default reporting period; both dates are inclusive.
START, END = date(2021, 5, 1), date(2021, 6, 30)
ORDER = "order"


def read_city_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read events with a non-null city."""
    return DELIVERY_EVENTS.read(spark, source).filter(isnotnull("city_name"))


def read_period_events(
    spark: SparkSession, source: Source, start: date, end: date
) -> DataFrame:
    """Read events with a non-null city logged between ``start`` and ``end``, inclusive."""
    return read_city_events(spark, source).filter(col("log_date").between(start, end))


def is_order() -> Column:
    """Return a predicate for events that are order line items."""
    return col("event_name") == ORDER


def commission_earned() -> Column:
    """Return the commission earned on a row's revenue, as an exact decimal."""
    return col("revenue") * col("commission")


def round_money(amount: Column) -> Column:
    """Round a decimal amount to two places, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 2).cast("decimal(18,2)")
