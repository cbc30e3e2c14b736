"""Audience metrics for the delivery app by city: daily active users, conversion and retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from metricworks.functions.arithmetic import ratio
from metricworks.operators.activity import Retention, user_conversion
from metricworks.plans.delivery.log import (
    END,
    START,
    read_city_events,
    is_order,
    read_period_events,
)
from metricworks.sources.inputs import Source

_RETENTION_HORIZON_DAYS = 7


def delivery_dau(
    spark: SparkSession, source: Source, *, start: date = START, end: date = END
) -> DataFrame:
    """Count registered users who placed an order, per city and day, omitting days with no orders."""
    orders = read_period_events(spark, source, start, end).filter(is_order())
    return orders.groupBy("city_name", "log_date").agg(
        count_distinct("user_id").alias("dau")
    )


def delivery_daily_conversion(
    spark: SparkSession, source: Source, *, start: date = START, end: date = END
) -> DataFrame:
    """Compute registered users' same-day visit-to-order conversion rate per city and day."""
    events = read_period_events(spark, source, start, end)
    daily_counts = user_conversion(
        events, "user_id", is_order(), ["city_name", "log_date"]
    )
    return daily_counts.withColumn(
        "conversion_rate", ratio("converters", "users", 2)
    ).withColumnsRenamed({"users": "visitors", "converters": "buyers"})


def delivery_retention(
    spark: SparkSession, source: Source, *, start: date = START, end: date = END
) -> DataFrame:
    """Compute new-user retention per city for days 0 to 7 after the first visit."""
    return _first_week_retention(start, end).overall(
        read_city_events(spark, source), ["city_name"]
    )


def delivery_cohort_retention(
    spark: SparkSession, source: Source, *, start: date = START, end: date = END
) -> DataFrame:
    """Compute first-week retention by monthly cohort, relative to its running peak of daily users."""
    return _first_week_retention(start, end).by_cohort(
        read_city_events(spark, source), ["city_name"]
    )


def delivery_weekly_cohort_retention(
    spark: SparkSession, source: Source, *, start: date = START, end: date = END
) -> DataFrame:
    """Compute first-week retention by weekly cohort, relative to cohort size.

    Only users with a full seven-day observation window are included, to avoid understating
    retention for recent cohorts.
    """
    retention = Retention(
        "user_id", "first_date", "log_date", start, end, _RETENTION_HORIZON_DAYS
    )
    return retention.by_cohort(
        read_city_events(spark, source), ["city_name"], "week", "cohort_size"
    )


def _first_week_retention(start: date, end: date) -> Retention:
    # The dashboard includes users with at least seven days left in the period, counting day 0.
    first_visit_cutoff = end - timedelta(_RETENTION_HORIZON_DAYS - 1)
    return Retention(
        "user_id",
        "first_date",
        "log_date",
        start,
        end,
        _RETENTION_HORIZON_DAYS,
        first_visit_cutoff,
    )
