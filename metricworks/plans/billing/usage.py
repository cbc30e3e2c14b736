"""Aggregate calls, data sessions and messages into monthly totals per subscriber."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, lit, trunc, when, zeroifnull

from metricworks.functions.columns import ColumnOrName, any_of, as_column
from metricworks.sources.inputs import Source
from metricworks.sources.schemas import USAGE_RECORDS

USER_MONTH = ("user_id", "dt_month")
# Exact totals are additive across records and loads; billed totals are those shown on a bill.
EXACT_TOTALS = ("call_minutes", "month_mb_traffic", "month_sms")
BILLED_TOTALS = ("month_duration", "month_mb_traffic", "month_sms")


def monthly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return total minutes, megabytes and messages per subscriber and month.

    A meter with no records has a null total. ``has_usage`` is false if no total is positive.
    """
    usage = aggregate_monthly_usage(
        to_meter_readings(USAGE_RECORDS.read(spark, source))
    )
    has_usage = any_of(zeroifnull(name) > 0 for name in BILLED_TOTALS)
    return usage.select(*USER_MONTH, *BILLED_TOTALS, has_usage.alias("has_usage"))


def to_meter_readings(records: DataFrame) -> DataFrame:
    """Map each record to its user, month and one column per meter, dropping undated records."""
    return records.filter(isnotnull("usage_date")).select(
        "user_id",
        trunc("usage_date", "month").alias("dt_month"),
        _reading("call", "duration").alias("call_minutes"),
        _reading("internet", "mb_used").alias("month_mb_traffic"),
        _reading("message", lit(1)).alias("month_sms"),
    )


def aggregate_monthly_usage(readings: DataFrame) -> DataFrame:
    """Sum readings or partial totals per user and month. Only the total minutes are rounded up."""
    totals = readings.groupBy(*USER_MONTH).agg(
        F.sum("call_minutes").cast("decimal(20,2)").alias("call_minutes"),
        F.sum("month_mb_traffic").cast("decimal(20,2)").alias("month_mb_traffic"),
        F.sum("month_sms").alias("month_sms"),
    )
    return totals.withColumn("month_duration", ceil("call_minutes").cast("bigint"))


def _reading(meter: str, amount: ColumnOrName) -> Column:
    return when(col("meter") == meter, as_column(amount))
