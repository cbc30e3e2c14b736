"""Data quality checks on subscribers and call records, to run before billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, isnull

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import any_null
from metricworks.operators.ordering import asc_nulls_last, top_k
from metricworks.operators.profiling import find_multi_valued_keys
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import SUBSCRIBERS, USAGE_RECORDS


def sorted_table_preview(
    spark: SparkSession, source: Source, *, rows: int = 20
) -> DataFrame:
    """Return the first subscribers sorted by all columns; an unsorted limit is nondeterministic."""
    subscribers = SUBSCRIBERS.read(spark, source)
    return top_k(subscribers, rows, asc_nulls_last(*subscribers.columns))


def subscriber_base_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count active and incomplete contracts, and publish the latter as ``incomplete_subscribers``.

    A null churn date marks an active contract and does not make the row incomplete.
    """
    subscribers = SUBSCRIBERS.read(spark, source)
    is_active = isnull("churn_date")
    is_incomplete = any_null(subscribers.drop("user_id", "churn_date").columns)
    JobOutput(spark, output).publish(
        "incomplete_subscribers", subscribers.filter(is_incomplete)
    )
    return subscribers.agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("distinct_users"),
        ratio(count_if(is_active), count("*")).alias("active_share"),
        count_if(is_incomplete | is_active).alias("rows_with_nulls"),
        count_if(is_incomplete).alias("incomplete_rows"),
    )


def subscriber_plan_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List users with active contracts on multiple tariffs, who would be double-billed."""
    active_subscribers = SUBSCRIBERS.read(spark, source).filter(isnull("churn_date"))
    return find_multi_valued_keys(active_subscribers, "user_id", "tariff")


def call_records_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count incomplete and unanswered calls, and publish the former as ``incomplete_calls``."""
    calls = _read_calls(spark, source)
    is_incomplete = any_null(["duration", "usage_date"])
    JobOutput(spark, output).publish("incomplete_calls", calls.filter(is_incomplete))
    unanswered_count = count_if(col("duration") == 0)
    return calls.agg(
        count("*").alias("call_count"),
        count_if(is_incomplete).alias("incomplete_calls"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        unanswered_count.alias("zero_calls"),
        ratio(unanswered_count, count("*")).alias("zero_share"),
    )


def peak_call_days(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """Return the top user-days by call time; over 24 hours means a shared line or metering bug."""
    daily_totals = (
        _read_calls(spark, source)
        .filter(~any_null(["duration", "usage_date"]))
        .groupBy("user_id", "usage_date")
        .agg(F.sum("duration").alias("minutes"))
    )
    peaks = top_k(
        daily_totals, top, [desc("minutes"), *asc_nulls_last("user_id", "usage_date")]
    )
    return peaks.withColumn("total_hours", col("minutes").cast("double") / 60).drop(
        "minutes"
    )


def _read_calls(spark: SparkSession, source: Source) -> DataFrame:
    return USAGE_RECORDS.read(spark, source).filter(col("meter") == "call")
