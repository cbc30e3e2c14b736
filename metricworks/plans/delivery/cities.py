"""Statistical comparison of customer spend between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, when

from metricworks.operators.assignment import classify_units_in_groups, drop_mixed_units
from metricworks.operators.cleaning import within_limits
from metricworks.operators.distribution import Distribution, count, quantile
from metricworks.operators.reshape import union_with_label
from metricworks.operators.significance import (
    Comparison,
    mann_whitney_test,
    weighted_welch_test,
)
from metricworks.plans.delivery.log import read_city_events
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput


def two_city_spend_test(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_city: str = "Ostrivan",
    second_city: str = "Velmorsk",
    alpha: float = 0.05,
    trim_level: float = 0.99,
) -> DataFrame:
    """Test whether spend per customer is higher in the first city than in the second.

    Welch's t-test compares means, so each city's top spenders are trimmed first. The Mann-Whitney
    U test is robust to outliers and uses the untrimmed data. Customers of both cities are excluded
    to keep the samples independent. The report includes their count and the trimming thresholds.
    The thresholds and both tests are computed from one materialized frequency table of spend.
    """
    cities = [first_city, second_city]
    comparison = Comparison("city_name", *cities, alternative="greater", alpha=alpha)
    spend = F.sum("revenue").cast("double")
    customers = classify_units_in_groups(
        _read_sales(spark, source), "user_id", "city_name", cities, spend=spend
    )
    spend_distribution = Distribution.of(customers, "spend", ["city_name", "is_mixed"])
    # Collects one row per city, plus one for customers of both cities.
    group_stats = sorted(
        spend_distribution.summarize(
            users=count(), limit=quantile(trim_level)
        ).collect()
    )
    trim_thresholds = {
        row.city_name: row.limit for row in group_stats if not row.is_mixed
    }
    JobOutput(spark, output).report(
        "two_city_spend_test",
        users_in_both_cities=sum(row.users for row in group_stats if row.is_mixed),
        trimming_limits=trim_thresholds,
    )

    single_city_counts = drop_mixed_units(spend_distribution.counts)
    trimmed_counts = single_city_counts.filter(
        within_limits("value", "city_name", trim_thresholds)
    )
    welch_result = weighted_welch_test(
        trimmed_counts, "value", comparison, frequency="frequency"
    )
    mann_whitney_result = mann_whitney_test(
        single_city_counts, "value", comparison, frequency="frequency"
    )
    is_u_test_valid = (least("n_a", "n_b") > 1) & (col("u_variance") > 0)
    test_results = {
        "welch": welch_result.withColumnRenamed("t_statistic", "statistic"),
        "mann_whitney": mann_whitney_result.withColumn(
            "statistic", when(is_u_test_valid, col("u_statistic"))
        ),
    }
    has_statistic = isnotnull("statistic")
    return union_with_label(test_results, "test_name").select(
        "test_name",
        col("n_a").alias("n_1"),
        col("n_b").alias("n_2"),
        col("mean_a").alias("mean_1"),
        col("mean_b").alias("mean_2"),
        "statistic",
        when(has_statistic, col("p_value")).alias("p_value"),
        when(has_statistic, col("reject")).alias("reject"),
    )


def city_spend_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize spend per customer in each city, to check for skew before choosing a test."""
    sales_by_customer = _read_sales(spark, source).groupBy("city_name", "user_id")
    customer_spend = sales_by_customer.agg(
        F.sum("revenue").cast("double").alias("spend")
    )
    return Distribution.of(customer_spend, "spend", ["city_name"]).describe()


def _read_sales(spark: SparkSession, source: Source) -> DataFrame:
    return read_city_events(spark, source).filter(
        isnotnull("user_id") & isnotnull("revenue")
    )
