"""Compare the purchasing behaviour of mobile and desktop ticket buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from metricworks.operators.assignment import (
    classify_units_in_groups,
    classify_units,
    drop_mixed_units,
    drop_mixed_units_observed,
)
from metricworks.operators.distribution import Distribution
from metricworks.operators.reshape import melt, with_placeholder_rows
from metricworks.operators.segments import percent_of_group
from metricworks.operators.significance import Comparison, mann_whitney_test
from metricworks.plans.tickets.prepare import (
    in_seasons,
    read_prepared_orders,
    read_season_orders,
)
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.scratch import materialize

DEVICES = ("mobile", "desktop")
_BUYER_METRICS = ("orders_per_user", "mean_days_between")
_PREFERENCE_COLUMNS = ("event_type_main", "age_limit")


def ticket_device_test(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str = "autumn",
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether mobile buyers exceed desktop buyers in order count and days between orders.

    Uses a one-sided Mann-Whitney U test, as both metrics are long-tailed. Cross-device buyers are
    excluded and counted in the report. The remaining buyers are published as ``ticket_buyers``.
    """
    job_output = JobOutput(spark, output)
    single_device_buyers, overlap_metrics = drop_mixed_units_observed(
        _classify_buyers(read_season_orders(spark, source, season))
    )
    buyers = job_output.publish("ticket_buyers", single_device_buyers)
    job_output.report(
        "ticket_device_test", users_on_both_devices=overlap_metrics.get["units"]
    )

    metric_values = with_placeholder_rows(
        _unpivot_metrics(buyers), "metric", _BUYER_METRICS
    )
    comparison = Comparison("device", *DEVICES, alternative="greater", alpha=alpha)
    return mann_whitney_test(metric_values, "value", comparison, ["metric"]).select(
        "metric",
        col("n_a").alias("n_mobile"),
        col("n_b").alias("n_desktop"),
        col("mean_a").alias("mean_mobile"),
        col("mean_b").alias("mean_desktop"),
        "u_statistic",
        "p_value",
        "reject",
    )


def ticket_device_overlap(
    spark: SparkSession, source: Source, *, season: str = "autumn"
) -> DataFrame:
    """Count single-device and cross-device buyers to show how many the test excludes."""
    device_group = (
        when(col("is_mixed"), "both").otherwise(col("device")).alias("devices")
    )
    return (
        _classify_buyers(read_season_orders(spark, source, season))
        .groupBy(device_group)
        .agg(
            count("*").alias("user_count"),
            F.sum("orders_per_user").alias("order_count"),
        )
        .withColumn("user_percent", percent_of_group("user_count", []))
    )


def ticket_buyer_box_stats(
    spark: SparkSession, source: Source, *, season: str = "autumn"
) -> DataFrame:
    """Compute box plot statistics for both buyer metrics by device, to justify the rank test."""
    buyers = drop_mixed_units(
        _classify_buyers(read_season_orders(spark, source, season))
    )
    return Distribution.of(
        _unpivot_metrics(buyers), "value", ["metric", "device"]
    ).box_stats()


def ticket_device_audience_mix(
    spark: SparkSession, source: Source, *, season: str = "autumn"
) -> DataFrame:
    """Compare buyers' event preferences by device, since differences would confound the test.

    Every event type and age rating sold in any season is listed for both devices.
    """
    preferences = materialize(
        read_prepared_orders(spark, source)
        .select(
            "user_id", _compared_device(season).alias("device"), *_PREFERENCE_COLUMNS
        )
        .distinct()
    )
    single_device_buyers = drop_mixed_units(
        classify_units(preferences.dropna(subset="device"), "user_id", ["device"])
    )
    eligible_buyers = single_device_buyers.withColumn("buyer", col("user_id"))
    joined = preferences.join(eligible_buyers, ["user_id", "device"], "left")
    buyer_count_exprs = [
        count(when(col("device") == device, col("buyer"))).alias(device)
        for device in DEVICES
    ]
    segment_counts = (
        melt(
            joined,
            _PREFERENCE_COLUMNS,
            ["device", "buyer"],
            "dimension",
            "segment",
            "string",
        )
        .dropna(subset="segment")
        .distinct()
        .groupBy("dimension", "segment")
        .agg(*buyer_count_exprs)
        .unpivot(["dimension", "segment"], list(DEVICES), "device", "user_count")
    )
    user_percent = percent_of_group("user_count", ["device", "dimension"]).alias(
        "user_percent"
    )
    return segment_counts.select(
        "device", "dimension", "segment", "user_count", user_percent
    )


def _compared_device(season: str) -> Column:
    """Return the device for mobile and desktop orders in the given season, otherwise null."""
    device = col("device_type_canonical")
    return when(in_seasons(season) & device.isin(*DEVICES), device)


def _classify_buyers(orders: DataFrame) -> DataFrame:
    return classify_units_in_groups(
        orders.withColumnRenamed("device_type_canonical", "device"),
        "user_id",
        "device",
        DEVICES,
        orders_per_user=count("*"),
        mean_days_between=avg("days_since_prev"),
    )


def _unpivot_metrics(buyers: DataFrame) -> DataFrame:
    return melt(buyers, _BUYER_METRICS, ["device"], "metric", "value", "double")
