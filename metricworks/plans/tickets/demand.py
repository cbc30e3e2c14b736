"""Ticket demand trends by month, season and day of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from metricworks.functions.arithmetic import ratio
from metricworks.functions.dates import month_name
from metricworks.operators.segments import (
    period_change,
    segment_distribution,
    average_by_day_of_week,
)
from metricworks.plans.tickets.prepare import in_seasons, read_prepared_orders
from metricworks.sources.inputs import Source

_SEGMENT_DIMENSIONS = ("event_type_main", "device_type_canonical", "age_limit")


def ticket_monthly_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by calendar month across all years to show seasonality."""
    monthly_counts = read_prepared_orders(spark, source).groupBy("month_number").count()
    return monthly_counts.select(
        "month_number",
        month_name("month_number").alias("month_name"),
        col("count").alias("total_orders"),
    )


def ticket_season_mix(
    spark: SparkSession,
    source: Source,
    *,
    before: str = "summer",
    after: str = "autumn",
) -> DataFrame:
    """Compare order shares by event type, device and age rating between two seasons."""
    seasons = (before, after)
    orders = read_prepared_orders(spark, source).filter(in_seasons(*seasons))
    segment_shares = segment_distribution(
        orders, _SEGMENT_DIMENSIONS, "season", seasons
    )
    return segment_shares.withColumnsRenamed(
        {f"{name}_rows": f"{name}_orders" for name in seasons}
    )


def ticket_unit_revenue_change(
    spark: SparkSession,
    source: Source,
    *,
    before: str = "summer",
    after: str = "autumn",
) -> DataFrame:
    """Compute the change in mean revenue per ticket between two seasons for each event type.

    Orders are weighted equally, regardless of their ticket count.
    """
    orders = read_prepared_orders(spark, source).filter(in_seasons(before, after))
    with_event_type = orders.dropna(subset="event_type_main")
    return period_change(
        with_event_type,
        "one_ticket_revenue_rub",
        ["event_type_main"],
        "season",
        before,
        after,
    )


def ticket_daily_kpis(
    spark: SparkSession, source: Source, *, season: str = "autumn"
) -> DataFrame:
    """Compute daily orders, buyers, orders per buyer and mean revenue per ticket for a season."""
    order_count = count("*")
    buyer_count = count_distinct("user_id")
    return (
        read_prepared_orders(spark, source)
        .filter(in_seasons(season))
        .groupBy("created_dt_msk")
        .agg(
            order_count.alias("orders_count"),
            buyer_count.alias("dau"),
            ratio(order_count, buyer_count, 2).alias("orders_per_user"),
            avg("one_ticket_revenue_rub").alias("mean_one_ticket"),
        )
    )


def ticket_weekly_cycle(
    spark: SparkSession, source: Source, *, season: str = "autumn"
) -> DataFrame:
    """Average a season's daily KPIs by day of the week, and for weekdays versus weekends."""
    mean_cols = {
        "mean_orders": "orders_count",
        "mean_dau": "dau",
        "mean_orders_per_user": "orders_per_user",
        "mean_one_ticket": "mean_one_ticket",
    }
    return average_by_day_of_week(
        ticket_daily_kpis(spark, source, season=season), "created_dt_msk", mean_cols
    )
