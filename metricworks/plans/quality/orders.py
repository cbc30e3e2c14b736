"""Profile raw ticket orders to determine cleaning rules.

Amounts in different currencies are not comparable, so statistics are computed per currency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from metricworks.operators.distribution import Distribution, approximate_percentiles
from metricworks.operators.duplicates import find_duplicates_ignoring_id
from metricworks.operators.profiling import audit_conditions
from metricworks.operators.reshape import melt
from metricworks.sources.inputs import Source
from metricworks.sources.schemas import TICKET_ORDERS

_MEASURES = ("revenue", "total", "tickets_count", "days_since_prev")


def numeric_describe(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per order measure."""
    orders = _orders(spark, source).dropna(subset="currency")
    measure_values = melt(
        orders, _MEASURES, ["currency"], "column_name", "value", "double"
    )
    return Distribution.of(
        measure_values, "value", ["currency", "column_name"]
    ).describe()


def revenue_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics and outlier counts for order revenue by currency and device."""
    group_columns = ["currency", "device_type_canonical"]
    orders = _orders(spark, source).dropna(subset=[*group_columns, "revenue"])
    return Distribution.of(orders, "revenue", group_columns).box_stats()


def approx_revenue_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate revenue percentiles in one pass, avoiding the shuffle cost of exact percentiles."""
    orders = _orders(spark, source).dropna(subset=["currency", "revenue"])
    return approximate_percentiles(orders, "revenue", percents, ["currency"])


def revenue_sign_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders and sum revenue by sign: negative (refund), zero (free), positive or null."""
    revenue = col("revenue")
    conditions = {
        "negative": revenue < 0,
        "zero": revenue == 0,
        "positive": revenue > 0,
        "missing": revenue.isNull(),
    }
    audit = audit_conditions(
        _orders(spark, source), conditions, "revenue", ["currency"]
    )
    return audit.toDF(
        "currency", "revenue_kind", "order_count", "revenue_sum", "order_share"
    )


def duplicate_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders duplicated under different ids, with the first id of each duplicate group."""
    return find_duplicates_ignoring_id(
        TICKET_ORDERS.read(spark, source), "order_id"
    ).select(
        "order_id",
        col("first_id").alias("first_order_id"),
        "group_size",
        "user_id",
        "created_ts_msk",
        "event_id",
    )


def _orders(spark: SparkSession, source: Source) -> DataFrame:
    return TICKET_ORDERS.read(spark, source).withColumn(
        "currency", lower("currency_code")
    )
