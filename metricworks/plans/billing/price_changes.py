"""Billing with effective-dated tariff prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
)

from metricworks.plans.billing.bills import join_contracts
from metricworks.plans.billing.tariffs import with_charges
from metricworks.plans.billing.usage import (
    BILLED_TOTALS,
    USER_MONTH,
    aggregate_monthly_usage,
    to_meter_readings,
)
from metricworks.sources.inputs import Source
from metricworks.sources.schemas import SUBSCRIBERS, TARIFFS, USAGE_RECORDS

_UNIT_PRICES = {
    "price_per_minute": "minute_price",
    "price_per_gb": "gb_price",
    "price_per_message": "message_price",
}


def tariff_change_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Bill each month at the prices then in effect, with the cost impact of the last price change.

    Prices come from the ``tariffs`` table as of the first day of the month, so a mid-month change
    applies from the next month and never alters an earlier bill. ``cost_change`` is relative to
    the same usage at the previous prices. Bills without prices are kept with null amounts.
    """
    usage = aggregate_monthly_usage(
        to_meter_readings(USAGE_RECORDS.read(spark, source))
    )
    histories = _price_histories(TARIFFS.read(spark, source))
    history_to_date = F.filter(
        "history", lambda prices: prices["valid_from"] <= col("dt_month")
    )
    bills = join_contracts(usage, SUBSCRIBERS.read(spark, source), histories).select(
        *USER_MONTH, "tariff", *BILLED_TOTALS, history_to_date.alias("history")
    )

    def apply_prices(df: DataFrame, history_index: int) -> DataFrame:
        with_prices = df.withColumn(
            "prices", try_element_at("history", lit(history_index))
        )
        return with_charges(with_prices.select(*df.columns, "prices.*"))

    baseline = apply_prices(bills, -2).select(
        *bills.columns, col("total_cost").alias("former_cost")
    )
    return apply_prices(baseline, -1).select(
        *USER_MONTH,
        "tariff",
        "price_id",
        "monthly_fee",
        col("total_cost").cast("double"),
        (col("total_cost") - col("former_cost")).cast("double").alias("cost_change"),
    )


def _price_histories(tariffs: DataFrame) -> DataFrame:
    """Collect each tariff's prices in date order, keeping the highest ``price_id`` per date."""
    entries = tariffs.withColumnsRenamed(_UNIT_PRICES | {"tariff_name": "tariff"})
    prices = struct("valid_from", *entries.drop("tariff", "valid_from").columns)
    return (
        entries.groupBy("tariff", "valid_from")
        .agg(max_by(prices, "price_id").alias("prices"))
        .groupBy("tariff")
        .agg(sort_array(collect_list("prices")).alias("history"))
    )
