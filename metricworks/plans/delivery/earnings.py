"""Commission earnings of the delivery service by city, restaurant and dish."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, isnotnull, trunc

from metricworks.functions.arithmetic import ratio
from metricworks.operators.joins import join_lookup
from metricworks.operators.ordering import asc_nulls_last, top_k
from metricworks.plans.delivery.log import (
    END,
    START,
    round_money,
    commission_earned,
    read_period_events,
)
from metricworks.sources.inputs import Source
from metricworks.sources.scratch import materialize

_RESTAURANT_COLUMNS = ("rest_id", "chain_name", "cuisine")
_DISH_COLUMNS = ("dish_name", "spicy", "fish", "meat")


def delivery_average_order_value(
    spark: SparkSession, source: Source, *, start: date = START, end: date = END
) -> DataFrame:
    """Compute order count, total commission and commission per order for each city and month."""
    order_count = count_distinct("order_id")
    total_commission = F.sum("earned")
    return (
        _read_sales(spark, source, start, end)
        .groupBy("city_name", trunc("log_date", "month").alias("month_start"))
        .agg(
            order_count.alias("order_count"),
            round_money(total_commission).alias("commission_total"),
            round_money(ratio(total_commission, order_count)).alias(
                "average_order_value"
            ),
        )
    )


def delivery_top_restaurants(
    spark: SparkSession,
    source: Source,
    *,
    start: date = START,
    end: date = END,
    top: int = 3,
) -> DataFrame:
    """Return each city's top restaurants by commission, including unlisted restaurants."""
    return _top_by_ltv(_read_sales(spark, source, start, end), _RESTAURANT_COLUMNS, top)


def delivery_top_dishes(
    spark: SparkSession,
    source: Source,
    *,
    start: date = START,
    end: date = END,
    restaurants: int = 2,
    top: int = 5,
) -> DataFrame:
    """Return each city's top dishes by commission across its highest-earning listed restaurants.

    Branches of a chain share a menu, so their sales of the same dish are summed.
    """
    dish_sales = materialize(
        _read_sales(spark, source, start, end)
        .dropna(subset=["rest_id", "chain_name"])
        .groupBy("city_name", *_RESTAURANT_COLUMNS, *_DISH_COLUMNS)
        .agg(F.sum("earned").alias("earned"))
    )
    top_restaurants = _top_by_ltv(dish_sales, _RESTAURANT_COLUMNS, restaurants)
    candidate_dishes = join_lookup(
        dish_sales.dropna(subset="dish_name"),
        top_restaurants,
        ["city_name", *_RESTAURANT_COLUMNS],
        "semi",
        match_nulls=True,
        spread_by="dish_name",
    )
    return _top_by_ltv(candidate_dishes, ["chain_name", *_DISH_COLUMNS], top)


def _read_sales(
    spark: SparkSession, source: Source, start: date, end: date
) -> DataFrame:
    sales = read_period_events(spark, source, start, end).filter(isnotnull("revenue"))
    return sales.withColumn("earned", commission_earned())


def _top_by_ltv(sales: DataFrame, entity_columns: Sequence[str], top: int) -> DataFrame:
    entity_ltv = (
        sales.dropna(subset="earned")
        .groupBy("city_name", *entity_columns)
        .agg(round_money(F.sum("earned")).alias("ltv"))
    )
    return top_k(
        entity_ltv, top, [desc("ltv"), *asc_nulls_last(*entity_columns)], ["city_name"]
    )
