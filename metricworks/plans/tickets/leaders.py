"""Leaderboards of the top regions and ticketing partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, zeroifnull

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import alias_columns
from metricworks.operators.joins import join_group_summary
from metricworks.operators.ordering import top_k
from metricworks.operators.reshape import explode_labelled_rows
from metricworks.operators.segments import group_total
from metricworks.plans.tickets.prepare import read_prepared_orders
from metricworks.sources.inputs import Source
from metricworks.sources.scratch import materialize

_REGION_RANKINGS = {"orders": "total_orders", "events": "unique_events"}


def ticket_region_leaderboard(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Rank the top regions separately by orders and by distinct events, with national shares."""
    regions = materialize(
        _aggregate_order_volumes(read_prepared_orders(spark, source), "region_name")
    )
    totals = regions.agg(
        F.sum("unique_events").alias("all_events"),
        F.sum("total_orders").alias("all_orders"),
    )
    shares = join_group_summary(regions, totals).select(
        *regions.columns,
        ratio("unique_events", "all_events", 4).alias("event_share"),
        ratio("total_orders", "all_orders", 4).alias("order_share"),
    )
    scores = {
        ranking: {"score": col(name)} for ranking, name in _REGION_RANKINGS.items()
    }
    scored_regions = explode_labelled_rows(
        shares, "ranked_by", scores, keep=shares.columns
    )
    return top_k(
        scored_regions, top, [desc("score"), asc("region_name")], ["ranked_by"]
    ).drop("score")


def ticket_partner_leaderboard(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the top partners by order count, with each one's share of their combined revenue."""
    partners = _aggregate_order_volumes(
        read_prepared_orders(spark, source),
        "service_name",
        total_revenue=zeroifnull(F.sum("revenue_rub")),
    )
    top_partners = top_k(partners, top, [desc("total_orders"), asc("service_name")])
    return top_partners.withColumn(
        "revenue_share", ratio("total_revenue", group_total("total_revenue", []))
    )


def _aggregate_order_volumes(
    orders: DataFrame, dimension: str, **extra_aggs: Column
) -> DataFrame:
    return (
        orders.dropna(subset=dimension)
        .groupBy(dimension)
        .agg(
            count_distinct("event_id").alias("unique_events"),
            count("*").alias("total_orders"),
            *alias_columns(extra_aggs),
        )
    )
