"""Streaming daily metrics for the delivery dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from metricworks.operators.reshape import explode_labelled_rows, union_all
from metricworks.plans.delivery.log import round_money, commission_earned, is_order
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import DELIVERY_EVENTS
from metricworks.streaming.batches import (
    FILES_PER_BATCH,
    run_batches,
    aggregate_with_new_key_flag,
)

_CITY_DAY_KEYS = ("city_name", "log_date")
_COUNT_COLUMNS = ("visitors", "buyers", "order_count")
_METRICS_DDL = """
    city_name string, log_date date, visitors bigint, buyers bigint, order_count bigint,
    commission_total decimal(18,2)
"""


def stream_delivery_daily_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain exact visitor, buyer, order and commission totals in ``delivery_daily_metrics``.

    The table has one row per city and day. State is keyed by visitor and by order rather than by
    day, so a large city is distributed across all tasks and each batch only adds its new keys.
    """
    table = (
        JobOutput(spark, output)
        .table("delivery_daily_metrics")
        .create_if_absent(_METRICS_DDL)
    )
    events_df = DELIVERY_EVENTS.read_stream(spark, source, files_per_batch)
    members_df = aggregate_with_new_key_flag(
        _extract_metric_members(events_df),
        [*_CITY_DAY_KEYS, "figure", "member"],
        earned=F.sum("earned"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(_merge_metrics(table.read(), batch_df), batch_id=batch_id)

    run_batches(members_df, merge_batch, table, every_seconds, state_partitions)
    return table.read()


def _extract_metric_members(events_df: DataFrame) -> DataFrame:
    """Explode events into the IDs counted by each metric; commission uses a placeholder ID."""
    members = {
        "visitors": col("user_id"),
        "buyers": when(is_order(), col("user_id")),
        "order_count": when(isnotnull("revenue"), col("order_id").cast("string")),
    }
    metrics = {
        name: {"member": member, "earned": lit(None)}
        for name, member in members.items()
    }
    metrics["commission_total"] = {"member": lit(""), "earned": commission_earned()}
    city_events_df = events_df.filter(isnotnull("city_name"))
    return explode_labelled_rows(
        city_events_df, "figure", metrics, _CITY_DAY_KEYS
    ).dropna(subset="member")


def _merge_metrics(existing_df: DataFrame, members_df: DataFrame) -> DataFrame:
    updates_df = members_df.groupBy(*_CITY_DAY_KEYS).agg(
        *[
            count_if(col("is_new") & (col("figure") == name)).alias(name)
            for name in _COUNT_COLUMNS
        ],
        round_money(zeroifnull(F.max("earned"))).alias("commission_now"),
    )
    commission = coalesce(F.max("commission_now"), F.max("commission_total"))
    return (
        union_all([existing_df, updates_df])
        .groupBy(*_CITY_DAY_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            commission.alias("commission_total"),
        )
    )
