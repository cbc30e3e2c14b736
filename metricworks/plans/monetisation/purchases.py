"""In-game purchase metrics: amounts, item popularity and purchase intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, isnotnull, lag, lit

from metricworks.functions.arithmetic import ratio
from metricworks.functions.bands import right_closed_band
from metricworks.operators import distribution
from metricworks.operators.distribution import Distribution
from metricworks.operators.joins import join_lookup
from metricworks.operators.profiling import row_count
from metricworks.operators.reshape import with_placeholder_rows
from metricworks.operators.segments import group_total
from metricworks.plans.monetisation.tables import is_paid, read_purchases
from metricworks.sources.inputs import Source
from metricworks.sources.schemas import ITEMS, PLAYERS
from metricworks.sources.scratch import materialize

# Purchase interval buckets and their inclusive upper bounds in days. The last bucket is unbounded.
PURCHASE_INTERVAL_BUCKETS = (
    "next_day",
    "within_week",
    "within_month",
    "within_quarter",
    "longer",
)
_INTERVAL_EDGES_DAYS = (1, 7, 30, 90)


def purchase_amount_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for purchase amounts and count zero-amount purchases.

    The median is the lower of the two middle amounts, so it is always an observed value.
    """
    purchases = read_purchases(spark, source)
    zero_count = distribution.count(col("value") == 0)
    amount_stats = Distribution.of(purchases, "amount").summarize(
        total_amount=distribution.total(),
        min_amount=distribution.minimum(),
        max_amount=distribution.maximum(),
        mean_amount=distribution.mean(),
        std_amount=distribution.stddev(),
        median_amount=distribution.discrete_quantile(0.5),
        zero_purchases=zero_count,
        zero_share=ratio(zero_count, distribution.count(), 4),
    )
    return amount_stats.select(row_count(purchases).alias("purchases"), "*")


def item_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each item's share of paid purchases and the share of all buyers who bought it.

    Items are grouped by name. Only purchases that match both the item and player tables are
    counted, but the ``user_share`` denominator includes all buyers.
    """
    paid_purchases = read_purchases(spark, source).filter(
        is_paid() & isnotnull("player_id")
    )
    catalogue = ITEMS.read(spark, source).withColumn("is_listed", lit(True))
    player_items = materialize(
        join_lookup(paid_purchases, catalogue, ["item_id"], "left")
        .groupBy("player_id", "is_listed", "item_name")
        .agg(count("*").alias("purchases"))
    )
    players = PLAYERS.read(spark, source).select("player_id")
    item_stats = materialize(
        join_lookup(
            player_items.filter("is_listed"),
            players,
            ["player_id"],
            spread_by="item_name",
        )
        .groupBy("item_name")
        .agg(F.sum("purchases").alias("purchase_count"), count("*").alias("buyers"))
    )
    total_purchases = item_stats.agg(F.sum("purchase_count")).scalar()
    total_buyers = row_count(player_items.select("player_id").distinct())
    return item_stats.withColumns(
        {
            "item_share": ratio("purchase_count", total_purchases, 4),
            "user_share": ratio("buyers", total_buyers, 4),
        }
    )


def purchase_wait_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of days between a buyer's purchase dates, which a mean would hide.

    Deduplicating by player and date first limits each window partition to one row per day.
    """
    player_dates = (
        read_purchases(spark, source)
        .filter(is_paid())
        .select("player_id", "purchase_date")
    )
    prev_date = lag("purchase_date").over(
        Window.partitionBy("player_id").orderBy("purchase_date")
    )
    intervals = (
        player_dates.dropna()
        .distinct()
        .select(datediff("purchase_date", prev_date).alias("days"))
        .dropna()
        .withColumn(
            "wait",
            right_closed_band("days", _INTERVAL_EDGES_DAYS, PURCHASE_INTERVAL_BUCKETS),
        )
    )
    return (
        with_placeholder_rows(intervals, "wait", PURCHASE_INTERVAL_BUCKETS)
        .groupBy("wait")
        .agg(count("days").alias("returns"), avg("days").alias("mean_days"))
        .withColumn("return_share", ratio("returns", group_total("returns", []), 4))
    )
