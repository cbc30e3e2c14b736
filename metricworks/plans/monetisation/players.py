"""Player monetisation metrics: payer share, spend and purchase frequency.

Purchases are aggregated to one row per player before joining to the player table, which avoids
join skew even if one player accounts for a third of all purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.operators.activity import mean_gap_days
from metricworks.operators.ordering import with_ntile
from metricworks.operators.reshape import union_with_label
from metricworks.plans.monetisation.tables import (
    is_paid,
    read_purchases,
    read_segmented_players,
)
from metricworks.sources.inputs import Source
from metricworks.sources.schemas import PLAYERS

# Ordered from the shortest purchase interval to the longest.
FREQUENCY_TIERS = ("high", "moderate", "low")


def payer_share_by_race(
    spark: SparkSession, source: Source, *, segment: str = "race"
) -> DataFrame:
    """Compute the share of players who spend real money, overall and per segment."""
    segment_counts = (
        read_segmented_players(spark, source, segment, "left")
        .groupBy(segment)
        .agg(count("*").alias("players"), count_if("is_payer").alias("payers"))
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in ("players", "payers")]
    counts = union_with_label(
        {segment: segment_counts, "overall": segment_counts.agg(*totals)}, "grain"
    )
    return counts.withColumn("payer_share", ratio("payers", "players", 2))


def monetisation_funnel(
    spark: SparkSession, source: Source, *, segment: str = "race"
) -> DataFrame:
    """Compute the player -> buyer -> paying buyer funnel and buyer spend for each segment.

    A race that needs far more purchases than others to progress indicates poor game balance.
    """
    player_spend = (
        read_purchases(spark, source)
        .groupBy("player_id")
        .agg(count_if(is_paid()).alias("purchases"), F.sum("amount").alias("amount"))
    )
    is_buyer = col("purchases") > 0
    player_count = count("*")
    buyer_count = count_if(is_buyer)
    paying_buyer_count = count_if(is_buyer & col("is_payer"))
    purchase_count = F.sum("purchases")
    total_amount = F.sum("amount")
    return (
        read_segmented_players(spark, source, segment, "inner")
        .join(player_spend, "player_id", "left")
        .groupBy(segment)
        .agg(
            player_count.alias("players"),
            buyer_count.alias("buyers"),
            paying_buyer_count.alias("paying_buyers"),
            ratio(buyer_count, player_count, 2).alias("buyer_share"),
            ratio(paying_buyer_count, buyer_count, 2).alias("payer_share"),
            ratio(purchase_count, buyer_count, 2).alias("purchases_per_buyer"),
            ratio(total_amount, purchase_count).alias("amount_per_purchase"),
            ratio(total_amount, buyer_count).alias("amount_per_buyer"),
        )
    )


def spend_by_payer_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean purchase count and spend for payers and non-payers, including non-buyers."""
    player_spend = (
        read_purchases(spark, source)
        .filter(is_paid())
        .groupBy("player_id")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    player_count = count("*")
    return (
        PLAYERS.read(spark, source)
        .join(player_spend, "player_id", "left")
        .groupBy("is_payer")
        .agg(
            player_count.alias("players"),
            ratio(zeroifnull(F.sum("purchases")), player_count, 2).alias(
                "purchases_per_player"
            ),
            ratio(F.sum("amount"), player_count).alias("amount_per_player"),
        )
    )


def purchase_frequency_tiers(
    spark: SparkSession, source: Source, *, min_purchases: int = 25
) -> DataFrame:
    """Bucket regular buyers into tertiles by mean purchase interval and summarise each tier."""
    regular_buyers = (
        read_purchases(spark, source)
        .filter(is_paid() & isnotnull("purchase_date"))
        .groupBy("player_id")
        .agg(
            count("*").alias("purchases"),
            mean_gap_days("purchase_date", 2).alias("gap"),
        )
        .filter(col("purchases") >= min_purchases)
        .join(PLAYERS.read(spark, source).select("player_id", "is_payer"), "player_id")
    )
    tiered_buyers = with_ntile(
        regular_buyers, len(FREQUENCY_TIERS), ["gap", "player_id"], "number"
    )
    player_count = count("*")
    payer_count = count_if("is_payer")
    tier = get(lit(list(FREQUENCY_TIERS)), col("number") - 1).alias("tier")
    return tiered_buyers.groupBy(tier).agg(
        player_count.alias("players"),
        payer_count.alias("payers"),
        ratio(payer_count, player_count, 2).alias("payer_share"),
        ratio(F.sum("purchases"), player_count, 2).alias("purchases_per_player"),
        avg("gap").alias("mean_gap_days"),
    )
