"""Player and purchase readers shared by the monetisation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from metricworks.functions.arithmetic import nan_to_null
from metricworks.operators.joins import JoinType, join_lookup
from metricworks.sources.inputs import Source
from metricworks.sources.schemas import PLAYERS, PURCHASES, RACES


def read_segmented_players(
    spark: SparkSession, source: Source, segment: str, how: JoinType
) -> DataFrame:
    """Read players with their ``segment`` column: ``race`` or any column of the player table.

    An ``inner`` join drops players with no matching race; a ``left`` join keeps them.
    """
    if segment != "race":
        return PLAYERS.read(spark, source, segment)
    players = PLAYERS.read(spark, source)
    races = RACES.read(spark, source)
    return join_lookup(players, races, ["race_id"], how, spread_by="player_id")


def read_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Read purchases, converting NaN amounts to null."""
    return PURCHASES.read(spark, source).withColumn("amount", nan_to_null("amount"))


def is_paid() -> Column:
    """Check whether the amount is positive. Zero-amount purchases are gifts or logging errors."""
    return col("amount") > 0
