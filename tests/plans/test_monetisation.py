"""Test monetisation reports on a game dataset small enough to verify by hand."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from metricworks.plans.monetisation import players, purchases
from metricworks.sources.schemas import ITEMS, PLAYERS, PURCHASES, RACES
from tests.comparison import assert_same_rows
from tests.frames import make_df


def day(offset):
    return date(2021, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def game(spark):
    """Return small game tables that cover purchase and join edge cases.

    Player 3 has only a zero-amount purchase, player 4 has no purchases, player 5 has an
    unknown race, and player 9 is missing from the players table.
    """
    rows = {
        PLAYERS: [
            (1, True, 1),
            (2, False, 1),
            (3, True, 2),
            (4, False, 2),
            (5, False, 7),
        ],
        RACES: [(1, "elf"), (2, "orc"), (3, "unplayed")],
        ITEMS: [(1, "sword"), (2, "sword"), (3, None)],
        PURCHASES: [
            (1, 1, day(0), 10.0),
            (1, 1, day(0), 10.0),
            (1, 2, day(1), 40.0),
            (2, 3, day(0), 20.0),
            (2, 8, day(8), 30.0),
            (2, 1, day(9), -10.0),
            (2, 1, day(9), math.nan),
            (3, 1, day(0), 0.0),
            (5, 1, None, 50.0),
            (9, 1, day(0), 60.0),
            (None, 1, day(0), 70.0),
        ],
    }
    return {
        table.name: make_df(spark, table.ddl, table_rows)
        for table, table_rows in rows.items()
    }


def test_payer_share_keeps_unknown_races(spark, game):
    by_race = [
        ("race", "elf", 2, 1, 0.5),
        ("race", "orc", 2, 1, 0.5),
        ("race", None, 1, 0, 0.0),
    ]
    shares = players.payer_share_by_race(spark, game).collect()
    assert_same_rows(shares, [("overall", None, 5, 2, 0.4), *by_race])


def test_funnel_subtracts_refunds_and_handles_race_without_buyers(spark, game):
    assert_same_rows(
        players.monetisation_funnel(spark, game).collect(),
        [
            ("elf", 2, 2, 1, 1.0, 0.5, 2.5, 20.0, 50.0),
            ("orc", 2, 0, 0, 0.0, *[None] * 4),
        ],
    )


def test_funnel_segments_by_any_player_column(spark, game):
    players_df = game["players"].withColumn("veteran", col("player_id") <= 1)
    funnel = players.monetisation_funnel(
        spark, game | {"players": players_df}, segment="veteran"
    )
    counts = funnel.select("veteran", "players", "buyers").collect()
    assert_same_rows(counts, [(True, 1, 1), (False, 4, 2)])


def test_spend_includes_players_without_purchases(spark, game):
    spend = players.spend_by_payer_flag(spark, game).collect()
    assert_same_rows(spend, [(True, 2, 1.5, 30.0), (False, 3, 1.0, 100 / 3)])


def test_two_eligible_buyers_are_assigned_top_two_frequency_tiers(spark, game):
    tiers = players.purchase_frequency_tiers(spark, game, min_purchases=2).collect()
    assert_same_rows(
        tiers, [("high", 1, 1, 1.0, 3.0, 0.5), ("moderate", 1, 0, 0.0, 2.0, 8.0)]
    )


def test_amount_summary_ignores_nan_and_uses_lower_median(spark, game):
    summary = purchases.purchase_amount_summary(spark, game).collect()
    assert_same_rows(
        summary, [(11, 280.0, -10.0, 70.0, 28.0, math.sqrt(6360 / 9), 20.0, 1, 0.1)]
    )


@pytest.mark.usefixtures("either_size")
def test_item_popularity_groups_by_name_and_includes_unmatched_buyers_in_total(
    spark, game
):
    items = purchases.item_popularity(spark, game).collect()
    assert_same_rows(items, [("sword", 4, 2, 0.8, 0.5), (None, 1, 1, 0.2, 0.25)])


def test_wait_distribution_uses_intervals_between_paid_purchase_dates(spark, game):
    empty_buckets = [
        (name, 0, None, 0.0) for name in ("within_week", "within_quarter", "longer")
    ]
    assert_same_rows(
        purchases.purchase_wait_distribution(spark, game).collect(),
        [("next_day", 1, 1.0, 0.5), ("within_month", 1, 8.0, 0.5), *empty_buckets],
    )
