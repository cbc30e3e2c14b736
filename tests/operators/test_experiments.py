"""Test assignment checks, attribution, bootstrap and adjusted odds against brute-force results."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from metricworks.operators.adjustment import fit_stratified_odds
from metricworks.operators.assignment import audience_overlap, with_overlap_counts
from metricworks.operators.attribution import AttributionWindow
from metricworks.operators.bootstrap import cluster_bootstrap_lift
from metricworks.operators.significance import Comparison
from tests.comparison import assert_same_rows
from tests.frames import make_df

ARMS = Comparison("arm", "A", "B")


@pytest.mark.usefixtures("either_size")
def test_overlap_counts_treat_endpoints_as_inclusive(spark):
    rng = random.Random(2)
    periods = [
        (n, start, start + rng.randrange(4)) for n, start in enumerate(range(30))
    ]
    expected = [
        (n, start, end, sum(a <= end and b >= start for m, a, b in periods if m != n))
        for n, start, end in periods
    ]
    df = make_df(spark, "id int, start int, end int", [*periods, (99, None, None)])
    counts_df = with_overlap_counts(df, "id", "start", "end", "others")
    assert_same_rows(counts_df.collect(), [*expected, (99, None, None, 0)])


@pytest.mark.usefixtures("either_size")
def test_audience_overlap_includes_disjoint_pairs(spark):
    audiences = {"B": {1, 2, 3}, "a": {2, 3, 4, 5}, "c": {3}, "я": {9}}
    rows = [(user, name) for name, users in audiences.items() for user in users] * 2
    expected = [
        (
            x,
            y,
            len(a - b),
            len(a & b),
            len(b - a),
            len(a & b) / len(a),
            len(a & b) / len(b),
        )
        for (x, a), (y, b) in combinations(audiences.items(), 2)
    ]
    overlap_df = audience_overlap(
        make_df(spark, "user int, test string", rows), "user", "test"
    )
    assert_same_rows(overlap_df.collect(), expected)


def test_audience_overlap_distributes_pairs_across_partitions(spark):
    overlap_df = audience_overlap(
        spark.range(2000).withColumn("test", col("id")), "id", "test"
    )
    # With a plain count, Spark would prune every column and coalesce the partitions.
    agg_exprs = [count("left_share"), F.max("right"), F.max("right_share")]
    partition_sizes = [
        row[1]
        for row in overlap_df.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
    ]
    assert sum(partition_sizes) == 1_999_000
    assert max(partition_sizes) < 1_999_000 / 3


@pytest.mark.parametrize("days", [1, 7])
def test_goals_reached_matches_brute_force_search(spark, days):
    rng = random.Random(days)
    timestamps = [
        datetime(1969, 12, 20) + timedelta(hours=6 * days * step, microseconds=offset)
        for step in range(16)
        for offset in (0, 1)
    ]
    event_types = ["open", "open", "cart", "pay", "pay", "pay", "view"]
    events = [
        (rng.randrange(500), rng.choice(timestamps), rng.choice(event_types))
        for _ in range(4000)
    ]
    first_open_times = {
        user: time
        for user, time, kind in sorted(events, reverse=True)
        if kind == "open"
    }
    expected = {
        (user, kind)
        for user, time, kind in events
        if kind in ("cart", "pay") and user in first_open_times
        if timedelta(0) <= time - first_open_times[user] <= timedelta(days)
    }
    window = AttributionWindow("user", "time", col("kind") == "open", days)
    events_df = make_df(spark, "user int, time timestamp_ntz, kind string", events)
    assert_same_rows(
        window.goals_reached(events_df, "kind", ["cart", "pay"]).collect(), expected
    )


def test_bootstrap_interval_matches_clustered_standard_error_and_is_deterministic(
    spark,
):
    rng = np.random.default_rng(1)
    rows, rates, variance = [], {}, 0.0
    for arm in "AB":
        trials = rng.geometric(0.2, 400)
        successes = rng.binomial(trials, rng.beta(0.3, 0.6, 400))
        for user in range(400):
            rows += [
                (arm, user, bool(n < successes[user])) for n in range(trials[user])
            ]
        rates[arm] = successes.sum() / trials.sum()
        variance += (((successes - rates[arm] * trials) / trials.sum()) ** 2).sum()
    lift = rates["B"] - rates["A"]
    std_error = math.sqrt(variance)

    sessions_df = make_df(spark, "arm string, user int, won boolean", rows)
    result = cluster_bootstrap_lift(sessions_df, "user", col("won"), ARMS).first()
    assert result[:3] == pytest.approx((400, 400, lift))
    assert result[3:] == pytest.approx(
        (lift - 1.96 * std_error, lift + 1.96 * std_error), abs=std_error / 4
    )
    repartitioned_df = sessions_df.repartition(3)
    assert (
        cluster_bootstrap_lift(repartitioned_df, "user", col("won"), ARMS).first()
        == result
    )


def test_bootstrap_returns_null_for_empty_arm(spark):
    sessions_df = make_df(
        spark, "arm string, user int, won boolean", [("A", 1, True), ("A", 1, None)]
    )
    with pytest.warns(UserWarning, match="100%"):
        result = cluster_bootstrap_lift(sessions_df, "user", col("won"), ARMS).first()
    assert result == (1, 0, None, None, None)


def test_bootstrap_warns_of_a_dominant_user(spark):
    rows = [(arm, user, user % 3 == 0) for arm in "AB" for user in range(300)]
    sessions_df = make_df(
        spark, "arm string, user int, won boolean", rows + [("B", -1, True)] * 150
    )
    with pytest.warns(UserWarning, match="one user has 33% of its arm's rows"):
        result = cluster_bootstrap_lift(sessions_df, "user", col("won"), ARMS).first()
    assert result.ci_low < 0 < result.lift < result.ci_high


def fit(spark, rows):
    df = make_df(spark, "device int, treated boolean, won boolean", rows)
    return fit_stratified_odds(df, "device", col("treated"), col("won"))


@pytest.mark.parametrize("effect", [0.3, -4.0])
def test_adjusted_odds_match_full_logistic_regression(spark, effect):
    rng = np.random.default_rng(8)
    device = rng.integers(0, 4, 3000)
    treated = rng.random(3000) < 0.2 + 0.2 * device
    outcome = rng.logistic(size=3000) < device - 1 + effect * treated
    design = np.column_stack([np.eye(4)[device], treated])
    weights = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (outcome - p)
        )

    all_success_stratum = [(4, True, True), (4, False, True)]
    result = fit(
        spark,
        [
            *zip(device.tolist(), treated.tolist(), outcome.tolist()),
            *all_success_stratum,
        ],
    )
    *odds, unbounded_odds = (row.base_odds for row in sorted(result.strata.collect()))
    assert not result.converged
    assert [*odds, result.odds_ratio] == pytest.approx(np.exp(weights), rel=1e-9)
    assert unbounded_odds is None


def test_separated_arms_have_no_finite_odds_ratio(spark):
    result = fit(spark, [(0, True, True), (0, False, True), (0, False, False)])
    assert not result.converged
    assert result.strata.collect() == [(0, 3, 1, None)]
