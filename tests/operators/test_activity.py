"""Tests for activity metrics, with retention checked against a set-based Python reference."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, floor, lit

from metricworks.operators.activity import (
    Retention,
    estimate_active_users,
    mean_gap_days,
)
from tests.comparison import assert_same_rows
from tests.frames import make_df

START, END = date(2021, 1, 20), date(2021, 6, 10)
LOG_DDL = "user int, first_day date, day date"


def generate_activity_log():
    rng = random.Random(4)
    days = [START + timedelta(offset) for offset in range(-5, 150)]
    first_days = {user: [*rng.sample(days, 2), None] for user in [*range(60), None]}
    users = rng.choices(list(first_days), k=3000)
    return [(user, rng.choice(first_days[user]), rng.choice(days)) for user in users]


def reference_retention(log, horizon, cohort_key):
    active_user_days = {(user, day) for user, _, day in log if day <= END}
    cohort_users = defaultdict(set)
    retained_users = defaultdict(set)
    for user, first_day, _ in log:
        if (
            user is not None
            and first_day
            and START <= first_day <= END - timedelta(horizon)
        ):
            cohort_users[cohort_key(first_day)].add(user)
            for age in range(horizon + 1):
                if (user, first_day + timedelta(age)) in active_user_days:
                    retained_users[cohort_key(first_day), age].add(user)
    return [
        (
            *cohort,
            age,
            len(users),
            int(100 * len(users) / len(cohort_users[cohort]) + 0.5) / 100,
        )
        for (cohort, age), users in retained_users.items()
    ]


@pytest.mark.parametrize("horizon", [0, 7, 90])
def test_retention_over_periods_spanning_multiple_bitmasks(spark, horizon):
    rows = generate_activity_log()
    log_df = make_df(spark, LOG_DDL, rows)
    retention = Retention("user", "first_day", "day", START, END, horizon)
    assert_same_rows(
        retention.overall(log_df).collect(),
        reference_retention(rows, horizon, lambda day: ()),
    )
    assert_same_rows(
        retention.by_cohort(log_df, base="cohort_size").collect(),
        reference_retention(rows, horizon, lambda day: (day.replace(day=1),)),
    )


def test_retention_rates_are_relative_to_running_max(spark):
    visits = [(1, 0), (1, 1), (2, 1), (2, 2), (3, -1), (3, 8)]
    log_df = make_df(
        spark, LOG_DDL, [(user, START, START + timedelta(age)) for user, age in visits]
    )
    rates_df = (
        Retention("user", "first_day", "day", START, END)
        .by_cohort(log_df)
        .drop("cohort_month")
    )
    assert_same_rows(rates_df.collect(), [(0, 1, 1.0), (1, 2, 1.0), (2, 1, 0.5)])


def test_period_shorter_than_horizon_has_no_cohorts(spark):
    log_df = make_df(spark, LOG_DDL, [(1, START, START)])
    assert Retention("user", "first_day", "day", START, START).overall(log_df).isEmpty()


def test_active_user_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    # On day d (zero-based) of February 2021, users 10000 * d to 10000 * d + 29999 are active.
    day = floor(col("id") / 30_000).cast("int")
    log_df = spark.range(300_000).select(
        (col("id") % 30_000 + 10_000 * day).cast("string").alias("user"),
        date_add(lit(date(2021, 2, 1)), day).alias("time"),
    )
    estimates = estimate_active_users(log_df, "user", "time").collect()
    assert len(estimates) == 10 + 2 + 1
    for row in estimates:
        days = row.event_count // 30_000
        assert row.active_users == pytest.approx(20_000 + 10_000 * days, rel=0.03)

    with_duplicates = estimate_active_users(
        log_df.union(log_df).repartition(5), "user", "time"
    ).collect()
    assert_same_rows(
        with_duplicates,
        [(grain, start, 2 * n, users) for grain, start, n, users in estimates],
    )


def test_mean_gap_counts_same_day_rows(spark):
    rows = [(1, START + timedelta(offset)) for offset in (0, 0, 3, 10)] + [(2, START)]
    gaps_df = (
        make_df(spark, "user int, day date", rows)
        .groupBy("user")
        .agg(mean_gap_days("day", 2))
    )
    assert dict(gaps_df.collect()) == {1: 3.33, 2: None}
