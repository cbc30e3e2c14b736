"""Test jobs that have no exact SQL equivalent against exact values from the same tables."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, xxhash64, zeroifnull

from metricworks.plans.conversion.events import approx_active_users
from metricworks.plans.conversion.readout import conversion_adjusted_effect
from metricworks.plans.plain_sql import load_sql
from metricworks.plans.quality.orders import approx_revenue_quantiles
from metricworks.plans.quality.tables import column_null_profile
from metricworks.plans.sessions.readout import session_lift_user_interval
from metricworks.plans.sessions.validity import session_false_alarm_rate
from metricworks.sources.schemas import AB_EVENTS, AB_PARTICIPANTS, APP_SESSIONS
from tests.awkward_tables import generate_edge_case_rows
from tests.comparison import assert_same_rows, connect, query
from tests.frames import source, write_parquet


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample", "built"])
def trial_tables(request, spark, sample_tables, tmp_path):
    """Return tables with enough valid users for an estimate; "built" also has edge-case rows."""
    if request.param == "sample":
        return sample_tables
    rng = random.Random(6)
    start = datetime(2020, 12, 1)
    source_tables = (AB_PARTICIPANTS, AB_EVENTS, APP_SESSIONS)
    rows = {
        table: generate_edge_case_rows(table, 60, seed=6) for table in source_tables
    }
    for i in range(900):
        user = {"user_id": f"u{i}", "test_group": rng.choice("AB")}
        device = rng.choice(["phone", "Phone", "tv", None])
        rows[AB_PARTICIPANTS].append(
            user | {"ab_test": "checkout_test", "device": device}
        )
        for name, days in (("registration", 0), ("purchase", rng.choice([-1, 7, 8]))):
            rows[AB_EVENTS].append(
                user | {"event_name": name, "event_dt": start + timedelta(days)}
            )
        session = user | {"page_counter": rng.choice([3, 4, None])}
        rows[APP_SESSIONS] += [session] * rng.randint(1, 6)
    for table, table_rows in rows.items():
        write_parquet(tmp_path / f"{table.name}.parquet", table, table_rows)
    return str(tmp_path)


def test_active_users(spark, tables):
    exact_counts = query(
        tables,
        """
        SELECT grain, date_trunc(grain, event_dt)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT unnest(['day', 'week', 'month']) AS grain, * FROM ab_events) GROUP BY ALL
        """,
    )
    # User cardinality is below the sketch capacity, so the counts are exact.
    assert_same_rows(approx_active_users(spark, tables).collect(), exact_counts)


def test_revenue_quantiles(spark, tables):
    sql = "SELECT lower(currency_code), list(revenue) FILTER (revenue NOTNULL) FROM ticket_orders"
    revenues = dict(query(tables, f"{sql} WHERE currency_code NOTNULL GROUP BY ALL"))
    estimates = approx_revenue_quantiles(spark, tables).collect()
    assert len(estimates) == 5 * len(revenues)
    for currency, percentile, count, estimate in estimates:
        ranks = 1 + np.flatnonzero(np.sort(revenues[currency]) == estimate)
        assert count == len(revenues[currency])
        assert np.abs(ranks - count * percentile / 100).min() <= 1 + count / 10_000


def test_lift_interval(spark, trial_tables):
    (users_a, rate_a, variance_a), (users_b, rate_b, variance_b) = query(
        trial_tables,
        """
        SELECT count(*), max(rate), sum(pow(s - rate * n, 2)) / pow(sum(n), 2)
        FROM (
            SELECT test_group, count(*) AS n, count(*) FILTER (page_counter >= 4) AS s,
                   sum(s) OVER arm / sum(n) OVER arm AS rate
            FROM app_sessions WHERE test_group IN ('A', 'B') GROUP BY test_group, user_id
            WINDOW arm AS (PARTITION BY test_group)
        ) GROUP BY test_group ORDER BY test_group
        """,
    )
    lift = rate_b - rate_a
    se = np.sqrt(variance_a + variance_b)
    result = session_lift_user_interval(spark, trial_tables).first()
    assert result[:3] == pytest.approx((users_a, users_b, lift))
    assert result[3:] == pytest.approx((lift - 1.96 * se, lift + 1.96 * se), abs=se / 4)


def test_adjusted_effect_solves_likelihood_equations(spark, trial_tables, out):
    users = query(
        trial_tables,
        f"""
        SELECT 'device_' || min(device), min(test_group), bool_or(converted)
        FROM ({load_sql("enrolment_outcomes")})
        WHERE ab_test = 'checkout_test' AND test_group IN ('A', 'B')
        GROUP BY user_id HAVING count(DISTINCT device) = 1
        """,
    )
    effects_df = conversion_adjusted_effect(spark, trial_tables, out.location)
    terms, counts, odds_ratios = zip(*effects_df.collect())
    terms_by_user = [
        {"intercept", device, f"arm_{arm.lower()}"} for device, arm, _ in users
    ]
    design = np.array(
        [[term in user_terms for term in terms] for user_terms in terms_by_user]
    )
    assert sorted(terms) == [
        "arm_b",
        *sorted({user[0] for user in users})[1:],
        "intercept",
    ]
    assert design.sum(axis=0).tolist() == list(counts)

    predicted = 1 / (1 + np.exp(-(design @ np.log(odds_ratios))))
    observed = np.array([converted for *_, converted in users])
    assert design.T @ (observed - predicted) == pytest.approx(0, abs=1e-8)
    assert out.last_report("conversion_adjusted_effect")["converged"]


def test_null_profile(spark, tables):
    profile = column_null_profile(spark, tables).collect()
    assert len(profile) == 76
    with connect(tables) as conn:
        for row in profile:
            sql = f"SELECT count(*), count({row.column_name}) FROM {row.table_name}"
            ((total, non_null),) = conn.sql(sql).fetchall()
            assert row[3:] == (
                total,
                non_null,
                total - non_null,
                (total - non_null) / total,
            )


def test_jobs_handle_empty_tables(spark, empty_tables):
    assert approx_active_users(spark, empty_tables).isEmpty()
    assert approx_revenue_quantiles(spark, empty_tables).isEmpty()
    assert session_lift_user_interval(spark, empty_tables).collect() == [
        (0, 0, None, None, None)
    ]
    terms = conversion_adjusted_effect(spark, empty_tables).collect()
    assert terms == [("intercept", 0, None), ("arm_b", 0, None)]
    profile = column_null_profile(spark, empty_tables).collect()
    assert [row[3:] for row in profile] == [(0, 0, 0, None)] * 76


def test_false_alarm_rate_matches_per_split_z_tests(spark, awkward_tables):
    assignments = array(
        *[xxhash64("user_id", lit(split)) < 0 for split in range(1, 31)]
    )
    history_df = APP_SESSIONS.read(spark, awkward_tables).filter("test_group IS NULL")
    sessions = history_df.select(zeroifnull("page_counter") >= 4, assignments).collect()
    y, in_b = map(np.array, zip(*sessions))
    z = np.array(
        [
            (y[~b].mean() - y[b].mean()) / np.sqrt(y.var() * (1 / sum(b) + 1 / sum(~b)))
            for b in in_b.T
        ]
    )
    result = session_false_alarm_rate(spark, awkward_tables, splits=30).first()
    assert result == pytest.approx((30, np.mean(np.abs(z) > 1.959964), z.std(ddof=1)))


@pytest.mark.parametrize("visits, false_alarms", [(1, 0.05), (9, 0.51)])
def test_false_alarm_rate_increases_with_correlated_sessions(
    spark, visits, false_alarms
):
    # Repeating each outcome n times adds no information but inflates z by a factor of sqrt(n).
    rows = [
        {"user_id": str(user), "page_counter": 2 + user % 3} for user in range(2000)
    ] * visits
    source_tables = source(spark, {APP_SESSIONS: rows})
    result = session_false_alarm_rate(spark, source_tables, splits=1000).first()
    assert result.tested_splits == 1000
    assert result.z_spread == pytest.approx(np.sqrt(visits), rel=0.07)
    assert result.false_alarm_rate == pytest.approx(false_alarms, rel=0.1, abs=0.02)
