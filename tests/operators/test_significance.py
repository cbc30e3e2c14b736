"""Check significance test statistics against pairwise counting and textbook formulas."""

import math
from collections import Counter
from statistics import NormalDist, fmean, variance

import numpy as np
import pytest
from pyspark.sql.functions import col

from metricworks.operators.significance import (
    Comparison,
    mann_whitney_test,
    proportion_test,
    weighted_welch_test,
    welch_test,
    with_proportion_test,
    with_welch_test,
)
from tests.frames import make_df

ARMS = Comparison("arm", "A", "B")
RNG = np.random.default_rng(3)
FIRST = RNG.poisson(4.5, 90).tolist()
SECOND = RNG.poisson(4, 60).tolist()


def make_samples_df(spark, first, second):
    rows = [
        *(("A", x) for x in first),
        *(("B", x) for x in second),
        ("A", None),
        ("C", 4.25),
    ]
    return make_df(spark, "arm string, x double", rows)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("alternative", ["greater", "less", "two-sided"])
def test_mann_whitney_matches_pairwise_counting(spark, alternative):
    u = sum((a > b) + (a == b) / 2 for a in FIRST for b in SECOND)
    num_pairs = len(FIRST) * len(SECOND)
    n = len(FIRST) + len(SECOND)
    tie_term = sum(t**3 - t for t in Counter(FIRST + SECOND).values())
    null_dist = NormalDist(
        num_pairs / 2, math.sqrt(num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1))))
    )
    p_values = {"greater": 1 - null_dist.cdf(u - 0.5), "less": null_dist.cdf(u + 0.5)}
    p_values["two-sided"] = 2 * min(p_values.values())

    comparison = Comparison("arm", "A", "B", alternative)
    result = mann_whitney_test(
        make_samples_df(spark, FIRST, SECOND), "x", comparison
    ).first()
    assert (result.n_a, result.n_b, result.u_statistic) == (90, 60, u)
    assert result.p_value == pytest.approx(p_values[alternative], rel=1e-9)
    assert result.reject == (p_values[alternative] <= 0.05)


@pytest.mark.parametrize(
    "first, second, u, p_value",
    [([1, 2], [], 0, None), ([3, 3], [3, 3, 3], 3, None), ([1, 2], [1, 2], 2, 1)],
    ids=["empty sample", "all tied", "identical samples"],
)
def test_mann_whitney_handles_degenerate_samples(spark, first, second, u, p_value):
    result = mann_whitney_test(make_samples_df(spark, first, second), "x", ARMS).first()
    assert (result.u_statistic, result.p_value) == (u, p_value)


@pytest.mark.parametrize(
    "of_rows, of_counts",
    [(welch_test, weighted_welch_test), (mann_whitney_test, mann_whitney_test)],
    ids=["welch", "mann_whitney"],
)
def test_frequency_table_and_raw_rows_give_same_result(spark, of_rows, of_counts):
    df = make_samples_df(spark, FIRST, SECOND)
    result = of_counts(
        df.groupBy("arm", "x").count(), "x", ARMS, frequency="count"
    ).first()
    assert result.asDict() == pytest.approx(of_rows(df, "x", ARMS).first().asDict())


def test_welch_from_raw_rows_and_mann_whitney_moments_matches_formula(spark):
    mean_variances = variance(FIRST) / 90, variance(SECOND) / 60
    t = (fmean(FIRST) - fmean(SECOND)) / math.sqrt(sum(mean_variances))
    dof = sum(mean_variances) ** 2 / (
        mean_variances[0] ** 2 / 89 + mean_variances[1] ** 2 / 59
    )
    df = make_samples_df(spark, FIRST, SECOND)
    from_moments_df = with_welch_test(mann_whitney_test(df, "x", ARMS), ARMS)
    for result_df in (welch_test(df, "x", ARMS), from_moments_df):
        assert result_df.select("t_statistic", "freedom").first() == pytest.approx(
            (t, dof)
        )


@pytest.mark.parametrize(
    "first, second", [([1], [1, 2]), ([], [1, 2]), ([0.1] * 23, [0.7] * 51)], ids=str
)
def test_welch_is_undefined_without_a_standard_error(spark, first, second):
    result = welch_test(make_samples_df(spark, first, second), "x", ARMS).first()
    assert (result.t_statistic, result.freedom, result.p_value, result.reject) == (
        None,
    ) * 4


def test_proportion_test_on_individual_trials_matches_formula(spark):
    df = make_samples_df(spark, [1] * 30 + [0] * 69, [1] * 45 + [0] * 55)
    result = proportion_test(
        df, col("x") > 0, Comparison("arm", "A", "B", "less")
    ).first()
    z = -0.15 / math.sqrt(0.375 * 0.625 / 50)
    assert (result.n_a, result.n_b, result.sample_ok, result.reject) == (
        100,
        100,
        True,
        True,
    )
    assert (result.lift, result.z_statistic) == pytest.approx((0.15, z))
    assert result.p_value == pytest.approx(NormalDist().cdf(z))


def test_proportion_test_handles_extreme_counts(spark):
    trillion = 10**12
    cases = [
        (0, 5, 0, 2),
        (5, 5, 5, 5),
        (4 * trillion, 4 * trillion, trillion, trillion),
    ]
    counts_df = make_df(
        spark, "n_a long, n_b long, successes_a long, successes_b long", cases
    )
    assert [row.p_value for row in with_proportion_test(counts_df, ARMS).collect()] == [
        None,
        None,
        1,
    ]


def test_comparison_rejects_identical_arms():
    with pytest.raises(ValueError, match="itself"):
        Comparison("arm", "A", "A")
