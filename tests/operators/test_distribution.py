"""Tests for exact summary statistics against NumPy, on the small- and large-table code paths."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from metricworks.operators import distribution
from metricworks.operators.distribution import Distribution, approximate_percentiles
from tests.comparison import assert_same_rows
from tests.frames import make_df

RNG = np.random.default_rng(5)
SAMPLES = {
    "long_tail": RNG.lognormal(5, 3, 1500),
    "both_signs": RNG.normal(0, 1000, 1001),
    "mostly_tied": RNG.choice([0.1, 0.1, 0.1, 0.0, -0.0, 7.5], 300),
    "within_one_bin": 1e5 + RNG.random(200),
    "tiny": RNG.normal(0, 1e-9, 101),
    None: np.array([4.0, 1.0, 3.0, 2.0]),
}
QUANTILE_LEVELS = (0, 1e-7, 0.01, 0.123456789012345, 0.5, 0.99, 0.999999, 1)


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (name, value) for name, values in SAMPLES.items() for value in [*values, None]
    ]
    return make_df(spark, "sample string, x double", rows)


@pytest.mark.usefixtures("either_size")
def test_continuous_and_discrete_quantiles_match_numpy(samples):
    methods = {
        "linear": distribution.quantile,
        "inverted_cdf": distribution.discrete_quantile,
    }
    aggregations = {
        f"{method}_{i}": methods[method](q)
        for method in methods
        for i, q in enumerate(QUANTILE_LEVELS)
    }
    actual = (
        Distribution.of(samples, "x", ["sample"]).summarize(**aggregations).collect()
    )
    assert len(actual) == len(SAMPLES)
    for name, *quantiles in actual:
        expected = [
            np.quantile(SAMPLES[name], q, method=method)
            for method in methods
            for q in QUANTILE_LEVELS
        ]
        assert quantiles == pytest.approx(expected, rel=1e-12, abs=0)


@pytest.mark.usefixtures("either_size")
def test_describe_matches_numpy(samples):
    expected = [
        (
            name,
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in SAMPLES.items()
    ]
    assert_same_rows(
        Distribution.of(samples, "x", ["sample"]).describe().collect(), expected
    )


@pytest.mark.usefixtures("either_size")
def test_describe_keeps_single_value_and_all_null_groups(spark):
    rows = [("none", None), ("one", 3), *[("several", n) for n in range(9)]]
    summary_df = Distribution.of(
        make_df(spark, "g string, x int", rows), "x", ["g"]
    ).describe()
    assert_same_rows(
        summary_df.filter("g != 'several'").collect(),
        [("none", 0, *[None] * 7), ("one", 1, 3.0, None, 3, 3.0, 3.0, 3.0, 3)],
    )


def test_quantile_between_tied_values_has_no_rounding_error(spark):
    capped_df = make_df(spark, "x double", [(0.1,)] * 5 + [(1234.56,)] * 38)
    summary_df = Distribution.of(capped_df, "x").summarize(
        limit=distribution.quantile(0.99)
    )
    assert summary_df.first().limit == 1234.56


@pytest.mark.usefixtures("either_size")
def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    values = [-100, 1, 2, 2, 3, 4, 4, 7, 7.001]
    box_stats_df = Distribution.of(
        make_df(spark, "x double", [(x,) for x in values]), "x"
    ).box_stats()
    assert_same_rows(box_stats_df.collect(), [(9, 2.0, 3.0, 4.0, 1.0, 7.0, 1, 1)])


def test_percentile_of_score_averages_tied_ranks(spark):
    dist = Distribution.of(make_df(spark, "x int", [(1,), (2,), (3,), (3,), (4,)]), "x")
    scores = {"below": 0, "between": 2.5, "tied": 3, "above": 9}
    percentile_ranks = {
        name: distribution.percentile_of_score(lit(score))
        for name, score in scores.items()
    }
    assert dist.summarize(**percentile_ranks).first() == (0, 40, 70, 100)


def test_approximate_percentiles_stay_within_rank_error(spark):
    size = 300_000
    shuffled_ranks_df = spark.range(size).select(
        (col("id") * 7919 % size + 1).alias("x")
    )
    estimates = approximate_percentiles(
        shuffled_ranks_df, "x", [1, 50, 99], []
    ).collect()
    assert [row.percent_level for row in estimates] == [1, 50, 99]
    for percent, count, estimate in estimates:
        assert count == size
        assert abs(estimate - size * percent / 100) <= size * 1e-4 + 1
