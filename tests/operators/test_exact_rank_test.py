"""Tests for exact Mann-Whitney p-values against brute-force enumeration of all rank splits."""

import math
import random
from fractions import Fraction
from itertools import accumulate, combinations, product

import pytest

from metricworks.operators.rank_distribution import exact_p_value, count_splits_up_to
from metricworks.operators.significance import Comparison, mann_whitney_test
from metricworks.plans.startups.funding import small_segment_rank_tests
from metricworks.sources.schemas import COMPANY_ROUNDS
from tests.comparison import assert_same_rows
from tests.frames import make_df, source


def enumerate_u_statistics(m, n):
    return [sum(ranks) - m * (m - 1) // 2 for ranks in combinations(range(m + n), m)]


def enumerated_p_value(a, b, alternative):
    u_values = enumerate_u_statistics(len(a), len(b))
    u = sum(x > y for x, y in product(a, b))
    tail_counts = {
        "less": sum(k <= u for k in u_values),
        "greater": sum(k >= u for k in u_values),
    }
    return min(
        tail_counts.get(alternative, 2 * min(tail_counts.values())) / len(u_values), 1
    )


@pytest.mark.parametrize("m, n", [(1, 1), (1, 19), (3, 3), (5, 2), (4, 11), (8, 9)])
def test_split_counts_match_enumeration_for_small_samples(m, n):
    u_values = enumerate_u_statistics(m, n)
    bounds = range(-1, m * n + 2)
    assert [count_splits_up_to(m, n, u) for u in bounds] == [
        sum(k <= u for k in u_values) for u in bounds
    ]


def test_split_counts_match_dynamic_programming_reference():
    m, n = 8, 120
    counts = [[1] + [0] * (m * n) for _ in range(m + 1)]
    for size_b, size_a in product(range(1, n + 1), range(1, m + 1)):
        # The largest value is either in sample B (U is unchanged) or in sample A (U grows by size_b).
        counts[size_a] = [
            x + y for x, y in zip(counts[size_a], [0] * size_b + counts[size_a - 1])
        ]
    assert [count_splits_up_to(m, n, u) for u in range(m * n + 1)] == list(
        accumulate(counts[m])
    )


def test_handles_extremely_unbalanced_sample_sizes():
    n = 10**10 + 1
    assert exact_p_value(1, n, n - 4, "greater") == 5 / (n + 1)
    assert Fraction(
        count_splits_up_to(7, n, 7 * n // 2), math.comb(n + 7, 7)
    ) == Fraction(1, 2)
    # Eight independent Uniform(0, 1) variables sum to less than 1 with probability 1 / 8!.
    assert exact_p_value(n, 8, n, "less") == pytest.approx(1 / math.factorial(8))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("alternative", ["less", "greater", "two-sided"])
def test_exact_method_applies_only_to_small_segments_without_ties(spark, alternative):
    rng, samples = random.Random(1), {}
    for m, n in product([1, 2, 4, 5], [1, 3, 5, 12]):
        values = rng.sample(range(100), m + n)
        samples[f"{m} {n}"] = values[:m], values[m:]
    samples |= {"tied": ([1, 1], [2, 3]), "all tied": ([1], [1]), None: ([1, None], [])}
    rows = [
        (segment, arm, x)
        for segment, arms in samples.items()
        for arm in (0, 1)
        for x in arms[arm]
    ]
    df = make_df(spark, "segment string, arm int, x int", rows)

    def run_mann_whitney(**options):
        comparison = Comparison("arm", 0, 1, alternative)
        result_df = mann_whitney_test(df, "x", comparison, ["segment"], **options)
        return {row.segment: row for row in result_df.collect()}

    approximate_results = run_mann_whitney()
    non_exact_methods = {
        "5 5": "normal",
        "5 12": "normal",
        "tied": "normal",
        "all tied": None,
        None: None,
    }
    for segment, row in run_mann_whitney(exact_up_to=4).items():
        assert row.p_method == non_exact_methods.get(segment, "exact")
        if segment in non_exact_methods:
            assert row.p_value == pytest.approx(approximate_results[segment].p_value)
        else:
            assert row.p_value == enumerated_p_value(*samples[segment], alternative)


def test_p_value_equal_to_alpha_rejects_null_hypothesis(spark):
    companies = [(" Acquired", total) for total in (4, 5, 6)] + [
        ("ipo", total) for total in (1, 2, 3)
    ]
    companies += [(None, 9), ("ipo", 0), ("ipo", None)]
    rows = [
        {
            "line_no": n,
            "company_id": n,
            "category_code": "Web ",
            "status": status,
            "funding_total": total,
        }
        for n, (status, total) in enumerate(companies)
    ]
    result_df = small_segment_rank_tests(spark, source(spark, {COMPANY_ROUNDS: rows}))
    assert_same_rows(
        result_df.collect(), [("web", None, 3, 3, 9.0, "exact", 0.05, True)]
    )
