"""Tests of tail probabilities and sample sizes against closed-form results."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import array, lit

from metricworks.functions.power import duration_days, sample_size
from metricworks.functions.probability import normal_p_value, student_p_value


def evaluate_scalar(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize("z", [-12.0, -1.7, 0.0, 3.0])
def test_normal_p_value_preserves_relative_precision(spark, z):
    expected = {
        "less": math.erfc(-z / math.sqrt(2)) / 2,
        "greater": math.erfc(z / math.sqrt(2)) / 2,
        "two-sided": math.erfc(abs(z) / math.sqrt(2)),
    }
    actual = evaluate_scalar(
        spark, array(*[normal_p_value(lit(z), alternative) for alternative in expected])
    )
    assert actual == pytest.approx(list(expected.values()), rel=1e-12, abs=0)


@pytest.mark.parametrize("t", [-30.0, -1.0, 0.0, 2.0])
def test_student_p_value_for_one_and_two_degrees_of_freedom(spark, t):
    p_values = [student_p_value(lit(t), lit(dof), "greater") for dof in (1.0, 2.0)]
    expected = [0.5 - math.atan(t) / math.pi, 0.5 - t / (2 * math.sqrt(2 + t * t))]
    assert evaluate_scalar(spark, array(*p_values)) == pytest.approx(
        expected, rel=1e-10
    )


def test_student_p_value_converges_smoothly_to_normal(spark):
    degrees_of_freedom = (1e6, 1e6 + 1, 1e13)
    p_values = [
        student_p_value(lit(2.5), lit(dof), "two-sided") for dof in degrees_of_freedom
    ]
    p_below, p_above, p_asymptotic = evaluate_scalar(spark, array(*p_values))
    assert p_above == pytest.approx(p_below, rel=1e-8)
    assert p_asymptotic == pytest.approx(math.erfc(2.5 / math.sqrt(2)), rel=1e-10)


def test_null_statistic_returns_null_p_value(spark):
    null_value = lit(None).cast("double")
    assert (
        evaluate_scalar(spark, student_p_value(null_value, null_value, "two-sided"))
        is None
    )


def test_unknown_alternative_raises(spark):
    with pytest.raises(ValueError, match="smaller"):
        normal_p_value(lit(1.0), "smaller")


@pytest.mark.parametrize("alpha, power", [(0.05, 0.8), (0.01, 0.95), (0.4, 0.5)])
def test_sample_size_achieves_target_power(spark, alpha, power):
    size = evaluate_scalar(spark, sample_size(lit(0.3), lit(0.33), alpha, power))
    shift = (
        2
        * (math.asin(math.sqrt(0.33)) - math.asin(math.sqrt(0.3)))
        * math.sqrt(size / 2)
    )
    z_crit = NormalDist().inv_cdf(1 - alpha / 2)
    alt_dist = NormalDist(shift)
    assert 1 - alt_dist.cdf(z_crit) + alt_dist.cdf(-z_crit) == pytest.approx(
        power, abs=1e-12
    )


def test_sample_size_and_duration_match_reference_values(spark):
    size = sample_size(lit(0.3), lit(0.309))
    assert evaluate_scalar(spark, size) == pytest.approx(41_040.69, abs=0.01)
    assert evaluate_scalar(spark, duration_days(size, lit(9_908))) == 9


@pytest.mark.parametrize("baseline, target", [(0.0, 0.0), (0.99, 1.01)])
def test_sample_size_is_null_for_invalid_effects(spark, baseline, target):
    assert evaluate_scalar(spark, sample_size(lit(baseline), lit(target))) is None
