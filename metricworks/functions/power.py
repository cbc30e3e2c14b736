"""Power analysis: required sample size and duration for a two-arm test of proportions."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, ceil, lit, sqrt, when

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import ColumnOrName, as_column

_NEWTON_STEPS = 20


def sample_size(
    baseline: ColumnOrName,
    target: ColumnOrName,
    alpha: float = 0.05,
    power: float = 0.8,
) -> Column:
    """Return the unrounded sample size per arm needed to detect a change from baseline to target.

    Uses a two-sided test with Cohen's h as the effect size. The result is null when the rates are
    equal or either is outside [0, 1].
    """
    baseline = as_column(baseline)
    target = as_column(target)
    effect_size = 2 * (asin(sqrt(target)) - asin(sqrt(baseline)))
    units_per_arm = 2 * F.pow(
        ratio(lit(_detectable_shift(alpha, power)), effect_size), 2
    )
    return when(baseline.between(0, 1) & target.between(0, 1), units_per_arm)


def duration_days(units_per_arm: ColumnOrName, daily_users: ColumnOrName) -> Column:
    """Return the days of traffic needed to reach the sample size in both arms, rounded up."""
    return ceil(ratio(2 * as_column(units_per_arm), daily_users))


def _detectable_shift(alpha: float, power: float) -> float:
    """Solve for the mean of the z statistic at which a two-sided test has the given power."""
    if not 0 < alpha < power < 1:
        raise ValueError(
            f"need 0 < alpha < power < 1, got alpha={alpha} and power={power}"
        )
    normal = NormalDist()
    z_crit = normal.inv_cdf(1 - alpha / 2)
    shift = z_crit + normal.inv_cdf(power)
    for _ in range(_NEWTON_STEPS):
        current_power = normal.cdf(shift - z_crit) + normal.cdf(-shift - z_crit)
        shift -= (current_power - power) / (
            normal.pdf(shift - z_crit) - normal.pdf(shift + z_crit)
        )
    return shift
