"""Two-sample tests. Each reduces the data to a few sums and can test many segments in one job.

Result columns end in ``_a`` for the first sample and ``_b`` for the second. An undefined statistic
is null, as are its ``p_value`` and ``reject``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    var_samp,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import ColumnOrName, as_column, alias_columns
from metricworks.functions.probability import (
    Alternative,
    normal_p_value,
    student_p_value,
)
from metricworks.operators.joins import join_group_summary
from metricworks.operators.ordering import running_totals
from metricworks.operators.rank_distribution import append_exact_p_values

# The normal approximation for a proportion requires both successes and failures to exceed this.
MIN_OUTCOMES = 10
_CONTINUITY_CORRECTION = 0.5
_WEIGHT_COLUMNS = ("a", "b", "mass_a", "mass_b")


@dataclass(frozen=True)
class Comparison:
    """Samples ``a`` and ``b`` of the column ``group``; ``greater`` means that ``a`` is larger."""

    group: str
    a: object
    b: object
    alternative: Alternative = "two-sided"
    alpha: float = 0.05

    def __post_init__(self) -> None:
        if self.a == self.b:
            raise ValueError(f"cannot compare {self.a!r} with itself")
        if self.alternative not in get_args(Alternative):
            raise ValueError(f"the alternative is one of {get_args(Alternative)}")
        if not 0 < self.alpha < 1:
            raise ValueError(f"alpha lies between 0 and 1, not at {self.alpha}")

    def split(self, value: ColumnOrName) -> dict[str, Column]:
        """Return a column per sample that is ``value`` on that sample's rows and null elsewhere."""
        group, value = col(self.group), as_column(value)
        return {"a": when(group == self.a, value), "b": when(group == self.b, value)}

    def decide(self, df: DataFrame, p_value: Column) -> DataFrame:
        """Add ``p_value`` and ``reject``, which flags rejection of the null hypothesis."""
        results = df.withColumn("p_value", p_value)
        return results.withColumn("reject", col("p_value") <= self.alpha)


def proportion_test(
    df: DataFrame,
    successes: ColumnOrName,
    comparison: Comparison,
    by: Sequence[str] = (),
    trials: ColumnOrName | None = None,
) -> DataFrame:
    """Run a pooled two-proportion z-test.

    Each row is either one trial with a boolean outcome or a count of successes out of ``trials``.
    """
    sample_trials = comparison.split(lit(1) if trials is None else trials)
    sample_successes = comparison.split(as_column(successes).cast("bigint"))
    counts = df.groupBy(*by).agg(
        *[zeroifnull(F.sum(sample_trials[side])).alias(f"n_{side}") for side in "ab"],
        *[
            zeroifnull(F.sum(sample_successes[side])).alias(f"successes_{side}")
            for side in "ab"
        ],
    )
    return with_proportion_test(counts, comparison)


def with_proportion_test(counts: DataFrame, comparison: Comparison) -> DataFrame:
    """Add rates, the ``lift`` of b over a and z-test results from ``n_*`` and ``successes_*``."""
    n_a, n_b, successes_a, successes_b = map(
        col, ("n_a", "n_b", "successes_a", "successes_b")
    )
    rate_a = ratio(successes_a, n_a)
    rate_b = ratio(successes_b, n_b)
    pooled = ratio(successes_a + successes_b, n_a + n_b)
    variance = pooled * (1 - pooled)
    results = counts.withColumns(
        {
            "rate_a": rate_a,
            "rate_b": rate_b,
            "lift": rate_b - rate_a,
            "sample_ok": least(
                successes_a, successes_b, n_a - successes_a, n_b - successes_b
            )
            > MIN_OUTCOMES,
            "z_statistic": ratio(
                rate_a - rate_b, sqrt(ratio(variance, n_a) + ratio(variance, n_b))
            ),
        }
    )
    return comparison.decide(
        results, normal_p_value("z_statistic", comparison.alternative)
    )


def welch_test(
    df: DataFrame, value: ColumnOrName, comparison: Comparison, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test of two means, which does not assume equal variances. Nulls are skipped."""
    moments = {}
    for side, sample in comparison.split(as_column(value).cast("double")).items():
        moments[f"n_{side}"] = count(sample)
        moments[f"mean_{side}"] = avg(sample)
        moments[f"variance_{side}"] = _zero_if_constant(var_samp(sample), sample)
    return with_welch_test(df.groupBy(*by).agg(*alias_columns(moments)), comparison)


def weighted_welch_test(
    df: DataFrame,
    value: ColumnOrName,
    comparison: Comparison,
    by: Sequence[str] = (),
    *,
    frequency: ColumnOrName,
) -> DataFrame:
    """Run ``welch_test`` with ``frequency`` weights. ``df`` is read twice, so materialize it."""
    weights = _sample_weights(value, comparison, frequency)
    weighted = _with_weighted_values(
        df.select(*by, as_column(value).alias("value"), *alias_columns(weights))
    )
    totals = weighted.groupBy(*by).agg(
        *[F.sum(name).alias(f"{name}_total") for name in _WEIGHT_COLUMNS]
    )
    moments = alias_columns(_weighted_moments("a") | _weighted_moments("b"))
    grouped = join_group_summary(weighted, totals, by).groupBy(*by)
    return with_welch_test(grouped.agg(*moments), comparison)


def with_welch_test(moments: DataFrame, comparison: Comparison) -> DataFrame:
    """Add Welch's t-test results computed from ``n_*``, ``mean_*`` and ``variance_*``.

    The new columns are ``t_statistic``, ``freedom`` (degrees of freedom), ``p_value`` and
    ``reject``.
    """
    mean_var_a = ratio("variance_a", "n_a")
    mean_var_b = ratio("variance_b", "n_b")
    dof_denominator = ratio(mean_var_a**2, col("n_a") - 1) + ratio(
        mean_var_b**2, col("n_b") - 1
    )
    results = moments.withColumns(
        {
            "t_statistic": ratio(
                col("mean_a") - col("mean_b"), sqrt(mean_var_a + mean_var_b)
            ),
            "freedom": ratio((mean_var_a + mean_var_b) ** 2, dof_denominator),
        }
    )
    return comparison.decide(
        results, student_p_value("t_statistic", "freedom", comparison.alternative)
    )


def mann_whitney_test(
    df: DataFrame,
    value: ColumnOrName,
    comparison: Comparison,
    by: Sequence[str] = (),
    *,
    frequency: ColumnOrName | None = None,
    exact_up_to: int | None = None,
) -> DataFrame:
    """Run a Mann-Whitney U test using the normal approximation with tie and continuity corrections.

    ``u_statistic`` counts the pairs in which a is larger, with ties counting as half, and
    ``u_variance`` is 0 when nothing can be ranked. No cross join is needed: value counts are
    computed eagerly and multiplied by the other sample's running total. Nulls are skipped. The
    result includes the sample moments, so ``with_welch_test`` needs no second scan. Each row counts
    once, or ``frequency`` times if given.

    The approximation is poor for small samples. With ``exact_up_to``, the exact p-value is used if
    the smaller sample is at most that size and there are no ties. The added ``p_method`` column is
    then ``exact`` or ``normal``, or null when the p-value is null.
    """
    weights = _sample_weights(
        value, comparison, lit(1) if frequency is None else frequency
    )
    frequencies = df.groupBy(*by, as_column(value).alias("value")).agg(
        *[F.sum(weight).alias(side) for side, weight in weights.items()]
    )
    ranked = running_totals(
        _with_weighted_values(frequencies), _WEIGHT_COLUMNS, ["value"], by
    )

    tie_count = col("a") + col("b")
    total_count = col("a_total") + col("b_total")
    centered_rank = col("a_through") + col("b_through") - (tie_count + total_count) / 2
    sums = ranked.groupBy(*by).agg(
        *alias_columns(_weighted_moments("a") | _weighted_moments("b")),
        zeroifnull(F.sum(col("a") * (col("b_through") - col("b") / 2))).alias(
            "u_statistic"
        ),
        F.sum(tie_count * centered_rank * centered_rank).alias("rank_squares"),
        F.max(tie_count).alias("most_tied"),
    )

    num_pairs = col("n_a").cast("double") * col("n_b")
    n = col("n_a") + col("n_b")
    # The mid-rank variance gives the standard tie correction without catastrophic cancellation.
    variance = zeroifnull(ratio(num_pairs * col("rank_squares"), n * (n - 1.0)))
    centered_u = col("u_statistic") - num_pairs / 2
    corrected_u = {
        "greater": centered_u - _CONTINUITY_CORRECTION,
        "less": centered_u + _CONTINUITY_CORRECTION,
        "two-sided": greatest(F.abs(centered_u) - _CONTINUITY_CORRECTION, lit(0.0)),
    }[comparison.alternative]
    results = sums.withColumn("u_variance", variance)
    p_value = normal_p_value(
        ratio(corrected_u, sqrt("u_variance")), comparison.alternative
    )
    if exact_up_to is not None:
        results = _with_exact_p_values(results, comparison, exact_up_to)
        p_value = coalesce("exact_p", p_value)
    return comparison.decide(results, p_value).drop(
        "rank_squares", "most_tied", "exact_p"
    )


def _with_exact_p_values(
    results: DataFrame, comparison: Comparison, exact_up_to: int
) -> DataFrame:
    """Add ``p_method`` and ``exact_p``.

    Counting splits needs arbitrary-precision integers, so it runs in Python on one row per test.
    """
    is_exact = (least("n_a", "n_b") <= exact_up_to) & (col("most_tied") == 1)
    method = when(col("u_variance") > 0, when(is_exact, "exact").otherwise("normal"))
    results = results.withColumn("p_method", method)
    schema = StructType([*results.schema, StructField("exact_p", DoubleType())])
    append_p_values = partial(append_exact_p_values, alternative=comparison.alternative)
    return results.mapInArrow(append_p_values, schema)


def _sample_weights(
    value: ColumnOrName, comparison: Comparison, frequency: ColumnOrName
) -> dict[str, Column]:
    """Return each row's frequency weight in samples ``a`` and ``b``, or 0 if its value is null."""
    weights = comparison.split(when(as_column(value).isNotNull(), as_column(frequency)))
    return {side: zeroifnull(weight) for side, weight in weights.items()}


def _with_weighted_values(frequencies: DataFrame) -> DataFrame:
    value = col("value").cast("double")
    return frequencies.withColumns(
        {f"mass_{side}": zeroifnull(value * col(side)) for side in "ab"}
    )


def _weighted_moments(side: str) -> dict[str, Column]:
    value = col("value").cast("double")
    frequency = col(side)
    sample = when(frequency > 0, value)
    deviation = sample - ratio(f"mass_{side}_total", f"{side}_total")
    variance = ratio(F.sum(frequency * deviation * deviation), F.sum(frequency) - 1)
    return {
        f"n_{side}": zeroifnull(F.sum(frequency)),
        f"mean_{side}": ratio(F.sum(f"mass_{side}"), F.sum(frequency)),
        f"variance_{side}": _zero_if_constant(variance, sample),
    }


def _zero_if_constant(variance: Column, sample: Column) -> Column:
    """Set a constant sample's variance to 0, since rounding error can yield a huge t-statistic."""
    return variance * (F.min(sample) < F.max(sample)).cast("double")
