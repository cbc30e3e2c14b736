"""P-values for normal, Student's t and chi-square statistics.

Spark SQL has no error, beta or gamma function, so these call the Commons Math classes that ship
with Spark. Reflection has a high per-row cost, so apply them after aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, reflect, sqrt, when

from metricworks.functions.columns import ColumnOrName, all_of, as_column

Alternative = Literal["two-sided", "less", "greater"]

# Above this many degrees of freedom, the beta function's argument is too close to 1 to be
# accurate, while a corrected normal approximation already agrees to about ten digits.
_NORMAL_APPROX_MIN_DOF = 1e6


def normal_tail(z: Column) -> Column:
    """Return the upper-tail probability of the standard normal distribution at ``z``."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def student_tail(t: Column, dof: Column) -> Column:
    """Return the upper-tail probability of Student's t with ``dof`` degrees of freedom."""
    t_squared = t * t
    z = t * (1 - 0.25 / dof) / sqrt(1 + t_squared / (2 * dof))
    two_sided_p = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, lit(0.5)
    )
    return (
        when(dof > _NORMAL_APPROX_MIN_DOF, normal_tail(z))
        .when(t >= 0, two_sided_p / 2)
        .otherwise(1 - two_sided_p / 2)
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability with ``dof`` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def normal_p_value(z: ColumnOrName, alternative: Alternative) -> Column:
    """Return the p-value of a z statistic, or null if the statistic is null."""
    return _p_value(normal_tail, as_column(z), alternative)


def student_p_value(
    t: ColumnOrName, dof: ColumnOrName, alternative: Alternative
) -> Column:
    """Return the p-value of a t statistic, or null if the statistic is null."""
    return _p_value(
        lambda x: student_tail(x, as_column(dof)), as_column(t), alternative
    )


def _p_value(
    upper_tail: Callable[[Column], Column], statistic: Column, alternative: str
) -> Column:
    match alternative:
        case "greater":
            return upper_tail(statistic)
        case "less":
            return upper_tail(-statistic)
        case "two-sided":
            return 2 * upper_tail(F.abs(statistic))
    raise ValueError(
        f"alternative must be two-sided, less or greater, not {alternative!r}"
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    call = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *args
    )
    return when(all_of(map(isnotnull, args)), call).cast("double")
