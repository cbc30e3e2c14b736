"""A treatment's odds ratio, adjusted for one categorical covariate by logistic regression.

The model gives every stratum its own base odds and all of them one treatment odds ratio. For a
given ratio, each stratum's best base odds solve a quadratic. The fit is therefore a search over a
single number, each step one aggregate over the strata, however many strata there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, sqrt, when

from metricworks.functions.arithmetic import ratio
from metricworks.sources.scratch import materialize

_MAX_ITERATIONS = 50
# Newton's method squares its error, so after a step this small about 1e-12 remains.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_STEP_SIZE = 1.0


@dataclass(frozen=True)
class StratifiedFit:
    """The maximum-likelihood fit.

    ``strata`` has ``stratum``, ``units``, ``treated`` and the fitted ``base_odds`` of untreated
    units. A stratum with only one outcome has no finite odds and says nothing about the
    treatment: its odds are null, and the others are fitted as if it were absent.
    """

    strata: DataFrame
    odds_ratio: float | None
    steps: int

    @property
    def converged(self) -> bool:
        """Whether a finite best fit of every term exists and was reached. Runs a small job."""
        return (
            self.odds_ratio is not None
            and self.strata.filter(isnull("base_odds")).isEmpty()
        )


def fit_stratified_odds(
    units: DataFrame, stratum: str, treated: Column, success: Column
) -> StratifiedFit:
    """Fit the unpenalised model of ``success`` on ``treated`` and the stratum."""
    strata = materialize(
        units.groupBy(col(stratum).alias("stratum")).agg(
            count("*").alias("units"),
            count_if(treated).alias("treated"),
            count_if(success).alias("successes"),
            count_if(treated & success).alias("treated_successes"),
        )
    )
    odds_ratio, steps = _fit_odds_ratio(strata)
    base_odds = (
        lit(None).cast("double") if odds_ratio is None else _baseline_odds(odds_ratio)
    )
    fitted = strata.select("stratum", "units", "treated", base_odds.alias("base_odds"))
    return StratifiedFit(fitted, odds_ratio, steps)


def _fit_odds_ratio(strata: DataFrame) -> tuple[float | None, int]:
    odds_ratio = _mantel_haenszel_odds_ratio(strata)
    if odds_ratio is None:
        return None, 0
    for steps in range(1, _MAX_ITERATIONS + 1):
        step = _newton_step(strata, odds_ratio)
        odds_ratio *= math.exp(max(-_MAX_STEP_SIZE, min(_MAX_STEP_SIZE, step)))
        if abs(step) < _CONVERGENCE_TOLERANCE:
            return odds_ratio, steps
    return None, _MAX_ITERATIONS


def _mantel_haenszel_odds_ratio(strata: DataFrame) -> float | None:
    """A close first guess. It is finite and positive exactly when the best fit is."""
    treated_won = col("treated_successes")
    treated_lost = col("treated") - treated_won
    control_won = col("successes") - treated_won
    control_lost = col("units") - col("treated") - control_won
    in_favour, against = strata.agg(
        F.sum(treated_won / col("units") * control_lost),
        F.sum(treated_lost / col("units") * control_won),
    ).first()
    return in_favour / against if in_favour and against else None


def _baseline_odds(odds_ratio: float) -> Column:
    """The odds at which a stratum's expected successes equal its observed ones."""
    units = col("units")
    treated = col("treated")
    successes = col("successes")
    quadratic = (units - successes) * odds_ratio
    linear = units - treated - successes + (treated - successes) * odds_ratio
    root = sqrt(linear * linear + 4 * quadratic * successes)
    # Of the two forms of the positive root, take the one that does not subtract.
    odds = when(linear > 0, ratio(2 * successes, root + linear)).otherwise(
        ratio(root - linear, 2 * quadratic)
    )
    return when(successes.between(1, units - 1), odds)


def _newton_step(strata: DataFrame, odds_ratio: float) -> float:
    """Newton's step for the log odds ratio, with the base odds kept at their best."""
    control_odds = col("base_odds")
    treated_odds = control_odds * odds_ratio
    expected = col("treated") * treated_odds / (1 + treated_odds)
    treated_weight = expected / (1 + treated_odds)
    control_weight = (
        (col("units") - col("treated")) * control_odds / (1 + control_odds) ** 2
    )
    score, information = (
        strata.withColumn("base_odds", _baseline_odds(odds_ratio))
        .agg(
            F.sum(col("treated_successes") - expected),
            F.sum(treated_weight * control_weight / (treated_weight + control_weight)),
        )
        .first()
    )
    return score / information
