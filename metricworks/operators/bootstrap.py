"""Cluster bootstrap confidence interval for a difference in rates."""

from __future__ import annotations

import sys
import warnings
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    percentile,
    when,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.operators.joins import join_group_summary
from metricworks.operators.significance import Comparison
from metricworks.sources.scratch import materialize_observed

# Pickle the task function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DRAWS_PER_TASK = 20_000_000
_DOMINANT_SHARE = 0.1


def cluster_bootstrap_lift(
    df: DataFrame,
    unit_col: str,
    is_success: Column,
    comparison: Comparison,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the lift of arm b's rate over arm a's, with a confidence interval.

    Returns one row with ``units_a``, ``units_b``, ``lift``, ``ci_low`` and ``ci_high``.

    Uses the Poisson bootstrap to resample whole units, drawing each a Poisson(1) number of times.
    Units with the same profile (arm, successes and trials) are interchangeable, so n of them share
    one Poisson(n) draw. Cost therefore scales with the number of profiles, which are materialized
    eagerly. Draws are seeded per profile, so results do not depend on partitioning or retries.

    Warns if one unit has over 10% of its arm's trials. The interval is then skewed, because it
    mostly reflects how often that unit was drawn.
    """
    group = col(comparison.group)
    units = col("units")
    is_b = col("is_b")
    trials_by_arm = [when(in_arm, col("trials")) for in_arm in (is_b, ~is_b)]
    profiles, metrics = materialize_observed(
        df.filter(group.isin(comparison.a, comparison.b))
        .groupBy((group == comparison.b).alias("is_b"), unit_col)
        .agg(count_if(is_success).alias("successes"), count("*").alias("trials"))
        .groupBy("is_b", "successes", "trials")
        .agg(count("*").alias("units")),
        share=greatest(
            *[ratio(F.max(trials), F.sum(trials * units)) for trials in trials_by_arm]
        ),
    )
    if (metrics["share"] or 0) > _DOMINANT_SHARE:
        warnings.warn(
            f"one {unit_col} has {metrics['share']:.0%} of its arm's rows", stacklevel=2
        )
    lifts = (
        profiles.repartition(1 + metrics["rows"] * resamples // _DRAWS_PER_TASK)
        .mapInArrow(
            partial(_resample, resamples=resamples, seed=seed),
            "resample bigint, is_b boolean, successes bigint, trials bigint",
        )
        .groupBy("resample")
        .agg(_lift(col("successes"), col("trials")).alias("lift"))
    )
    interval = lifts.agg(
        percentile("lift", comparison.alpha / 2).alias("ci_low"),
        percentile("lift", 1 - comparison.alpha / 2).alias("ci_high"),
    )
    point_estimate = profiles.agg(
        zeroifnull(F.sum(when(~is_b, units))).alias("units_a"),
        zeroifnull(F.sum(when(is_b, units))).alias("units_b"),
        _lift(units * col("successes"), units * col("trials")).alias("lift"),
    )
    return join_group_summary(point_estimate, interval)


def _lift(successes: Column, trials: Column) -> Column:
    def success_rate(in_arm: Column) -> Column:
        return ratio(F.sum(when(in_arm, successes)), F.sum(when(in_arm, trials)))

    return success_rate(col("is_b")) - success_rate(~col("is_b"))


def _resample(
    batches: Iterator[pa.RecordBatch], resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Sum this partition's Poisson-weighted successes and trials per resample and arm."""
    successes = np.zeros((2, resamples), dtype=np.int64)
    trials = np.zeros((2, resamples), dtype=np.int64)
    for batch in batches:
        for profile in batch.to_pylist():
            arm = int(profile["is_b"])
            rng = np.random.default_rng(
                [seed, arm, profile["successes"], profile["trials"]]
            )
            weights = rng.poisson(profile["units"], resamples)
            successes[arm] += weights * profile["successes"]
            trials[arm] += weights * profile["trials"]
    yield pa.record_batch(
        {
            "resample": np.tile(np.arange(resamples, dtype=np.int64), 2),
            "is_b": np.repeat([False, True], resamples),
            "successes": successes.ravel(),
            "trials": trials.ravel(),
        }
    )
