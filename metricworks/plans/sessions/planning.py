"""Estimate an experiment's baseline rate, sample size and duration from historical sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.power import duration_days, sample_size
from metricworks.operators.activity import user_conversion
from metricworks.operators.ordering import running_totals
from metricworks.operators.profiling import filter_to_top_entity
from metricworks.plans.sessions.log import (
    MIN_PAGES,
    read_historical_sessions,
    is_good_session,
)
from metricworks.sources.inputs import Source

_SEGMENT_COLUMNS = ("region", "device")


def most_active_user_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full history of the user with the most sessions, to check for bot activity."""
    return filter_to_top_entity(
        read_historical_sessions(spark, source), "user_id", "session_id"
    ).drop("test_group")


def session_daily_registration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute historical daily unique users and the share who were registered."""
    daily_stats = user_conversion(
        read_historical_sessions(spark, source),
        "user_id",
        col("registration_flag") == 1,
        ["session_date"],
    )
    return daily_stats.select(
        "session_date",
        col("users").alias("unique_users"),
        col("converters").alias("registered_users"),
        ratio("converters", "users").alias("registered_share"),
    )


def session_history_page_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Count historical sessions by page depth to help choose the success threshold.

    ``share_at_least`` is the success rate at each threshold. Sessions with a null page count have
    no output row but are included in the denominator.
    """
    by_depth = read_historical_sessions(spark, source).groupBy("page_counter")
    counts = by_depth.agg(
        count("*").alias("sessions"), count("page_counter").alias("known")
    )
    cumulative_counts = running_totals(counts, ["sessions", "known"], ["page_counter"])
    success_count = col("known_total") - col("known_through") + col("known")
    return cumulative_counts.dropna(subset="page_counter").select(
        "page_counter",
        "sessions",
        ratio(success_count, "sessions_total").alias("share_at_least"),
    )


def session_daily_success(
    spark: SparkSession, source: Source, *, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Compute the historical daily session success rate and its unweighted mean across days."""
    daily_stats = _aggregate_daily_sessions(
        read_historical_sessions(spark, source), min_pages
    ).drop("users")
    # The unpartitioned window is safe because there is only one row per calendar day.
    return daily_stats.withColumn(
        "mean_success_rate", avg("success_rate").over(Window.partitionBy())
    )


def session_experiment_plan(
    spark: SparkSession,
    source: Source,
    *,
    baseline: float = 0.30,
    relative_effect: float = 0.03,
    alpha: float = 0.05,
    power: float = 0.8,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Estimate sample size for an assumed baseline, and duration from historical traffic.

    ``observed_rate``, the mean daily success rate, is included to validate the assumed baseline.
    """
    required_size = sample_size(
        lit(baseline), lit(baseline * (1 + relative_effect)), alpha, power
    )
    plan = _aggregate_daily_sessions(
        read_historical_sessions(spark, source), min_pages
    ).agg(
        avg("success_rate").alias("observed_rate"),
        required_size.alias("sample_size"),
        ceil(avg("users")).alias("avg_daily_users"),
    )
    return plan.withColumn(
        "duration_days", duration_days("sample_size", "avg_daily_users")
    )


def sample_size_grid(
    spark: SparkSession,
    source: Source,
    *,
    effect_percents: Sequence[int] = (1, 3, 5, 10),
    alpha: float = 0.05,
    power: float = 0.8,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Estimate sample size and duration by region, device and effect, using segment baselines."""
    sessions = read_historical_sessions(spark, source).dropna(subset=_SEGMENT_COLUMNS)
    segment_stats = (
        _aggregate_daily_sessions(sessions, min_pages, _SEGMENT_COLUMNS)
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            ratio(F.sum("good_sessions"), F.sum("sessions")).alias("baseline"),
            ceil(avg("users")).alias("avg_daily_users"),
        )
        .withColumn("effect_percent", explode(lit(list(effect_percents))))
    )
    target_rate = col("baseline") * (1 + col("effect_percent") / 100)
    required_size = sample_size("baseline", target_rate, alpha, power).alias(
        "sample_size"
    )
    grid = segment_stats.select(
        *_SEGMENT_COLUMNS,
        "effect_percent",
        "baseline",
        required_size,
        "avg_daily_users",
    )
    return grid.withColumn(
        "duration_days", duration_days("sample_size", "avg_daily_users")
    )


def _aggregate_daily_sessions(
    sessions: DataFrame, min_pages: int, by: Sequence[str] = ()
) -> DataFrame:
    daily_stats = sessions.groupBy(*by, "session_date").agg(
        count("*").alias("sessions"),
        count_if(is_good_session(min_pages)).alias("good_sessions"),
        count_distinct("user_id").alias("users"),
    )
    return daily_stats.withColumn("success_rate", ratio("good_sessions", "sessions"))
