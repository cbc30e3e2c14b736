"""Statistical analysis of an A/B test that aims to increase session depth."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from metricworks.operators.bootstrap import cluster_bootstrap_lift
from metricworks.operators.duplicates import summarize_duplicates
from metricworks.operators.joins import join_group_summary
from metricworks.operators.profiling import value_counts
from metricworks.operators.significance import (
    Comparison,
    mann_whitney_test,
    proportion_test,
    welch_test,
    with_welch_test,
)
from metricworks.plans.sessions.log import (
    ARMS,
    MIN_PAGES,
    is_good_session,
    read_experiment_sessions,
)
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput

_CATEGORY_COLUMNS = (
    "registration_flag",
    "page_counter",
    "region",
    "device",
    "test_group",
)


def session_experiment_readout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_pages: int = MIN_PAGES,
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether arm B has a higher good-session rate, with session volume as a guardrail.

    The guardrail compares the arms' daily session counts with Welch's t-test. The primary test
    assumes independent sessions, which overstates significance when users return;
    ``session_lift_user_interval`` avoids that assumption. Publishes ``daily_sessions_by_arm`` and
    ``session_category_values``, and reports duplicate sessions.
    """
    job_output = JobOutput(spark, output)
    sessions = read_experiment_sessions(spark, source)
    daily_sessions = job_output.publish_all(
        daily_sessions_by_arm=sessions.groupBy("session_date", "test_group").agg(
            count_distinct("session_id").alias("sessions"),
            count("*").alias("session_rows"),
            count_if(is_good_session(min_pages)).alias("good_rows"),
        ),
        session_category_values=value_counts(sessions, _CATEGORY_COLUMNS),
    )["daily_sessions_by_arm"]
    job_output.report(
        "session_experiment_readout",
        repeated_sessions=summarize_duplicates(sessions, ["user_id", "session_id"])
        .first()
        .asDict(),
        category_values=job_output.for_report("session_category_values"),
    )

    comparison = Comparison("test_group", *ARMS, alpha=alpha)
    guardrail = welch_test(daily_sessions, "sessions", comparison).select(
        col("t_statistic").alias("guardrail_t"),
        col("p_value").alias("guardrail_p"),
        col("reject").alias("guardrail_reject"),
    )
    one_sided = replace(comparison, alternative="less")
    primary_test = proportion_test(
        daily_sessions, "good_rows", one_sided, trials="session_rows"
    ).select(
        col("n_a").alias("sessions_a"),
        col("n_b").alias("sessions_b"),
        "successes_a",
        "successes_b",
        "lift",
        "sample_ok",
        "z_statistic",
        "p_value",
        "reject",
    )
    return join_group_summary(primary_test, guardrail)


def session_depth_tests_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's and Mann-Whitney U tests on the arms' pages per session, by region and device.

    Both tests are two-sided and not corrected for multiple comparisons. Where they disagree, a
    few sessions with very high page counts are usually skewing the mean.
    """
    segment_cols = ["region", "device"]
    sessions = read_experiment_sessions(spark, source).dropna(
        subset=[*segment_cols, "page_counter"]
    )
    comparison = Comparison("test_group", *ARMS)
    rank_tests = mann_whitney_test(sessions, "page_counter", comparison, segment_cols)
    return with_welch_test(
        rank_tests.withColumnRenamed("p_value", "rank_p"), comparison
    ).select(
        *segment_cols,
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "t_statistic",
        col("freedom").alias("welch_df"),
        col("p_value").alias("welch_p"),
        "u_statistic",
        "rank_p",
    )


def session_lift_user_interval(
    spark: SparkSession,
    source: Source,
    *,
    min_pages: int = MIN_PAGES,
    alpha: float = 0.05,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a confidence interval for the lift by resampling users, the randomisation unit."""
    comparison = Comparison("test_group", *ARMS, alpha=alpha)
    interval = cluster_bootstrap_lift(
        read_experiment_sessions(spark, source),
        "user_id",
        is_good_session(min_pages),
        comparison,
        resamples,
        seed,
    )
    return interval.withColumnsRenamed({"units_a": "users_a", "units_b": "users_b"})
