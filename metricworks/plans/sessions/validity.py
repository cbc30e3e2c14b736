"""Early validity checks for an experiment's assignment, session logging and statistical test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    stddev,
    unix_date,
    xxhash64,
)

from metricworks.operators.assignment import size_difference_percent
from metricworks.operators.duplicates import summarize_duplicates
from metricworks.operators.reshape import union_with_label
from metricworks.operators.segments import user_distribution
from metricworks.operators.significance import Comparison, proportion_test
from metricworks.plans.sessions.log import (
    ARMS,
    MIN_PAGES,
    read_historical_sessions,
    is_good_session,
    read_experiment_sessions,
)
from metricworks.sources.inputs import Source
from metricworks.sources.schemas import APP_SESSIONS


def session_first_day_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check the first day for arm size imbalance, users in both arms and duplicate sessions."""
    sessions = _filter_to_first_day(read_experiment_sessions(spark, source))
    in_a, in_b = (bool_or(col("test_group") == arm) for arm in ARMS)
    arm_counts = (
        sessions.groupBy(col("session_date").alias("first_day"), "user_id")
        .agg(in_a.alias("in_a"), in_b.alias("in_b"))
        .groupBy("first_day")
        .agg(
            count_if("in_a").alias("users_a"),
            count_if("in_b").alias("users_b"),
            count_if(col("in_a") & col("in_b")).alias("users_in_both"),
        )
    )
    duplicate_summary = summarize_duplicates(sessions, ["user_id", "session_id"])
    return arm_counts.withColumns(
        {
            "size_diff_percent": size_difference_percent("users_a", "users_b"),
            "repeated_session_rows": duplicate_summary.select(
                "rows_in_groups"
            ).scalar(),
        }
    )


def session_covariate_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each arm's user distribution by device and region, for the first day and overall."""
    sessions = read_experiment_sessions(spark, source)
    periods = union_with_label(
        {"whole_test": sessions, "first_day": _filter_to_first_day(sessions)}, "period"
    )
    user_shares = user_distribution(
        periods, "user_id", ["device", "region"], ["period", "test_group"]
    )
    return user_shares.select(
        "period", "covariate", "test_group", "segment", "user_count", "user_percent"
    )


def repeated_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate sessions with their min and max page counts, to expose conflicting rows."""
    return (
        APP_SESSIONS.read(spark, source)
        .groupBy("user_id", "session_id")
        .agg(
            count("*").alias("row_count"),
            F.min("page_counter").alias("min_pages"),
            F.max("page_counter").alias("max_pages"),
        )
        .filter(col("row_count") > 1)
    )


def session_false_alarm_rate(
    spark: SparkSession,
    source: Source,
    *,
    splits: int = 200,
    min_pages: int = MIN_PAGES,
    alpha: float = 0.05,
) -> DataFrame:
    """Estimate the session test's false positive rate from random A/A splits of historical users.

    A calibrated test has a false positive rate of ``alpha`` and a z statistic with a standard
    deviation of 1. Larger values show how much returning users inflate its significance.
    """
    user_splits = (
        read_historical_sessions(spark, source)
        .groupBy("user_id")
        .agg(
            count_if(is_good_session(min_pages)).alias("good"),
            count("*").alias("sessions"),
        )
        .withColumn("split", explode(sequence(lit(1), lit(splits))))
        .withColumn("half", xxhash64("user_id", "split") < 0)
    )
    comparison = Comparison("half", False, True, alpha=alpha)
    return proportion_test(
        user_splits, "good", comparison, ["split"], trials="sessions"
    ).agg(
        count("reject").alias("tested_splits"),
        avg(col("reject").cast("int")).alias("false_alarm_rate"),
        stddev("z_statistic").alias("z_spread"),
    )


def _filter_to_first_day(sessions: DataFrame) -> DataFrame:
    # Use a literal date so the filter is pushed down to the scan and skips files for later days.
    (first_day,) = sessions.agg(unix_date(F.min("session_date"))).first()
    return sessions.filter(col("session_date") == date_from_unix_date(lit(first_day)))
