"""Streaming metrics for monitoring a running session experiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.operators.reshape import explode_labelled_rows, union_all
from metricworks.plans.sessions.log import MIN_PAGES, is_good_session
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import APP_SESSIONS
from metricworks.streaming.batches import (
    BATCH_COLUMN,
    FILES_PER_BATCH,
    run_batches,
    aggregate_with_new_key_flag,
)

_ARM_DAY_KEYS = ("session_date", "test_group")
_COUNT_COLUMNS = ("sessions", "good_sessions", "daily_users")
_MONITOR_DDL = """
    session_date date, test_group string, sessions bigint, good_sessions bigint,
    success_rate double, daily_users bigint, users_so_far bigint, new_users bigint
"""


def stream_experiment_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_pages: int = MIN_PAGES,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain daily session, success and user counts per arm in ``experiment_monitor``.

    A late-arriving session can move a user's first-seen date earlier. The streaming state stores
    each user's visit dates, so that date and the cumulative user counts for the days in between
    can be corrected without reprocessing other users.
    """
    table = JobOutput(spark, output).table("experiment_monitor")
    table.create_if_absent(_MONITOR_DDL, min_pages=min_pages)
    sessions_df = APP_SESSIONS.read_stream(spark, source, files_per_batch)
    members_df = aggregate_with_new_key_flag(
        _extract_metric_members(sessions_df, min_pages),
        [*_ARM_DAY_KEYS, "figure", "member"],
        visits=collect_set(when(isnotnull("day"), struct("day", BATCH_COLUMN))),
        now=F.max(BATCH_COLUMN),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(
            _merge_metrics(table.read(), _compute_metric_deltas(batch_df)),
            batch_id=batch_id,
        )

    run_batches(members_df, merge_batch, table, every_seconds, state_partitions)
    return table.read().drop("new_users")


def _extract_metric_members(sessions_df: DataFrame, min_pages: int) -> DataFrame:
    """Explode sessions into the IDs counted by each metric. Only ``new_users`` spans all dates."""
    members = {
        "sessions": col("session_id"),
        "good_sessions": when(is_good_session(min_pages), col("session_id")),
        "daily_users": col("user_id"),
    }
    day = col("session_date")
    null_date = lit(None).cast("date")
    metrics = {
        name: {"member": member, "session_date": day, "day": null_date}
        for name, member in members.items()
    }
    metrics["new_users"] = {
        "member": col("user_id"),
        "session_date": null_date,
        "day": day,
    }
    assigned_df = sessions_df.filter(isnotnull("test_group"))
    return explode_labelled_rows(assigned_df, "figure", metrics, ["test_group"]).dropna(
        subset="member"
    )


def _compute_metric_deltas(members_df: DataFrame) -> DataFrame:
    """Compute a batch's metric deltas, moving each user's count to their earliest known date."""

    def make_delta(day: Column, amount: int) -> Column:
        return struct(day.alias("session_date"), lit(amount).alias("amount"))

    previous_visits = F.filter("visits", lambda visit: visit[BATCH_COLUMN] < col("now"))
    deltas = array(
        make_delta(when(col("is_new"), col("session_date")), 1),
        make_delta(array_min("visits.day"), 1),
        make_delta(array_min(previous_visits["day"]), -1),
    )
    metric_columns = [
        when(col("figure") == name, col("amount")).alias(name)
        for name in (*_COUNT_COLUMNS, "new_users")
    ]
    deltas_df = members_df.select("test_group", "figure", inline(deltas)).dropna(
        subset="session_date"
    )
    return deltas_df.select(*_ARM_DAY_KEYS, *metric_columns)


def _merge_metrics(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("test_group").orderBy("session_date")
    return (
        union_all([existing_df, deltas_df])
        .groupBy(*_ARM_DAY_KEYS)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in (*_COUNT_COLUMNS, "new_users")
            ]
        )
        .withColumn("success_rate", ratio("good_sessions", "sessions"))
        .withColumn("users_so_far", F.sum("new_users").over(cumulative_window))
        .select(*existing_df.columns)
    )
