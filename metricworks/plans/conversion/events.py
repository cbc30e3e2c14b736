"""Ingestion and cleaning of the shop's event log, used to evaluate conversion experiments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from metricworks.operators import distribution
from metricworks.operators.activity import estimate_active_users
from metricworks.operators.distribution import Distribution
from metricworks.operators.joins import join_lookup
from metricworks.operators.profiling import null_share_by_group
from metricworks.operators.reshape import union_with_label, with_placeholder_rows
from metricworks.plans.conversion.event_counts import (
    StoredCounts,
    is_notice,
    user_counts,
)
from metricworks.sources.csv_records import RECORD_MB
from metricworks.sources.deliveries import load_delivery, schema_parsers
from metricworks.sources.growing_log import IncrementalLog
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import AB_EVENTS
from metricworks.sources.scratch import materialize
from metricworks.sources.zip_archives import (
    ARCHIVE_GLOB,
    MAX_WHOLE_ARCHIVE_MB,
    read_zipped_csv_text,
)

REGISTRATION = "registration"
HEAVY_USER_QUANTILE = 0.99


class EventLog:
    """The raw event log, with detection of heavy users (likely bots and shared accounts).

    ``users`` is the materialized output of ``user_counts``. The constructor eagerly computes
    ``limit``, the ``heavy_level`` quantile of distinct actions per user. Users above this
    threshold are heavy users.
    """

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: Source,
        cleaned: str | None = None,
        heavy_level: float = HEAVY_USER_QUANTILE,
    ) -> EventLog:
        """Read the event log and count events per user, which shuffles every distinct row.

        Pass the output folder of ``experiment_events_clean`` or ``heavy_users_refresh`` as
        ``cleaned`` to reuse its counts and count only the files added since. The stored counts are
        rejected if previously processed files have changed.
        """
        log = _open_incremental_log(spark, source)
        if cleaned is None:
            return cls(log.rows, materialize(user_counts(log.rows)), heavy_level)
        return cls(
            log.rows, StoredCounts(JobOutput(spark, cleaned)).current(log), heavy_level
        )

    def __init__(self, events: DataFrame, users: DataFrame, heavy_level: float):
        self.actions = events.filter(~is_notice())
        self.users = users
        count_distribution = Distribution.of_row_counts(
            self.active_users(), "event_count"
        )
        (self.limit,) = count_distribution.summarize(
            limit=distribution.quantile(heavy_level)
        ).first()

    def active_users(self) -> DataFrame:
        """Return users with at least one action, along with their distinct action counts."""
        return self.users.select("user_id", "event_count").filter(
            col("event_count") > 0
        )

    def is_heavy(self) -> Column:
        """Return a predicate for users whose ``event_count`` exceeds the heavy-user threshold."""
        return col("event_count") > lit(self.limit)

    def heavy_users(self) -> DataFrame:
        """Return the users above the threshold, whose events are all dropped during cleaning."""
        return self.active_users().filter(self.is_heavy())

    def without_heavy_users(self, per_user_df: DataFrame) -> DataFrame:
        """Drop heavy users from a DataFrame with one row per user.

        Duplicates do not affect a per-user minimum or maximum, so aggregating ``actions`` and then
        calling this matches aggregating the cleaned log, and avoids shuffling every event again.
        """
        return per_user_df.join(self.heavy_users(), "user_id", "anti")

    def removals(self) -> dict[str, float | None]:
        """Return the heavy-user threshold and the removal counts for each cleaning step."""
        heavy_event_count = when(self.is_heavy(), col("event_count"))
        totals = self.users.agg(
            zeroifnull(F.sum("notices")).alias("notices_removed"),
            zeroifnull(F.sum("copies")).alias("copies_removed"),
            count(heavy_event_count).alias("heavy_users_removed"),
            zeroifnull(F.sum(heavy_event_count)).alias("heavy_user_events_removed"),
        )
        return {"event_limit": self.limit, **totals.first().asDict()}


def zipped_events_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    record_mb: int = RECORD_MB,
    whole_mb: int = MAX_WHOLE_ARCHIVE_MB,
    pattern: str = ARCHIVE_GLOB,
) -> DataFrame:
    """Load a folder of zipped CSV event logs into the typed table ``ab_events``.

    A corrupt archive or an unexpected header fails the load with an error naming the archive, and
    leaves the table unchanged. Reloading a folder replaces its rows. Archives larger than
    ``whole_mb`` megabytes are split across tasks. Returns the full table.
    """
    job_output = JobOutput(spark, output)
    table = job_output.table(AB_EVENTS.name)
    raw_events = read_zipped_csv_text(
        spark, source, AB_EVENTS.schema.names, record_mb, whole_mb, pattern
    )
    parse_failures = load_delivery(
        table, source, raw_events, schema_parsers(AB_EVENTS.schema)
    )
    job_output.report("zipped_events_ingest", folder=source, unreadable=parse_failures)
    return table.read()


def experiment_events_clean(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    heavy_level: float = HEAVY_USER_QUANTILE,
) -> DataFrame:
    """Publish ``clean_ab_events``: the event log without notices, duplicates or heavy users.

    Runs the same refresh as ``heavy_users_refresh`` first, so the removed users are published as
    ``heavy_users``. The report includes the heavy-user threshold.
    """
    job_output = JobOutput(spark, output)
    log, heavy_users, metrics = _refresh_counts(job_output, source, heavy_level)
    filtered_events = join_lookup(
        log.actions, heavy_users.select("user_id"), ["user_id"], "anti"
    )
    clean_events = job_output.publish("clean_ab_events", filtered_events.distinct())
    job_output.report("experiment_events_clean", **metrics)
    return clean_events


def heavy_users_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    heavy_level: float = HEAVY_USER_QUANTILE,
) -> DataFrame:
    """Incrementally refresh ``heavy_users``, the table of likely bots and shared accounts.

    Counts for all users are stored in ``user_event_counts``. Later runs with the same ``output``
    read only new files and the days they affect, and produce the same counts as a full recompute.
    Changed or deleted files trigger a full recompute. Other conversion jobs reuse the counts when
    this output folder is passed as ``cleaned``.
    """
    job_output = JobOutput(spark, output)
    _, heavy_users, metrics = _refresh_counts(job_output, source, heavy_level)
    job_output.report("heavy_users_refresh", **metrics)
    return heavy_users


def events_per_user_distribution(
    spark: SparkSession,
    source: Source,
    *,
    heavy_level: float = HEAVY_USER_QUANTILE,
    cleaned: str | None = None,
) -> DataFrame:
    """Summarize actions per user with and without heavy users, to show the effect of trimming."""
    log = EventLog.read(spark, source, cleaned, heavy_level)
    users = log.active_users()
    stages = {"all_users": users, "trimmed": users.filter(~log.is_heavy())}
    counts = with_placeholder_rows(
        union_with_label(stages, "stage"), "stage", list(stages)
    )
    return (
        Distribution.of_row_counts(counts, "event_count", ["stage"])
        .describe()
        .withColumnsRenamed(
            {
                "value_count": "user_count",
                "mean_value": "mean_events",
                "std_value": "std_events",
                "min_value": "min_events",
                "max_value": "max_events",
            }
        )
    )


def event_type_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the raw log's coverage: row count, user count and time range per event type."""
    return (
        AB_EVENTS.read(spark, source)
        .groupBy("event_name", is_notice().alias("is_notice"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("event_dt").alias("first_event_dt"),
            F.max("event_dt").alias("last_event_dt"),
        )
    )


def missing_details_by_event(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the null rate of ``details`` for each action type.

    If it is always null, the field is omitted by design; occasional nulls indicate data loss.
    """
    actions = AB_EVENTS.read(spark, source).filter(~is_notice()).distinct()
    return null_share_by_group(actions, "details", ["event_name"])


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the shop's daily, weekly and monthly active users without shuffling the log."""
    return estimate_active_users(AB_EVENTS.read(spark, source), "user_id", "event_dt")


def _open_incremental_log(spark: SparkSession, source: Source) -> IncrementalLog:
    return IncrementalLog(spark, source, AB_EVENTS, "event_dt")


def _refresh_counts(
    job_output: JobOutput, source: Source, heavy_level: float
) -> tuple[EventLog, DataFrame, dict]:
    """Update the stored counts and publish ``heavy_users``.

    Returns the event log, the heavy users and the metrics for the job report.
    """
    incremental_log = _open_incremental_log(job_output.spark, source)
    stored_counts = StoredCounts(job_output)
    update_metrics = stored_counts.update(incremental_log)
    log = EventLog(incremental_log.rows, stored_counts.read(), heavy_level)
    return (
        log,
        job_output.publish("heavy_users", log.heavy_users()),
        log.removals() | update_metrics,
    )
