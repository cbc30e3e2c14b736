"""Streaming conversion attribution for experiment participants."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from metricworks.functions.dates import from_microseconds, to_microseconds, within_days
from metricworks.operators.joins import fits_broadcast, join_lookup
from metricworks.operators.reshape import union_all
from metricworks.plans.conversion.events import REGISTRATION
from metricworks.plans.conversion.readout import GOAL, WINDOW_DAYS, after_registration
from metricworks.sources.inputs import Source
from metricworks.sources.keyed import KeyedSummary
from metricworks.sources.outputs import JobOutput
from metricworks.sources.published import PublishedTable
from metricworks.sources.schemas import AB_EVENTS, AB_PARTICIPANTS
from metricworks.sources.scratch import materialize, scratch_scope
from metricworks.streaming import window_state
from metricworks.streaming.batches import (
    FILES_PER_BATCH,
    COMPACTED_UNTIL_KEY,
    run_batches,
)
from metricworks.streaming.events import DATE_COLUMN

_STATUS_DDL = """
    user_id string, registration_dt timestamp_ntz, first_purchase_dt timestamp_ntz,
    converted boolean
"""
_PURCHASE_DDL = f"user_id string, event_dt timestamp_ntz, {DATE_COLUMN} date"


def stream_conversion_attribution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    participants_source: str | None = None,
    days: int = WINDOW_DAYS,
    purchases_in_state: int = 64,
    refresh_batches: int = 100,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain ``conversion_status`` with each participant's registration and first purchase.

    Per-user state is small and grouped into shards of about 100 users, so a micro-batch reads only
    the shards of its own users, regardless of the participant count. Each micro-batch appends its
    status changes to ``conversion_changes``. These are compacted into ``conversion_status``, one
    row per user, every ``refresh_batches`` batches and at the end of a run. Compaction shuffles
    only the changes; ``read_current_status`` also includes changes not yet compacted.

    A purchase that precedes every known registration is buffered in state, because an earlier
    registration may arrive late. If a user has more than ``purchases_in_state`` such purchases,
    they spill to ``early_purchases``, and a late registration reads only the date partitions in
    its attribution window. Enrolments are snapshotted on the first run from
    ``participants_source``, which defaults to ``source``.
    """
    job_output = JobOutput(spark, output)
    window = after_registration(days)
    enrolled_table = _load_enrolled_users(job_output, participants_source or source)
    shard_count = window_state.compute_shard_count(enrolled_table.read().count())
    settings = {"days": window.days, "shards": shard_count}
    writer = _StatusWriter(
        job_output.table("conversion_status").create_if_absent(_STATUS_DDL, **settings),
        job_output.table("conversion_changes").create_if_absent(
            f"{_STATUS_DDL}, batch_id bigint"
        ),
        job_output.table("early_purchases").create_if_absent(_PURCHASE_DDL),
        window.days,
        refresh_batches,
    )
    signals_df = _build_signal_stream(
        AB_EVENTS.read_stream(spark, source, files_per_batch), enrolled_table
    )
    window_micros = timedelta(window.days) // timedelta.resolution
    updates_df = _track_windows(
        signals_df,
        window_state.WindowTracker(window_micros, purchases_in_state),
        shard_count,
    )
    run_batches(
        updates_df, writer.apply, writer.status, every_seconds, state_partitions
    )
    writer.refresh()
    return writer.status.read()


def read_current_status(spark: SparkSession, output: str) -> DataFrame:
    """Return each participant's latest status while the stream writing to ``output`` is running."""
    job_output = JobOutput(spark, output)
    status_table = job_output.table("conversion_status")
    return _build_user_summary(status_table).with_changes(
        _read_uncompacted_changes(
            status_table, job_output.table("conversion_changes")
        ).drop("batch_id")
    )


def _load_enrolled_users(job_output: JobOutput, source: Source) -> PublishedTable:
    table = job_output.table("enrolled_users")
    if not table.exists():
        table.replace(
            AB_PARTICIPANTS.read(job_output.spark, source)
            .select("user_id")
            .dropna()
            .distinct()
        )
    return table


def _build_signal_stream(
    events_df: DataFrame, enrolled_table: PublishedTable
) -> DataFrame:
    """Union registrations, purchases and enrolments (first batch only) into one narrow stream."""
    event_name = col("event_name")
    signal_type = when(event_name == REGISTRATION, window_state.OPENING).when(
        event_name == GOAL, window_state.GOAL
    )
    event_micros = to_microseconds("event_dt")
    signals_df = events_df.select(
        "user_id", signal_type.alias("kind"), event_micros.alias("moment")
    ).dropna()
    if fits_broadcast(users_df := enrolled_table.read()):
        # The stateful operator also ignores non-participants, but only after the shuffle.
        signals_df = signals_df.join(broadcast(users_df), "user_id", "semi")
    enrolments_df = enrolled_table.spark.readStream.schema(users_df.schema).parquet(
        enrolled_table.location
    )
    return signals_df.union(
        enrolments_df.select("user_id", lit(window_state.ENROLMENT), lit(0))
    )


def _track_windows(
    signals_df: DataFrame, tracker: window_state.WindowTracker, shard_count: int
) -> DataFrame:
    def to_nullable_timestamp(micros_col: str) -> Column:
        return from_microseconds(nullif(micros_col, lit(window_state.NEVER)))

    return (
        signals_df.mapInArrow(tracker.condense, window_state.SIGNALS_DDL)
        .withColumn("shard", pmod(xxhash64("user_id"), lit(shard_count)))
        .groupBy("shard", "lane")
        .applyInPandasWithState(
            tracker.update,
            window_state.UPDATES_DDL,
            window_state.STATE_DDL,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "user_id",
            to_nullable_timestamp("opened").alias("registration_dt"),
            to_nullable_timestamp("reached").alias("first_purchase_dt"),
            "is_changed",
            "looks_back",
            to_nullable_timestamp("spilled").alias("event_dt"),
        )
    )


@dataclass(frozen=True)
class _StatusWriter:
    status: PublishedTable
    changes: PublishedTable
    early: PublishedTable
    days: int
    refresh_batches: int

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's updates. A retry only adds duplicates, which compaction ignores."""
        observation = Observation()
        lookback_date = when(col("looks_back"), to_date("registration_dt"))
        metrics = count("event_dt").alias("spilled"), collect_set(lookback_date).alias(
            "moved_to"
        )
        with scratch_scope(self.status.spark):
            updates_df = materialize(batch_df.observe(observation, *metrics))
            changed_df = updates_df.where("is_changed")
            if observation.get["spilled"] or observation.get["moved_to"]:
                changed_df = union_all(
                    [
                        changed_df,
                        self._settle_spilled(updates_df, observation.get["moved_to"]),
                    ]
                )
            statuses_df = changed_df.select(
                *("user_id", "registration_dt", "first_purchase_dt"),
                isnotnull("first_purchase_dt").alias("converted"),
                lit(batch_id).alias("batch_id"),
            )
            self.changes.append(statuses_df, "batch_id")
        if (batch_id + 1) % self.refresh_batches == 0:
            self.refresh()

    def refresh(self) -> None:
        """Compact pending changes into the status table, keeping one row per user."""
        uncompacted_df = _read_uncompacted_changes(self.status, self.changes)
        (last_batch_id,) = uncompacted_df.agg(F.max("batch_id")).first()
        if last_batch_id is not None:
            _build_user_summary(self.status).merge(
                uncompacted_df.drop("batch_id"), **{COMPACTED_UNTIL_KEY: last_batch_id}
            )

    def _settle_spilled(
        self, updates_df: DataFrame, lookback_dates: list[date]
    ) -> DataFrame:
        """Store spilled purchases that could still be attributed, and return any conversions."""
        event_time = col("event_dt")
        user_key = ["user_id"]
        registrations_df = updates_df.where(event_time.isNull()).select(
            *user_key, "registration_dt", "looks_back"
        )
        spilled_df = updates_df.where(event_time.isNotNull()).select(
            *user_key, event_time
        )
        # Of the purchases at or after registration, only the first can ever be attributed.
        is_early = isnull("registration_dt") | (event_time < col("registration_dt"))
        new_purchases_df = materialize(
            join_lookup(spilled_df, registrations_df, user_key, spread_by=event_time)
            .groupBy(
                *user_key,
                "registration_dt",
                when(is_early, event_time).alias("early_dt"),
            )
            .agg(F.min(event_time).alias("event_dt"))
        )
        window_dates = [
            start + timedelta(offset)
            for start in lookback_dates
            for offset in range(self.days + 1)
        ]
        stored_df = self.early.read_partitions(DATE_COLUMN, window_dates)
        lookback_df = join_lookup(
            stored_df,
            registrations_df.where("looks_back"),
            user_key,
            spread_by=event_time,
        )
        self.early.append(
            new_purchases_df.select(
                *user_key, event_time, to_date(event_time).alias(DATE_COLUMN)
            ),
            DATE_COLUMN,
        )
        return (
            union_all([new_purchases_df, lookback_df])
            .where(within_days(event_time, "registration_dt", self.days))
            .groupBy(*user_key, "registration_dt")
            .agg(F.min(event_time).alias("first_purchase_dt"))
        )


def _read_uncompacted_changes(
    status_table: PublishedTable, changes_table: PublishedTable
) -> DataFrame:
    # Include the last compacted batch, as it may have been partially written and then retried.
    return changes_table.read().where(
        col("batch_id") >= status_table.properties.get(COMPACTED_UNTIL_KEY, 0)
    )


def _build_user_summary(status_table: PublishedTable) -> KeyedSummary:
    return KeyedSummary(status_table, ["user_id"], _get_latest_status)


def _get_latest_status(versions: DataFrame) -> DataFrame:
    """Return the latest status for each user.

    An update only ever moves the registration or first purchase earlier, so the latest version
    has the smallest sort key.
    """
    sort_key = struct(
        "registration_dt", ~col("converted"), "first_purchase_dt", "converted"
    )
    latest_df = versions.groupBy("user_id").agg(F.min(sort_key).alias("newest"))
    return latest_df.select(
        "user_id", *[f"newest.{name}" for name in versions.columns[1:]]
    )
