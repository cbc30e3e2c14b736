"""Distinct action counts per user, updated incrementally from the event log."""

from __future__ import annotations

from contextlib import suppress
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from metricworks.sources.growing_log import (
    HistoryChangedError,
    IncrementalLog,
    LogIncrement,
)
from metricworks.sources.keyed import KeyedSummary
from metricworks.sources.outputs import JobOutput
from metricworks.sources.scratch import materialize

# Campaign markers that are logged as events but are not user actions.
MARKETING_NOTICES = ("promo_start", "promo_end", "lottery_start")
USER_COUNTS = "user_event_counts"
COUNTED_FILES = "counted_files"


def is_notice() -> Column:
    """Return a predicate that matches marketing notices rather than user actions."""
    return col("event_name").isin(*MARKETING_NOTICES)


def user_counts(events: DataFrame) -> DataFrame:
    """Count distinct actions (``event_count``), ``notices`` and duplicates (``copies``) by user."""
    return _sum_by_user(_count_deltas(events.withColumn("is_new", lit(True))))


class StoredCounts:
    """A persisted ``user_counts`` table and its manifest of processed files.

    Each run writes its files to the manifest first, then atomically commits the counts with the
    range of runs they include, so a run interrupted in between has no effect. Counts are bucketed
    by user, so an incremental load shuffles only its own days and none of the stored counts.
    """

    def __init__(self, out: JobOutput):
        self._counts = out.table(USER_COUNTS)
        self._files = out.table(COUNTED_FILES)
        self._summary = KeyedSummary(self._counts, ["user_id"], _sum_by_user)

    def read(self) -> DataFrame:
        """Read the stored counts."""
        return self._counts.read()

    def update(self, event_log: IncrementalLog) -> dict[str, Any]:
        """Update the counts and return a run summary. Non-append changes force a full recompute."""
        self._counts.finish_moves()
        increment = None
        run_id = self._counts.properties.get("last_run", 0) + 1
        with suppress(HistoryChangedError):
            increment = self._growth(event_log)
        if increment is None:
            self._files.put_partition(event_log.record(), "run", str(run_id))
            self._summary.replace(
                user_counts(event_log.rows), first_run=run_id, last_run=run_id
            )
            return {"counted": "whole log"}
        if increment.days:
            self._files.put_partition(increment.record, "run", str(run_id))
            self._summary.merge(_count_deltas(increment.rows), last_run=run_id)
        return {
            "counted": "new files",
            "days_read": increment.days,
            "files_read": increment.files_read,
        }

    def current(self, event_log: IncrementalLog) -> DataFrame:
        """Return counts that include newly appended events, without modifying the stored table."""
        try:
            increment = self._growth(event_log)
        except HistoryChangedError as error:
            message = (
                f"{self._counts.location} was not counted from this log; clean it again"
            )
            raise ValueError(message) from error
        if not increment.days:
            return self.read()
        return materialize(self._summary.with_changes(_count_deltas(increment.rows)))

    def _growth(self, event_log: IncrementalLog) -> LogIncrement:
        properties = self._counts.properties
        if "last_run" not in properties:
            raise HistoryChangedError("there is no record of its files")
        self._files.finish_moves()
        run_ids = list(range(properties["first_run"], properties["last_run"] + 1))
        return event_log.growth_since(self._files.read_partitions("run", run_ids))


def _count_deltas(events: DataFrame) -> DataFrame:
    """Compute each distinct event's delta to its user's counts from the rows flagged ``is_new``."""
    new_rows = col("new_rows")
    is_first = col("is_first").cast("bigint")
    return (
        events.groupBy(*events.drop("is_new").columns)
        .agg(count_if("is_new").alias("new_rows"), bool_and("is_new").alias("is_first"))
        .filter(new_rows > 0)
        .select(
            "user_id",
            when(~is_notice(), is_first).otherwise(0).alias("event_count"),
            when(is_notice(), new_rows).otherwise(0).alias("notices"),
            when(~is_notice(), new_rows - is_first).otherwise(0).alias("copies"),
        )
    )


def _sum_by_user(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
