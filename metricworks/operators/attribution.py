"""Attribute events to the window that follows each unit's first qualifying event."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, to_date, unix_date, when

from metricworks.functions.columns import any_of
from metricworks.functions.dates import within_days
from metricworks.operators.joins import join_lookup


@dataclass(frozen=True)
class AttributionWindow:
    """An inclusive window of ``days`` * 24 hours from a unit's first event matching ``opens``."""

    unit: str
    time: str
    opens: Column
    days: int = 7

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(
                f"an attribution window lasts at least a day, not {self.days}"
            )

    def openings(self, events: DataFrame) -> DataFrame:
        """Return the window start time, ``opened_at``, for each unit with a qualifying event."""
        return (
            events.filter(self.opens)
            .groupBy(self.unit)
            .agg(F.min(self.time).alias("opened_at"))
        )

    def events_inside(self, events: DataFrame, window_starts: DataFrame) -> DataFrame:
        """Return the events that fall within their unit's window, adding ``opened_at``."""
        joined = join_lookup(events, window_starts, [self.unit])
        return joined.filter(within_days(self.time, "opened_at", self.days))

    def goals_reached(
        self,
        events: DataFrame,
        event_type_col: str,
        goals: Sequence[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per unit and ``goal`` (an ``event_type_col`` value) seen in its window.

        Events are grouped into time buckets as long as the window, so a window spans the end of
        one bucket and the start of the next. It therefore contains a goal only if it contains that
        goal's first or last event in some bucket, which reduces even a heavily skewed unit to a
        few rows per bucket before the shuffle.

        If ``among`` is given, the buckets are filtered to the units in that table.
        """
        event_time = col(self.time)
        is_goal = col(event_type_col).isin(*goals)
        bucket = floor(unix_date(to_date(event_time)) / self.days)
        buckets = (
            events.filter(self.opens | is_goal)
            .groupBy(
                self.unit, bucket, when(is_goal, col(event_type_col)).alias("goal")
            )
            .agg(
                F.min(when(self.opens, event_time)).alias("opened_at"),
                F.min(event_time).alias("first_at"),
                F.max(event_time).alias("last_at"),
            )
        )
        if among is not None:
            buckets = buckets.join(among, self.unit, "semi")
        opened_at = F.min("opened_at").over(Window.partitionBy(self.unit))
        buckets = buckets.withColumn("opened_at", opened_at)
        in_window = any_of(
            within_days(name, "opened_at", self.days)
            for name in ("first_at", "last_at")
        )
        return (
            buckets.filter(isnotnull("goal") & in_window)
            .select(self.unit, "goal")
            .distinct()
        )
