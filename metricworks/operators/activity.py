"""Active users, conversion and retention from an event log."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import any_of, alias_columns
from metricworks.operators.reshape import explode_labelled_rows

# A sketch keeps 2 ** 14 hashes: exact up to that many users, about 0.8% standard error beyond.
_SKETCH_SIZE_LOG2 = 14
_MASK_DAYS = 64
_DAYS_SINCE_INSTALL_COLUMN = "day_since_install"


def user_conversion(
    df: DataFrame, user_col: str, is_conversion: Column, by: Sequence[str]
) -> DataFrame:
    """Count distinct ``users`` per group, and ``converters`` with a row matching ``is_conversion``.

    Rows are pre-aggregated per user, because two distinct counts would double the shuffle.
    """
    per_user = df.groupBy(*by, user_col).agg(bool_or(is_conversion).alias("_converted"))
    return per_user.groupBy(*by).agg(
        count(user_col).alias("users"),
        count_if(col("_converted") & isnotnull(user_col)).alias("converters"),
    )


def estimate_active_users(df: DataFrame, user_col: str, time_col: str) -> DataFrame:
    """Count events and estimate distinct users per day, week and month in a single scan.

    Daily theta sketches are merged into the longer periods. Their estimates depend only on the
    set of users, so duplicate rows and row order do not affect them.
    """
    # Hash the user id, because sketches ignore empty strings.
    user_hash = when(isnotnull(user_col), xxhash64(user_col))
    daily = df.groupBy(to_date(time_col).alias("day")).agg(
        count("*").alias("events"),
        theta_sketch_agg(user_hash, _SKETCH_SIZE_LOG2).alias("users"),
    )
    periods = {
        "day": {"period_start": col("day")},
        "week": {"period_start": trunc("day", "week")},
        "month": {"period_start": trunc("day", "month")},
    }
    merged_sketch = theta_union_agg("users", _SKETCH_SIZE_LOG2)
    return (
        explode_labelled_rows(daily, "grain", periods, keep=["events", "users"])
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("event_count"),
            theta_sketch_estimate(merged_sketch).alias("active_users"),
        )
    )


def mean_gap_days(date_col: str, decimal_places: int | None = None) -> Column:
    """Aggregate the mean gap in days between a group's consecutive dates; null for a single row.

    The gaps sum to the span from the first date to the last, so no sort is needed.
    """
    return ratio(
        datediff(F.max(date_col), F.min(date_col)), count(date_col) - 1, decimal_places
    )


@dataclass(frozen=True)
class Retention:
    """Day-N retention of users whose first visit is between ``start`` and ``last_first_day``.

    ``user``, ``first_day`` and ``day`` are column names in the event log. Activity is counted
    through ``end``. By default, the last cohort is the latest one observable for the full
    ``horizon``.

    Each user's first-visit days and active days are aggregated into bitmasks in a single scan, so
    retention for any N takes one shift and a bitwise AND. This avoids a self-join, keeps per-user
    state independent of the event count, and evaluates each user only in their own cohorts.
    """

    user: str
    first_day: str
    day: str
    start: date
    end: date
    horizon: int = 7
    last_first_day: date | None = None

    def __post_init__(self) -> None:
        if self.horizon < 0:
            raise ValueError(f"the horizon cannot be {self.horizon} days")

    def overall(self, events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return retained users and their share of new users, per group and day since install.

        Days with no retained users are omitted.
        """
        counts = self._count(events, by, None)
        return _with_retention_rate(counts, by, col("new_users"))

    def by_cohort(
        self,
        events: DataFrame,
        by: Sequence[str] = (),
        grain: Literal["week", "month"] = "month",
        base: Literal["best_day", "cohort_size"] = "best_day",
    ) -> DataFrame:
        """Like ``overall``, but per ``cohort_<grain>``, the calendar period of the first visit.

        ``base`` selects the denominator: the cohort's running maximum of retained users, or its
        size. The two are equal when every user is active on the day of their first visit.
        """
        keys = [*by, "cohort"]
        running_max = F.max("retained_users").over(
            Window.partitionBy(*keys).orderBy(_DAYS_SINCE_INSTALL_COLUMN)
        )
        denominators = {"best_day": running_max, "cohort_size": col("new_users")}
        rates = _with_retention_rate(
            self._count(events, by, grain), keys, denominators[base]
        )
        return rates.withColumnRenamed("cohort", f"cohort_{grain}")

    def _count(
        self, events: DataFrame, by: Sequence[str], grain: str | None
    ) -> DataFrame:
        last_cohort_day = self.last_first_day or self.end - timedelta(self.horizon)
        first_day_masks = _day_masks(self.first_day, self.start, last_cohort_day)
        mask_cols = [f"first_{i}" for i in range(len(first_day_masks))]
        in_date_range = any_of(
            col(name).between(self.start, self.end)
            for name in (self.first_day, self.day)
        )
        user_masks = (
            events.filter(isnotnull(self.user) & in_date_range)
            .groupBy(*by, self.user)
            .agg(
                *alias_columns(dict(zip(mask_cols, first_day_masks))),
                array(*_day_masks(self.day, self.start, self.end)).alias("active"),
            )
        )
        cohort_masks = {
            cohort: {
                name: col(name).bitwiseAND(_get_mask_word(mask, i))
                for i, name in enumerate(mask_cols)
            }
            for cohort, mask in _cohort_day_masks(
                self.start, last_cohort_day, grain
            ).items()
        }
        is_retained = any_of(
            col(name).bitwiseAND(
                _shifted_mask_word("active", i, col(_DAYS_SINCE_INSTALL_COLUMN))
            )
            != 0
            for i, name in enumerate(mask_cols)
        )
        return (
            explode_labelled_rows(
                user_masks, "cohort", cohort_masks, keep=[*by, "active"]
            )
            .filter(any_of(col(name) != 0 for name in mask_cols))
            .withColumn(
                _DAYS_SINCE_INSTALL_COLUMN, explode(sequence(lit(0), lit(self.horizon)))
            )
            .groupBy(*by, "cohort", _DAYS_SINCE_INSTALL_COLUMN)
            .agg(
                count_if(is_retained).alias("retained_users"),
                count("*").alias("new_users"),
            )
            .filter(col("retained_users") > 0)
        )


def _cohort_day_masks(start: date, end: date, grain: str | None) -> dict[date, int]:
    """Map each cohort's start date to a bitmask of its days; bit N is N days after ``start``."""

    def get_cohort_start(day: date) -> date:
        period_starts = {
            None: start,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        return period_starts[grain]

    masks = Counter({get_cohort_start(start): 0})
    for offset in range((end - start).days + 1):
        masks[get_cohort_start(start + timedelta(offset))] |= 1 << offset
    return masks


def _get_mask_word(mask: int, word_idx: int) -> Column:
    """Return one 64-bit word of a bitmask as a signed (two's complement) bigint literal."""
    sign_bit = 1 << _MASK_DAYS - 1
    return lit(
        ((mask >> word_idx * _MASK_DAYS) + sign_bit) % (2 * sign_bit) - sign_bit
    ).cast("bigint")


def _day_masks(date_col: str, start: date, end: date) -> list[Column]:
    """Aggregate dates into 64-bit words, setting bit N if a row falls N days after ``start``."""
    offset = datediff(date_col, lit(start))
    num_days = (end - start).days + 1
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset % _MASK_DAYS)
    return [
        bit_or(
            when(
                offset.between(word_start, min(word_start + _MASK_DAYS, num_days) - 1),
                bit,
            )
        )
        for word_start in range(0, max(num_days, 1), _MASK_DAYS)
    ]


def _shifted_mask_word(masks_col: str, word_idx: int, days: Column) -> Column:
    """Return one word of the bitmask, shifted right so that bit N represents day N + ``days``."""
    low_idx = (days / _MASK_DAYS).cast("int") + word_idx
    bit_shift = days % _MASK_DAYS
    low, high = (zeroifnull(get(masks_col, i)) for i in (low_idx, low_idx + 1))
    # Shifting by 64 is a no-op, so shift the high word in two steps.
    carry = call_function("shiftleft", shiftleft(high, 1), _MASK_DAYS - 1 - bit_shift)
    return call_function("shiftrightunsigned", low, bit_shift).bitwiseOR(carry)


def _with_retention_rate(
    counts: DataFrame, keys: Sequence[str], base: Column
) -> DataFrame:
    rate = ratio("retained_users", base, 2).alias("retention_rate")
    return counts.select(*keys, _DAYS_SINCE_INSTALL_COLUMN, "retained_users", rate)
