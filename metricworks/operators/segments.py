"""Segment comparisons across periods, days of the week and user groups.

Window functions here run over aggregated rows, one per category value, rather than source rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from metricworks.functions import dates
from metricworks.functions.arithmetic import percent, percent_change, ratio
from metricworks.functions.columns import ColumnOrName
from metricworks.operators.reshape import melt, with_placeholder_rows


def group_total(column: ColumnOrName, by: Sequence[str]) -> Column:
    """Sum an aggregated column over a window partitioned on ``by``."""
    return F.sum(column).over(Window.partitionBy(*by))


def segment_distribution(
    df: DataFrame,
    dimensions: Sequence[str],
    period_col: str,
    periods: Sequence[str],
    decimals: int = 3,
) -> DataFrame:
    """Return ``<period>_rows`` and ``<period>_share`` for each period, per dimension and value.

    Null values are omitted from the output but count toward the period total. Both columns are null
    for a value that does not occur in that period.
    """
    filtered = df.filter(col(period_col).isin(*periods))
    counts = [
        F.sum(when(col(period_col) == name, 1)).alias(f"{name}_rows")
        for name in periods
    ]
    shares = {
        f"{name}_share": ratio(
            f"{name}_rows", group_total(f"{name}_rows", ["dimension"]), decimals
        )
        for name in periods
    }
    return (
        melt(filtered, dimensions, [period_col], "dimension", "segment", "string")
        .groupBy("dimension", "segment")
        .agg(*counts)
        .withColumns(shares)
        .dropna(subset="segment")
    )


def period_change(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    period_col: str,
    before: str,
    after: str,
) -> DataFrame:
    """Return each group's mean in both periods (``<period>_mean``) and its ``change_percent``."""
    means = [
        avg(when(col(period_col) == name, col(value_col))).alias(f"{name}_mean")
        for name in (before, after)
    ]
    period_means = (
        df.filter(col(period_col).isin(before, after)).groupBy(*by).agg(*means)
    )
    return period_means.withColumn(
        "change_percent", percent_change(f"{before}_mean", f"{after}_mean")
    )


def average_by_day_of_week(
    daily: DataFrame, date_col: str, mean_cols: Mapping[str, str]
) -> DataFrame:
    """Average a daily series for each day of the week, then for weekdays and weekends.

    ``mean_cols`` maps output columns to the input columns to average. Always returns all nine rows.
    """
    labels = [*dates.WEEKDAYS, *dates.DAY_TYPES]
    labelled = daily.withColumn(
        "day_label",
        explode(array(dates.weekday_name(date_col), dates.day_type(date_col))),
    )
    sort_order = array_position(lit(labels), col("day_label")).cast("int")
    return (
        with_placeholder_rows(labelled, "day_label", labels)
        .groupBy(sort_order.alias("sort_order"), "day_label")
        .agg(
            count(date_col).alias("day_count"),
            *[avg(column).alias(name) for name, column in mean_cols.items()],
        )
    )


def user_distribution(
    df: DataFrame, user_col: str, covariates: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the distinct user count and percentage per group, covariate and non-null value."""
    user_counts = (
        melt(df, covariates, [*by, user_col], "covariate", "segment", "string")
        .dropna(subset="segment")
        .groupBy(*by, "covariate", "segment")
        .agg(count_distinct(user_col).alias("user_count"))
    )
    return user_counts.withColumn(
        "user_percent", percent_of_group("user_count", [*by, "covariate"])
    )


def percent_of_group(column: str, by: Sequence[str]) -> Column:
    """Return each row's percentage of its group total, rounded to two decimals.

    A user who appears in two segments is counted in both.
    """
    return percent(column, group_total(column, by), 2)
