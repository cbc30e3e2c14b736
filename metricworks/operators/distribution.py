"""Exact quantiles and summary statistics for groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This
module instead scans the source once to build a frequency table, then computes every statistic
from that table's running totals::

    revenue = Distribution.of(orders, "revenue", ["currency"])
    revenue.summarize(orders=count(), median=quantile(0.5))
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    first,
    floor,
    get,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    rint,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import ColumnOrName, any_of, as_column, alias_columns
from metricworks.operators.joins import join_lookup, join_group_summary
from metricworks.operators.ordering import running_totals, window_running_totals
from metricworks.operators.reshape import union_all
from metricworks.sources.scratch import materialize_sized

# Tukey's rule: fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# Allows for floating-point error when a value should lie exactly on a fence.
_FENCE_TOLERANCE = 1e-6
_RELATIVE_BIN_WIDTH = 0.001
_WEIGHT_COLUMNS = ("frequency", "mass")


@dataclass(frozen=True)
class Quantile:
    """A quantile statistic, which requires the values near ``level`` to be sorted."""

    level: float
    interpolated: bool

    def __post_init__(self) -> None:
        if not 0 <= self.level <= 1:
            raise ValueError(
                f"a quantile level lies between 0 and 1, not at {self.level}"
            )

    def column(self) -> Column:
        """Build the aggregate over ranked values, using decimals to represent the level exactly."""
        level = lit(Decimal(str(float(self.level))))
        cumulative_count = col("frequency_through")
        total_count = col("frequency_total")
        if not self.interpolated:
            return _min_value_where(cumulative_count >= ceil(total_count * level))
        position = (total_count - 1) * level
        lower = _min_value_where(cumulative_count > floor(position)).cast("double")
        upper = _min_value_where(cumulative_count > ceil(position)).cast("double")
        return lower + (upper - lower) * F.max((position % 1).cast("double"))


@dataclass(frozen=True)
class Distribution:
    """A frequency table of values per group.

    ``counts`` has the ``by`` columns, ``value`` and ``frequency``. Null appears with frequency 0,
    so all-null groups are still included in the results.
    """

    counts: DataFrame
    by: tuple[str, ...]
    fits_one_task: bool

    @classmethod
    def of(
        cls, df: DataFrame, value_col: ColumnOrName, group_cols: Sequence[str] = ()
    ) -> Distribution:
        """Build the frequency table and materialize it eagerly."""
        counts, fits_one_task = materialize_sized(
            _count_frequencies(df, value_col, group_cols)
        )
        # A small table can be sorted and aggregated in a single partition without a shuffle.
        return cls(
            counts.coalesce(1) if fits_one_task else counts,
            tuple(group_cols),
            fits_one_task,
        )

    @classmethod
    def of_row_counts(
        cls, df: DataFrame, value_col: ColumnOrName, group_cols: Sequence[str] = ()
    ) -> Distribution:
        """Build a lazy distribution of a row-count column, such as events per user.

        Producing n distinct counts takes about n * n / 2 rows, so even a trillion rows yield a
        frequency table small enough to sort in one task.
        """
        return cls(
            _count_frequencies(df, value_col, group_cols),
            tuple(group_cols),
            fits_one_task=True,
        )

    def summarize(self, **statistics: Column | Quantile) -> DataFrame:
        """Return one row per group with the given statistics, built from this module's functions.

        Triggers Spark jobs eagerly if the frequency table is too large for one task.
        """
        quantiles = {
            name: q for name, q in statistics.items() if isinstance(q, Quantile)
        }
        weighted = self.counts.withColumn("mass", zeroifnull(_weighted_value()))
        if self.fits_one_task:
            ranked = window_running_totals(
                weighted, _WEIGHT_COLUMNS, ["value"], self.by
            )
        else:
            candidates, remaining = _rank_near_quantiles(
                weighted, self.by, {q.level for q in quantiles.values()}
            )
            ranked = (
                candidates
                if len(quantiles) == len(statistics)
                else union_all([candidates, remaining])
            )
        aggregates = statistics | {name: q.column() for name, q in quantiles.items()}
        return ranked.groupBy(*self.by).agg(*alias_columns(aggregates))

    def extend(self, summary: DataFrame, **statistics: Column) -> DataFrame:
        """Add statistics that compare values with a summary's columns, such as an outlier count."""
        joined = join_group_summary(self.counts, summary, self.by)
        existing_stats = {
            name: first(name) for name in summary.columns if name not in self.by
        }
        return joined.groupBy(*self.by).agg(*alias_columns(existing_stats | statistics))

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles per group."""
        return self.summarize(
            value_count=count(),
            mean_value=mean(),
            std_value=stddev(),
            min_value=minimum(),
            p25=quantile(0.25),
            p50=quantile(0.5),
            p75=quantile(0.75),
            max_value=maximum(),
        )

    def box_stats(self) -> DataFrame:
        """Return box plot statistics per group: quartiles, Tukey whiskers and outlier counts."""
        quartiles = self.summarize(
            q1=quantile(0.25), q2=quantile(0.5), q3=quantile(0.75)
        )
        low, high = iqr_fences("q1", "q3")
        value = col("value")
        is_below = low - value >= _FENCE_TOLERANCE
        is_above = value - high >= _FENCE_TOLERANCE
        inlier_value = when(~is_below & ~is_above, value)
        whiskers = {
            "whisker_low": F.min(inlier_value),
            "whisker_high": F.max(inlier_value),
            "outliers_low": count(is_below),
            "outliers_high": count(is_above),
        }
        summary = self.extend(quartiles, value_count=count(), **whiskers)
        return summary.select(*self.by, "value_count", "q1", "q2", "q3", *whiskers)


def count(condition: Column | None = None) -> Column:
    """Count non-null values, optionally only those matching a condition on the ``value`` column."""
    frequency = col("frequency")
    return zeroifnull(
        F.sum(frequency if condition is None else when(condition, frequency))
    )


def total() -> Column:
    """Return the sum of the values as a double, or null if there are none."""
    return F.sum(_weighted_value())


def minimum() -> Column:
    """Return the minimum value."""
    return F.min("value")


def maximum() -> Column:
    """Return the maximum value."""
    return F.max("value")


def mean() -> Column:
    """Return the arithmetic mean."""
    return ratio(total(), F.sum("frequency"))


def stddev() -> Column:
    """Return the two-pass sample standard deviation, or null for a single value."""
    deviation = col("value").cast("double") - ratio("mass_total", "frequency_total")
    sum_of_squares = F.sum(deviation * deviation * col("frequency"))
    return sqrt(ratio(sum_of_squares, F.sum("frequency") - 1))


def quantile(level: float) -> Quantile:
    """Return the quantile interpolated between the values around position ``level * (n - 1)``."""
    return Quantile(level, interpolated=True)


def discrete_quantile(level: float) -> Quantile:
    """Return the smallest value whose cumulative share reaches ``level``, preserving its type."""
    return Quantile(level, interpolated=False)


def percentile_of_score(score: ColumnOrName) -> Column:
    """Return the percentile rank of a score, from 0 to 100. Ties get their mean rank."""
    value, score = col("value"), as_column(score)
    n_below = count(value < score)
    n_at_most = count(value <= score)
    return ratio(
        50 * (n_below + n_at_most + (n_at_most > n_below).cast("int")), count()
    )


def iqr_fences(q1: ColumnOrName, q3: ColumnOrName) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, beyond which a value is an outlier."""
    q1, q3 = as_column(q1), as_column(q3)
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def approximate_percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    group_cols: Sequence[str],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles in a single pass that shuffles only quantile sketches.

    Each ``estimate`` is an observed value whose rank is off by at most ``rank_error`` times the
    group size.
    """
    levels = [percent / 100 for percent in percents]
    estimates = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("value_count"),
        percentile_approx(value_col, levels, round(1 / rank_error)).alias("estimates"),
    )
    exploded = estimates.select(
        *group_cols, "value_count", posexplode("estimates").alias("at", "estimate")
    )
    percent_level = get(lit(list(percents)), "at").alias("percent_level")
    return exploded.select(*group_cols, percent_level, "value_count", "estimate")


def _count_frequencies(
    df: DataFrame, value_col: ColumnOrName, group_cols: Sequence[str]
) -> DataFrame:
    values = df.select(*group_cols, as_column(value_col).alias("value"))
    return values.groupBy(*group_cols, "value").agg(F.count("value").alias("frequency"))


def _weighted_value() -> Column:
    return col("value").cast("double") * col("frequency")


def _min_value_where(condition: Column) -> Column:
    return F.min(when(condition, col("value")))


def _rank_near_quantiles(
    weighted: DataFrame, group_cols: Sequence[str], levels: Iterable[float]
) -> tuple[DataFrame, DataFrame]:
    """Split a large frequency table into ranked values near the quantiles and the unranked rest.

    Running totals over narrow bins locate the few bins containing the target ranks, so only the
    values in those bins are sorted.
    """
    value = col("value").cast("double")
    binned = weighted.withColumn(
        "bin", signum(value) * rint(log1p(F.abs(value)) / _RELATIVE_BIN_WIDTH)
    )
    bin_keys = [*group_cols, "bin"]
    bin_totals = binned.groupBy(*bin_keys).agg(
        *[F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]
    )
    cumulative_count = col("frequency_through")
    total_count = col("frequency_total")
    rank_offset = cumulative_count - col("frequency")
    # Both discrete and interpolated quantiles use ranks within two positions of level * n.
    is_near = any_of(
        (total_count * level).between(rank_offset - 2, cumulative_count + 2)
        for level in levels
    )
    bins = running_totals(bin_totals, _WEIGHT_COLUMNS, ["bin"], group_cols).select(
        *bin_keys,
        "frequency_total",
        "mass_total",
        rank_offset.alias("before"),
        is_near.alias("is_near"),
    )

    def get_bin_values(selected_bins: DataFrame) -> DataFrame:
        return join_lookup(
            binned, selected_bins, bin_keys, match_nulls=True, spread_by="value"
        )

    candidates = get_bin_values(bins.filter("is_near")).withColumn(
        "in_bin", col("frequency")
    )
    ranked = running_totals(candidates, ["in_bin"], ["value"], bin_keys).withColumn(
        "frequency_through", col("before") + col("in_bin_through")
    )
    return ranked, get_bin_values(bins.filter(~col("is_near")))
