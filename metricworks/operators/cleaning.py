"""Clean and filter raw tables for reporting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    quoted,
)
from metricworks.operators import distribution
from metricworks.operators.distribution import Distribution
from metricworks.operators.exact_sums import ExactSums
from metricworks.operators.joins import join_lookup
from metricworks.operators.reshape import melt
from metricworks.sources.inputs import SchemaError
from metricworks.sources.scratch import materialize


def to_snake_case_names(
    headers: Sequence[str], renames: Mapping[str, str] | None = None
) -> list[str]:
    """Convert headers to lowercase, underscore-separated column names for ``toDF``.

    Raises ``SchemaError`` if names collide. Use ``renames``, applied first, to disambiguate them.
    """
    renames = renames or {}
    names = [
        "_".join(renames.get(header, header).lower().split()) for header in headers
    ]
    if duplicates := [
        name for name, occurrences in Counter(names).items() if occurrences > 1
    ]:
        raise SchemaError(f"several columns would be named {', '.join(duplicates)}")
    return names


def deduplicate_column_names(headers: Sequence[str]) -> list[str]:
    """Return unique, non-blank column names for ``toDF``, leaving valid headers unchanged.

    A blank header becomes ``column_<position>``. A case-insensitive duplicate gets the first
    available suffix, starting at ``_2``.
    """
    original_names = {header.lower() for header in headers}
    names = {}
    for position, header in enumerate(headers, 1):
        name = base_name = header if header.strip() else f"column_{position}"
        suffixes = count(2)
        while (
            name.lower() in names or name != header and name.lower() in original_names
        ):
            name = f"{base_name}_{next(suffixes)}"
        names[name.lower()] = name
    return list(names.values())


def impute_group_mean(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls with the group mean. Rows with a null in ``group_cols`` are not imputed.

    Each mean is the double nearest to the exact mean, so equality between imputed rows depends
    only on the values, not on row order or partitioning. The columns become doubles, and the
    means are materialized eagerly.
    """
    mean_cols = {f"_mean_{i}": name for i, name in enumerate(columns)}
    joined = join_lookup(
        df,
        materialize(ExactSums.of(df, columns, group_cols).means(**mean_cols)),
        group_cols,
        "left",
    )
    imputed = {
        name: coalesce(quoted(name), mean_col) for mean_col, name in mean_cols.items()
    }
    return joined.withColumns(imputed).drop(*mean_cols)


def compute_quantile_limits(
    df: DataFrame,
    value_col: str,
    group_col: ColumnOrName,
    groups: Sequence[str],
    level: float,
) -> dict[str, float]:
    """Compute the interpolated quantile of each listed group that has values."""
    group_col = as_column(group_col)
    values = (
        df.filter(group_col.isin(*groups))
        .select(group_col.alias("group"), value_col)
        .dropna()
    )
    limits = Distribution.of(values, value_col, ["group"]).summarize(
        limit=distribution.quantile(level)
    )
    return dict(sorted(limits.collect()))


def within_limits(
    value_col: str, group_col: ColumnOrName, limits: Mapping[str, float]
) -> Column:
    """Check that the value is at most its group's limit. Rows in unlisted groups do not pass."""
    return any_of(
        (as_column(group_col) == name) & (col(value_col) <= limit)
        for name, limit in limits.items()
    )


@dataclass(frozen=True)
class PercentileBound:
    """A rule requiring values to be strictly below or above a percentile of their column."""

    column: str
    keep: Literal["below", "above"]
    level: float
    nulls_pass: bool = True

    def passes(self, limit: float | None) -> Column:
        """Check whether a row satisfies the bound, given the computed percentile value."""
        value = col(self.column)
        threshold = lit(limit)
        within_bound = value < threshold if self.keep == "below" else value > threshold
        return within_bound | value.isNull() if self.nulls_pass else within_bound


def compute_percentile_limits(
    df: DataFrame, bounds: Sequence[PercentileBound]
) -> dict[PercentileBound, float | None]:
    """Compute each bound's discrete percentile (an observed value) in a single table scan."""
    columns = sorted({bound.column for bound in bounds})
    values = melt(df, columns, [], "column", "value", "double")
    aliases = {bound: f"limit_{i}" for i, bound in enumerate(bounds)}
    percentiles = Distribution.of(values, "value", ["column"]).summarize(
        **{
            alias: distribution.discrete_quantile(bound.level)
            for bound, alias in aliases.items()
        }
    )
    limits_by_column = {row["column"]: row.asDict() for row in percentiles.collect()}
    return {
        bound: limits_by_column.get(bound.column, {}).get(alias)
        for bound, alias in aliases.items()
    }


def within_percentile_limits(limits: Mapping[PercentileBound, float | None]) -> Column:
    """Check whether a row satisfies every percentile bound."""
    return all_of(bound.passes(limit) for bound, limit in limits.items())


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amount_col: str,
    currency_col: str,
    date_col: str,
    base_currency: str,
    output_col: str,
) -> DataFrame:
    """Add the amount in the base currency, using the exchange rate for each row's date.

    ``rates`` has one row per ``currency`` and ``rate_date``, where ``rate`` is the price of
    ``nominal`` units. Currency codes are case-insensitive. A date with no rate yields null rather
    than falling back to a stale rate.
    """
    rate_lookup = rates.select(
        lower("currency").alias("_currency"),
        col("rate_date").alias(date_col),
        struct("rate", "nominal").alias("_quote"),
    )
    normalized = df.withColumn("_currency", lower(currency_col))
    converted = ratio(col(amount_col) * col("_quote.rate"), "_quote.nominal")
    base_amount = when(
        col("_currency") == base_currency.lower(), col(amount_col)
    ).otherwise(converted)
    joined = join_lookup(normalized, rate_lookup, ["_currency", date_col], "left")
    return joined.select(*df.columns, base_amount.alias(output_col))
