"""Exact sums and means of doubles, independent of row order and partitioning.

Floating-point addition rounds at every step, so Spark's built-in ``sum`` and ``avg`` can differ in
the last digit between runs, which breaks equality comparisons. This module losslessly splits each
value into integer digits of a fixed-point representation that covers all doubles. The digits are
summed exactly in Spark's hash aggregate, and the total is rounded once. No Python runs in tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    get,
    isnotnull,
    least,
    lit,
    log2,
    nullifzero,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from metricworks.functions.columns import alias_columns, quoted
from metricworks.operators.reshape import explode_labelled_rows

# A bigint can hold the sum of 2 ** 42 20-bit digits without overflow.
_DIGIT_BITS = 20
_BASE = 1 << _DIGIT_BITS
# Four digits hold a double's 53-bit significand at any offset within the first digit.
_DIGITS = ("digit_0", "digit_1", "digit_2", "digit_3")
_COUNT_COLUMNS = ("count", "nulls", "non_finite")
# Guard digits for the division, so every mean is computed beyond double precision.
_SPARE_DIGITS = 5


@dataclass(frozen=True)
class ExactSums:
    """Unrounded per-group column sums, held in a ``table`` that can be persisted and merged.

    The table has one row per ``group``, ``column_name`` and leading-digit position (``place``).
    Real-world values typically span one or two positions; the maximum is 107.
    """

    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> ExactSums:
        """Sum the columns as doubles. Null values are skipped; null keys form their own group."""
        group = struct(*map(quoted, by)) if by else lit(0)
        fields = {
            name: {"group": group, "rest": quoted(name).cast("double")}
            for name in columns
        }
        residual = col("rest")
        # Spark orders NaN above infinity and returns null for the logarithm of zero.
        is_finite = F.abs(residual) < math.inf
        terms = explode_labelled_rows(df, "column_name", fields).withColumns(
            {
                "place": when(
                    is_finite, floor(log2(F.abs(residual)) / _DIGIT_BITS).cast("int")
                ),
                "count": residual.isNotNull().cast("bigint"),
                "nulls": residual.isNull().cast("bigint"),
                "non_finite": when(~is_finite, residual),
            }
        )
        # Scale in two steps, because the full factor may not fit in a double at extreme exponents.
        sqrt_scale = F.pow(2.0, col("place") * (-_DIGIT_BITS // 2))
        terms = terms.withColumn("rest", residual * sqrt_scale * sqrt_scale)
        for digit in _DIGITS:
            integer_part = residual.cast("bigint")
            terms = terms.withColumns(
                {digit: integer_part, "rest": (residual - integer_part) * _BASE}
            )
        return cls(_sum_terms(terms))

    def merge(self, other: ExactSums) -> ExactSums:
        """Merge two partial aggregates, equivalent to summing the union of their input rows."""
        return ExactSums(_sum_terms(self.table.unionByName(other.table)))

    def totals(self) -> DataFrame:
        """Return ``count``, ``nulls``, ``sum`` and ``mean`` per group and ``column_name``.

        The sum and mean are rounded to the nearest double, or null if there are no non-null values.
        NaN and infinities propagate as in ordinary sums.
        """
        stats = alias_columns(
            {"sum": _divide_total(lit(1)), "mean": _divide_total("count")}
        )
        return self._carried().select(
            *self._keys(), "column_name", "count", "nulls", *stats
        )

    def means(self, **columns: str) -> DataFrame:
        """Return one row per group with the mean of each given column, aliased to its keyword."""
        means = self._carried().select(
            "group", "column_name", _divide_total("count").alias("mean")
        )
        pivot_exprs = {
            name: F.max(when(col("column_name") == column, col("mean")))
            for name, column in columns.items()
        }
        return (
            means.groupBy("group")
            .agg(*alias_columns(pivot_exprs))
            .select(*self._keys(), *map(quoted, pivot_exprs))
        )

    def _keys(self) -> list[str]:
        return (
            ["group.*"] if dict(self.table.dtypes)["group"].startswith("struct") else []
        )

    def _carried(self) -> DataFrame:
        """Return each total as a ``sign`` and ``magnitude`` digits, down to position ``lowest``."""
        partial_sum = when(
            isnotnull("place"), struct("place", array(*_DIGITS).alias("digits"))
        )

        def sum_digits_at(position: Column) -> Column:
            return aggregate(
                "parts",
                _zero(),
                lambda acc, part: acc
                + zeroifnull(get(part["digits"], part["place"] - position)),
            )

        return (
            self.table.repartition("group")
            .groupBy("group", "column_name")
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                collect_list(partial_sum).alias("parts"),
                (zeroifnull(F.min("place")) - (len(_DIGITS) - 1 + _SPARE_DIGITS)).alias(
                    "lowest"
                ),
                zeroifnull(F.max("place")).alias("highest"),
            )
            .withColumn(
                "digits", transform(sequence("lowest", "highest"), sum_digits_at)
            )
            .withColumn(
                "sign", when(_propagate_carries(lit(1))[0] < 0, -1).otherwise(1)
            )
            .withColumn("magnitude", _propagate_carries(col("sign")))
        )


def _sum_terms(terms: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *_DIGITS)]
    return terms.groupBy("group", "column_name", "place").agg(*sums)


def _zero() -> Column:
    return lit(0).cast("bigint")


def _propagate_carries(sign: Column) -> Column:
    """Multiply ``digits`` by ``sign`` and propagate carries.

    The result starts with the most significant digit, the only one that can be negative or too
    large for the base.
    """

    def carry_digit(acc: Column, digit: Column) -> Column:
        total = acc[0] + sign * digit
        carry_and_digit = array(
            shiftright(total, _DIGIT_BITS), total.bitwiseAND(_BASE - 1)
        )
        return concat(carry_and_digit, F.slice(acc, 2, size(acc)))

    return aggregate("digits", array(_zero()), carry_digit)


def _divide_total(divisor: Column | str) -> Column:
    """Long-divide the total by ``divisor`` into a hex string, then round by casting to double."""
    divisor = nullifzero(divisor)

    def divide_digit(acc: Column, digit: Column) -> Column:
        dividend = acc["remainder"] * _BASE + digit
        hex_string = format_string(
            "%s%05x", acc["text"], call_function("div", dividend, divisor)
        )
        return struct(hex_string.alias("text"), (dividend % divisor).alias("remainder"))

    def round_to_double(quotient: Column) -> Column:
        # The sticky bit distinguishes an exact rounding tie from a value just above it.
        sticky_bit = least(quotient["remainder"], lit(1))
        exponent = col("lowest") * _DIGIT_BITS
        return format_string("%s.%xp%d", quotient["text"], sticky_bit, exponent).cast(
            "double"
        )

    initial = struct(lit("0x").alias("text"), _zero().alias("remainder"))
    finite_result = col("sign") * aggregate(
        "magnitude", initial, divide_digit, round_to_double
    )
    return when(col("count") > 0, coalesce("non_finite", finite_result))
