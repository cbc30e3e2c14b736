"""Profile a table and its columns, of any data type, in one or two scans."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit, when, zeroifnull
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from metricworks.functions.columns import alias_columns, quoted
from metricworks.functions.comparable import as_text
from metricworks.functions.text import normalize_text
from metricworks.operators.duplicates import comparable_columns
from metricworks.operators.reshape import (
    explode_labelled_rows,
    union_all,
    with_placeholder_rows,
)
from metricworks.sources.inputs import SchemaError

_FINDING_COLUMNS = ("finding", "column_name", "value_text")
_TIME_TYPES = (DateType(), TimestampNTZType())


def profile_table(
    df: DataFrame, category_columns: Sequence[str] = (), id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a profile with columns ``finding``, ``column_name``, ``value_text`` and ``tally``.

    Table metrics are ``rows``, ``copies`` (duplicate rows beyond the first, ignoring
    ``id_columns``) and ``tidy_copies`` (the same after trimming and lower-casing strings). Column
    metrics are ``nulls`` and ``distinct``, plus a row count per ``value`` for ``category_columns``.
    VARIANT and map values are compared by content at any depth, regardless of encoding.
    """
    if missing := [
        name for name in (*category_columns, *id_columns) if name not in df.columns
    ]:
        raise SchemaError(f"the table lacks the column(s) {', '.join(missing)}")
    metrics = union_all(
        [
            _profile_duplicates(df.drop(*id_columns)),
            profile_columns(df, category_columns),
        ]
    )
    return metrics.select(*_FINDING_COLUMNS, "tally")


def profile_columns(df: DataFrame, category_columns: Sequence[str] = ()) -> DataFrame:
    """Return only the column metrics, derived from a single value-count aggregation."""
    text_exprs = {
        name: as_text(quoted(name), df.schema[name].dataType)
        for name in category_columns
    }
    value_counts = _count_column_values(df, df.columns, text=text_exprs)
    frequency = col("count")
    is_null = col("is_null")

    def build_metric(
        count: Column, text_column: str | None = None
    ) -> dict[str, Column]:
        return {
            "value_text": (col(text_column) if text_column else lit(None)).cast(
                "string"
            ),
            "tally": count,
        }

    metrics = {
        "nulls": build_metric(when(is_null, frequency).otherwise(0)),
        "distinct": build_metric(when(~is_null, 1).otherwise(0)),
        "value": build_metric(
            when(col("column_name").isin(*category_columns), frequency), "text"
        ),
    }
    padded_counts = with_placeholder_rows(value_counts, "column_name", df.columns)
    return (
        explode_labelled_rows(padded_counts, "finding", metrics, ["column_name"])
        .dropna(subset="tally")
        .groupBy(*_FINDING_COLUMNS)
        .agg(F.sum("tally").alias("tally"))
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts and min/max values per ``column_name``, with its ``position`` in ``columns``.

    ``row_count``, ``null_count`` and ``distinct_count`` are 0 for an empty table. Numeric columns
    report the range of their finite values in ``min_number`` and ``max_number``. DATE and
    TIMESTAMP_NTZ columns report their range in ``min_time`` and ``max_time``.
    """
    types = {name: df.schema[name].dataType for name in columns}
    value_counts = _count_column_values(
        df,
        columns,
        number={
            n: quoted(n).cast("double")
            for n in types
            if isinstance(types[n], NumericType)
        },
        time={
            n: quoted(n).cast("timestamp_ntz") for n in types if types[n] in _TIME_TYPES
        },
    )
    frequency = col("count")
    is_null = col("is_null")
    time = col("time").cast("timestamp_ntz")
    number = col("number").cast("double")
    finite = when(F.abs(number) < math.inf, number)
    names = lit(list(columns)).cast("array<string>")
    return (
        with_placeholder_rows(value_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(frequency)).alias("row_count"),
            zeroifnull(F.sum(when(is_null, frequency))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            *(F.min(finite).alias("min_number"), F.max(finite).alias("max_number")),
            *(F.min(time).alias("min_time"), F.max(time).alias("max_time")),
        )
        .withColumn(
            "position", (array_position(names, col("column_name")) - 1).cast("int")
        )
    )


def _count_column_values(
    df: DataFrame, columns: Sequence[str], **projections: dict[str, Column]
) -> DataFrame:
    """Return one row per ``column_name`` and distinct value, with its ``count`` and ``is_null``.

    Each entry in ``projections`` adds an output column, defined by a mapping from source column to
    expression. Values keep their type during aggregation by using one temporary column per type.
    """
    comparable_exprs = comparable_columns(df, columns)
    types = [dtype for _, dtype in df.select(*alias_columns(comparable_exprs)).dtypes]
    column_by_type = {
        dtype: f"slot_{index}" for index, dtype in enumerate(dict.fromkeys(types))
    }
    defaults = {
        "is_null": lit(True),
        **dict.fromkeys([*projections, *column_by_type.values()], lit(None)),
    }
    row_exprs = {
        name: defaults
        | {"is_null": quoted(name).isNull(), column_by_type[dtype]: value}
        | {alias: exprs[name] for alias, exprs in projections.items() if name in exprs}
        for name, dtype, value in zip(columns, types, comparable_exprs.values())
    }
    unpivoted = explode_labelled_rows(
        df if row_exprs else df.limit(0), "column_name", row_exprs or {"": defaults}
    )
    return unpivoted.groupBy(*unpivoted.columns).count().drop(*column_by_type.values())


def _profile_duplicates(df: DataFrame) -> DataFrame:
    comparable = df.select(*alias_columns(comparable_columns(df, df.columns)))
    normalized_keys = [
        normalize_text(name) if dtype == "string" else name
        for name, dtype in comparable.dtypes
    ]
    groups = (
        comparable.groupBy(*comparable.columns)
        .count()
        .groupBy(*normalized_keys)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("spellings"))
        .filter(col("rows") > 0)
    )
    row_count = col("rows")
    metrics = {
        "rows": row_count,
        "copies": row_count - col("spellings"),
        "tidy_copies": row_count - 1,
    }
    totals = groups.agg(
        *[zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    )
    return totals.unpivot([], list(metrics), "finding", "tally")
