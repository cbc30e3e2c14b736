"""Changes of shape that let one aggregation serve several columns or a fixed list of labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct

from metricworks.functions.columns import alias_columns, quoted


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    variable_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot ``columns`` into name-value rows, casting the values to ``value_type``."""
    if not columns:
        null_cols = {
            variable_col: lit(None).cast("string"),
            value_col: lit(None).cast(value_type),
        }
        return df.select(*keep, *alias_columns(null_cols)).limit(0)
    cast_cols = [quoted(column).cast(value_type).alias(column) for column in columns]
    return df.unpivot(list(keep), cast_cols, variable_col, value_col)


def explode_labelled_rows(
    df: DataFrame,
    label_col: str,
    rows: Mapping[Any, Mapping[str, Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each input row into one row per entry of ``rows``, with its key in ``label_col``."""
    structs = [
        struct(lit(key).alias(label_col), *alias_columns(row))
        for key, row in rows.items()
    ]
    return df.select(*keep, inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's key as the leading column ``label_col``."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def with_placeholder_rows(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each label, so grouping by ``label_col`` includes empty groups.

    Column aggregates ignore these rows, but ``count("*")`` counts them.
    """
    one_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(explode(lit(list(labels))).alias(label_col))
    return union_all([df, placeholders])
