"""Find and remove duplicate rows. Duplicates are combined map-side before any shuffle.

Comparisons are null-safe, and VARIANT and map columns are compared by their canonical form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import alias_columns, quoted
from metricworks.functions.comparable import to_comparable, is_comparable
from metricworks.operators.joins import join_lookup
from metricworks.session import rows_per_task, shuffle_partitions
from metricworks.sources.scratch import materialize


def comparable_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a grouping or join key expression for each column, keyed by ``_key_<index>``."""
    return {
        f"_key_{i}": to_comparable(quoted(name), df.schema[name].dataType)
        for i, name in enumerate(columns)
    }


def group_by_any_type(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(aggregates)``, supporting keys of any type."""
    if all(is_comparable(df.schema[name].dataType) for name in keys):
        return df.groupBy(*map(quoted, keys)).agg(*aggregates)
    key_exprs = comparable_columns(df, keys)
    original_keys = [first(quoted(name)).alias(name) for name in keys]
    return (
        df.groupBy(*alias_columns(key_exprs))
        .agg(*original_keys, *aggregates)
        .drop(*key_exprs)
    )


def summarize_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return a one-row summary of the duplicates on ``keys``, which defaults to all columns."""
    group_sizes = group_by_any_type(df, keys or df.columns, count("*").alias("_size"))
    duplicate_group_size = when(col("_size") > 1, col("_size"))
    counts = group_sizes.agg(
        zeroifnull(F.sum("_size")).alias("row_count"),
        count(duplicate_group_size).alias("duplicate_groups"),
        zeroifnull(F.sum(duplicate_group_size)).alias("rows_in_groups"),
        zeroifnull(F.sum(duplicate_group_size - 1)).alias("surplus_rows"),
    )
    return counts.withColumns(
        {
            "surplus_share": ratio("surplus_rows", "row_count"),
            "in_groups_share": ratio("rows_in_groups", "row_count"),
        }
    )


def find_duplicates_ignoring_id(df: DataFrame, id_col: str) -> DataFrame:
    """Return all duplicate rows, ignoring ``id_col``, with ``first_id`` and ``group_size`` added.

    The duplicate groups are materialized eagerly. There are usually few enough to broadcast,
    which avoids shuffling the table a second time.
    """
    key_exprs = comparable_columns(df, df.drop(id_col).columns)
    groups = df.groupBy(*alias_columns(key_exprs)).agg(
        F.min(id_col).alias("first_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    keyed = df.withColumns(key_exprs)
    join_keys = list(key_exprs)
    return join_lookup(
        keyed, duplicate_groups, join_keys, match_nulls=True, spread_by=id_col
    ).drop(*join_keys)


def number_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return all exact duplicate rows with their ``group_size`` and a 1-based ``copy_no``.

    Identical rows are indistinguishable, so they are counted and then exploded back into rows.
    Large groups are split into chunks that are distributed across partitions.
    """
    spark = df.sparkSession
    group_size = col("group_size")
    chunk_start = col("_first")
    chunk_size = rows_per_task(spark)
    return (
        group_by_any_type(df, df.columns, count("*").alias("group_size"))
        .filter(group_size > 1)
        .withColumn("_first", explode(sequence(lit(1), group_size, lit(chunk_size))))
        .repartition(
            shuffle_partitions(spark),
            *comparable_columns(df, df.columns).values(),
            chunk_start,
        )
        .withColumn(
            "copy_no",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size - 1, group_size))
            ),
        )
        .drop("_first")
    )


def filter_unique_key_rows(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Observation]:
    """Keep only the rows whose key occurs exactly once, treating nulls as equal.

    Rows that share a key are all dropped, even if identical. Once the result is written, the
    observation holds the input row count in ``rows`` and the output row count in ``kept``.
    """
    observation = Observation()
    key_count = col("_uses")
    non_key_aggs = [
        first(quoted(name)).alias(name) for name in df.columns if name not in keys
    ]
    per_key = group_by_any_type(df, keys, count("*").alias("_uses"), *non_key_aggs)
    observed = per_key.observe(
        observation,
        zeroifnull(F.sum(key_count)).alias("rows"),
        count_if(key_count == 1).alias("kept"),
    )
    return observed.filter(key_count == 1).select(*map(quoted, df.columns)), observation


def drop_duplicates_ignoring_id(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns except ``id_col``, keeping the row with the smallest ID."""
    deduplicated = group_by_any_type(
        df, df.drop(id_col).columns, F.min(id_col).alias(id_col)
    )
    return deduplicated.select(*map(quoted, df.columns))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_col``, plus any aggregates over all the key's rows.

    The entire row is shuffled, so select only the required columns beforehand.
    """
    value_cols = df.drop(*keys, order_col).columns
    first_row = min_by(struct(*value_cols), order_col).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *alias_columns(aggregates))
        .select(*keys, "_first.*", *aggregates)
    )
