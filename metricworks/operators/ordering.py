"""Running totals, ntiles and top-k queries that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from metricworks.operators.joins import equi_join
from metricworks.session import shuffle_partitions
from metricworks.sources.scratch import materialize, materialize_sized


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last; Spark's default puts them first."""
    return [F.asc_nulls_last(name) for name in columns]


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the ``place`` column.

    Spark keeps only ``k`` rows per group in each task before the shuffle. End ``order_by`` with a
    tiebreaker, or the order of tied rows is nondeterministic.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in by]
    return candidates.select(*by, row_number.alias("place"), *other_cols).filter(
        col("place") <= k
    )


def running_totals(
    df: DataFrame,
    weights: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum ``<weight>_through`` and the group total ``<weight>_total``.

    Rows are sorted ascending, nulls last, on ``order_by``, which must be unique within a group.
    Weights must not be null.

    ``df`` is materialized and counted eagerly. If it fits in one task, a single-partition window is
    used, so repartition the result before any fan-out. Larger inputs use
    ``range_partitioned_running_totals``.
    """
    df, fits_one_task = materialize_sized(df)
    if fits_one_task:
        return window_running_totals(df.coalesce(1), weights, order_by, by)
    return range_partitioned_running_totals(df, weights, order_by, by)


def range_partitioned_running_totals(
    df: DataFrame,
    weights: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_totals`` for a materialized DataFrame with groups of any size.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    other partitions.
    """
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = df.repartitionByRange(*asc_nulls_last(*by, *order_by))
    ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
    partition_keys = [*by, "_range"]
    offsets = broadcast(_compute_range_offsets(ranges, weights, by))
    # Hash partitioning would assign several ranges to some tasks and none to others.
    one_range_per_task = ranges.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    local_totals = window_running_totals(
        one_range_per_task, weights, order_by, partition_keys
    )
    joined = equi_join(local_totals, offsets, partition_keys, "left", match_nulls=True)
    total_cols = [
        f"{weight}_{suffix}" for weight in weights for suffix in ("through", "total")
    ]
    return joined.select(
        *df.columns,
        *[
            (col(name) + zeroifnull(f"_carried_{name}")).alias(name)
            for name in total_cols
        ],
    )


def with_ntile(
    df: DataFrame, num_buckets: int, order_by: Sequence[str], output_col: str = "tier"
) -> DataFrame:
    """Add a 1-based ``ntile`` bucket number without moving all rows to a single task.

    Remainder rows go to the earlier buckets. Evaluates ``df`` eagerly.
    """
    ranked = running_totals(df.withColumn("_row", lit(1)), ["_row"], order_by)
    position = col("_row_through") - 1
    total = col("_row_total")
    bucket_size = floor(total / num_buckets)
    remainder = total % num_buckets
    index = when(
        position < remainder * (bucket_size + 1), position / (bucket_size + 1)
    ).otherwise(try_divide(position - remainder, bucket_size))
    return ranked.select(*df.columns, (floor(index) + 1).cast("int").alias(output_col))


def window_running_totals(
    df: DataFrame, weights: Sequence[str], order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` lazily with a window, for groups known to fit in one task."""
    window = Window.partitionBy(*by).orderBy(*asc_nulls_last(*order_by))
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{weight}_{suffix}": F.sum(weight).over(frame)
            for weight in weights
            for suffix, frame in frames.items()
        }
    )


def _compute_range_offsets(
    ranges: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Sum the weights in preceding ranges and in all other ranges, per group and range.

    Only groups that span ranges are included. These can only be a range's first and last group, so
    the result has at most two rows per shuffle partition regardless of input size.
    """
    subtotals = ranges.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    cumulative = window_running_totals(
        subtotals.withColumn("_piece", lit(1)), [*weights, "_piece"], ["_range"], by
    )
    return cumulative.filter(col("_piece_total") > 1).select(
        *by,
        "_range",
        *[
            (col(f"{weight}_{suffix}") - col(weight)).alias(
                f"_carried_{weight}_{suffix}"
            )
            for weight in weights
            for suffix in ("through", "total")
        ],
    )
