"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from metricworks.functions.columns import ColumnOrName
from metricworks.session import rows_per_task, shuffle_partitions
from metricworks.sources.scratch import materialize_observed

JoinType = Literal["inner", "left", "semi", "anti"]

_SAMPLE_FRACTION = 0.01
# Multiple salts per task reduce the imbalance caused by hash collisions.
_SALTS_PER_TASK = 4
# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = 1_000_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    match_nulls: bool = False,
    spread_by: ColumnOrName | None = None,
    sample_from: DataFrame | None = None,
    most_per_key: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key. Either side can be any size.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, a sampling job first
    detects hot keys, which have too many rows for one task. Each hot key is salted in proportion to
    its row count, and its lookup rows are replicated for every salt. Sampling affects only
    partitioning, never which rows match.

    ``spread_by`` is the column to derive salts from. It should vary within a key, ideally a row ID;
    the default is the input partition ID. ``sample_from`` is a cheaper DataFrame with the same key
    distribution, for when ``rows`` is expensive to recompute. ``most_per_key`` is a known upper
    bound on rows per key; if that many fit in one task, hot key detection is skipped.
    """
    if fits_broadcast(lookup):
        return equi_join(rows, broadcast(lookup), on, how, match_nulls)
    if most_per_key is not None and most_per_key <= rows_per_task(rows.sparkSession):
        return equi_join(rows, lookup, on, how, match_nulls)
    # Equal keys of different types, such as int and bigint, must get the same hash.
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in on]
    )
    key_hashes = (rows if sample_from is None else sample_from).select(
        key_hash.alias("_hash")
    )
    hot_keys, metrics = materialize_observed(_find_hot_keys(key_hashes))
    if not metrics["rows"]:
        return equi_join(rows, lookup, on, how, match_nulls)

    num_salts = coalesce("_salts", lit(1))
    salt_source = spark_partition_id() if spread_by is None else F.hash(spread_by)
    salted = _with_salts(
        rows.withColumn("_hash", key_hash), hot_keys, metrics["rows"], salt_source
    )
    replicated = _with_salts(
        lookup.withColumn("_hash", key_hash), hot_keys, metrics["rows"], lit(0)
    )
    salted = salted.withColumn("_salt", pmod("_spread", num_salts))
    replicated = replicated.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    left, right = (
        side.drop("_hash", "_spread", "_salts") for side in (salted, replicated)
    )
    return equi_join(left, right, [*on, "_salt"], how, match_nulls).drop("_salt")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on shared column names, preserving the left side's column order.

    With ``match_nulls``, keys are compared with null-safe equality, as in ``groupBy``.
    """
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        (
            equal_null(left_key, right_key)
            if match_nulls
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's row in ``summary``.

    Without ``by``, the summary is a single global row and is attached as a scalar subquery.
    """
    if by:
        return join_lookup(rows, summary, by, "left", match_nulls=True)
    global_summary = summary.select(struct("*")).scalar()
    return (
        rows.withColumn("_whole", global_summary).select("*", "_whole.*").drop("_whole")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner sizes ``df`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from the source file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return the ``_hash`` and salt count (``_salts``) of keys with too many rows for one task."""
    spark = key_hashes.sparkSession
    num_tasks = ceil(col("count") / (rows_per_task(spark) * _SAMPLE_FRACTION))
    num_salts = (
        least(num_tasks, lit(shuffle_partitions(spark))).cast("int") * _SALTS_PER_TASK
    )
    sample_counts = key_hashes.sample(_SAMPLE_FRACTION, seed=0).groupBy("_hash").count()
    return sample_counts.filter(num_tasks > 1).select(
        "_hash", num_salts.alias("_salts")
    )


def _with_salts(
    df: DataFrame, hot_keys: DataFrame, num_hot_keys: int, salt_source: Column
) -> DataFrame:
    """Add the salt source (``_spread``) and salt count (``_salts``, null unless the key is hot).

    If there are too many hot keys to broadcast, the join against them is itself salted uniformly.
    """
    df = df.withColumn("_spread", salt_source)
    if num_hot_keys <= BROADCAST_ROWS:
        return equi_join(df, broadcast(hot_keys), ["_hash"], "left")
    num_salts = shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_lane", pmod("_spread", lit(num_salts)))
    replicated = hot_keys.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return equi_join(salted, replicated, ["_hash", "_lane"], "left").drop("_lane")
