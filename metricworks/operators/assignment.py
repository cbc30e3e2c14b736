"""Validate the assignment of units to arms and experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_element_at,
    when,
    zeroifnull,
)

from metricworks.functions.arithmetic import percent_change, ratio
from metricworks.functions.columns import ColumnOrName, any_of, alias_columns
from metricworks.operators.ordering import running_totals
from metricworks.session import shuffle_partitions
from metricworks.sources.scratch import materialize


def classify_units(
    df: DataFrame, unit_col: str, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per unit with its group, the given aggregates and an ``is_mixed`` flag.

    A mixed unit appears in more than one group; its group columns hold the minimum values.
    """
    is_mixed = any_of(F.min(name) != F.max(name) for name in group_cols)
    return df.groupBy(unit_col).agg(
        *[F.min(name).alias(name) for name in group_cols],
        *alias_columns(aggregates),
        is_mixed.alias("is_mixed"),
    )


def classify_units_in_groups(
    df: DataFrame,
    unit_col: str,
    group_col: str,
    groups: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Apply ``classify_units`` to the rows in a short list of groups.

    A mixed unit gets whichever of its groups is listed first. Groups are aggregated by their list
    index, because min and max on strings require a sort-based aggregation.
    """
    group_names = lit(list(groups))
    group_index = col(group_col).cast("int")
    indexed = df.filter(col(group_col).isin(*groups)).withColumn(
        group_col, array_position(group_names, col(group_col))
    )
    units = classify_units(indexed, unit_col, [group_col], **aggregates)
    return units.withColumn(group_col, try_element_at(group_names, group_index))


def drop_mixed_units(units: DataFrame) -> DataFrame:
    """Keep only the classified units that belong to a single group and so can be compared."""
    return units.filter(~col("is_mixed")).drop("is_mixed")


def drop_mixed_units_observed(units: DataFrame) -> tuple[DataFrame, Observation]:
    """Apply ``drop_mixed_units`` and also return an observation.

    Once the result is written, its ``units`` metric holds the number of dropped units.
    """
    observation = Observation()
    return (
        drop_mixed_units(
            units.observe(observation, count_if("is_mixed").alias("units"))
        ),
        observation,
    )


def size_difference_percent(
    control_size: ColumnOrName, arm_size: ColumnOrName
) -> Column:
    """Return the absolute percent difference of arm size from control size, to two decimals."""
    return F.abs(percent_change(control_size, arm_size, 2))


def with_overlap_counts(
    periods: DataFrame, key_col: str, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Add the number of other periods that overlap each period, with both endpoints inclusive.

    The count is the other periods that start by its end, minus those that end before its start.
    Both are running totals over the sorted endpoints (a sweep line), which avoids a self-join.
    Evaluates ``periods`` eagerly.
    """
    is_end = col("_is_end")
    endpoints = periods.select(
        "*", posexplode(array(start_col, end_col)).alias("_is_end", "_moment")
    )
    running_counts = running_totals(
        endpoints.withColumn("_is_start", 1 - is_end),
        ["_is_start", "_is_end"],
        ["_moment", "_is_end", key_col],
    )
    contribution = when(is_end == 1, col("_is_start_through") - 1).otherwise(
        -col("_is_end_through")
    )
    overlap_count = F.sum(when(isnotnull("_moment"), contribution).otherwise(0))
    return running_counts.groupBy(*periods.columns).agg(overlap_count.alias(output_col))


def audience_overlap(df: DataFrame, unit_col: str, audience_col: str) -> DataFrame:
    """Count shared and exclusive units for each pair of audiences, with ``left`` < ``right``.

    Units are first counted per distinct set of audiences, and these counts are materialized
    eagerly. Pairs are then generated from the sets rather than from each unit's rows. Set size is
    bounded by the number of audiences, whose pairs all appear in the result anyway.
    """
    memberships = df.groupBy(unit_col).agg(
        sort_array(collect_set(audience_col)).alias("audiences")
    )
    audience_sets = materialize(
        memberships.groupBy("audiences").agg(count("*").alias("units"))
    )
    exploded = audience_sets.select(
        "*", posexplode("audiences").alias("position", "left")
    )

    right_audiences = F.slice("audiences", col("position") + 2, size("audiences"))
    overlaps = (
        _repartition_for_fan_out(exploded, "audiences", "left")
        .select("left", explode(right_audiences).alias("right"), "units")
        .groupBy("left", "right")
        .agg(F.sum("units").alias("shared"))
    )
    sizes = exploded.groupBy(col("left").alias("name")).agg(
        F.sum("units").alias("size")
    )
    shared_count = zeroifnull("shared")
    return (
        _audience_pairs(sizes)
        .join(overlaps.hint("merge"), ["left", "right"], "left")
        .select(
            "left",
            "right",
            (col("left_size") - shared_count).alias("left_only"),
            shared_count.alias("shared"),
            (col("right_size") - shared_count).alias("right_only"),
            ratio(shared_count, "left_size").alias("left_share"),
            ratio(shared_count, "right_size").alias("right_share"),
        )
    )


def _audience_pairs(sizes: DataFrame) -> DataFrame:
    """Build the overlap report's rows by pairing each audience with those that sort before it."""
    ranked = running_totals(sizes.withColumn("n", lit(1)), ["n"], ["name"])
    rank = col("n_through")
    left = ranked.select(rank, "name", "size").toDF("number", "left", "left_size")
    lower_rank = explode(sequence(lit(1), rank - 1))
    right = _repartition_for_fan_out(ranked.filter(rank > 1), "name").select(
        lower_rank, "name", "size"
    )
    # The planner's size estimate ignores the fan-out, so it would broadcast the exploded side.
    return right.toDF("number", "right", "right_size").join(
        left.hint("shuffle_hash"), "number"
    )


def _repartition_for_fan_out(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before a fan-out, as Spark would otherwise keep a small input in one task."""
    return df.repartition(shuffle_partitions(df.sparkSession), *partition_cols)
