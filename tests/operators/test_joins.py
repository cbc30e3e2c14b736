"""Test that lookup joins match plain joins and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from metricworks.operators import joins
from metricworks.operators.joins import fits_broadcast, join_lookup, join_group_summary
from metricworks.session import ROWS_PER_TASK, overridden
from tests.comparison import assert_same_rows
from tests.frames import make_df, get_physical_plan


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_matches_plain_join(spark, how, match_nulls):
    keys = ["hot"] * 600 + [None] * 600 + ["unlisted"] * 600 + ["twice", "rare"]
    df = make_df(spark, "id int, key string", enumerate(keys))
    lookup_rows = [("hot", 1), (None, 2), ("twice", 3), ("twice", 4), ("unused", 5)]
    lookup_df = make_df(spark, "key string, label int", lookup_rows)

    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    joined_df = join_lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_matches_across_integer_types(spark):
    df = make_df(spark, "id int, key int", [(n, 7) for n in range(1000)])
    lookup_df = make_df(spark, "key bigint", [(7,), (2**40,)])
    assert join_lookup(df, lookup_df, ["key"], spread_by="id").count() == 1000


@pytest.mark.parametrize("spread_by", ["id", None])
def test_hot_key_does_not_cause_partition_skew(spark, spread_by):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=32).withColumn("key", key)
    lookup_df = spark.range(200_000).toDF("key")
    settings = {
        ROWS_PER_TASK: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, settings):
        assert not fits_broadcast(lookup_df)
        joined_df = join_lookup(df, lookup_df, ["key"], spread_by=spread_by)
        # Only the list of hot keys is broadcast, to both sides of the join.
        assert (
            re.findall(r"BroadcastHashJoin \[(\w+)", get_physical_plan(joined_df))
            == ["_hash"] * 2
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 40_000


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 10])
def test_all_hot_keys_are_split_across_partitions(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(2_200_000, numPartitions=8).withColumn("key", col("id") % 1100)
    settings = {
        ROWS_PER_TASK: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, settings):
        joined_df = join_lookup(
            df, spark.range(1100).toDF("key"), ["key"], spread_by="id"
        )
        key_partition_counts = (
            joined_df.groupBy("key", spark_partition_id()).count().collect()
        )
    assert sum(size for *_, size in key_partition_counts) == 2_200_000
    assert max(size for *_, size in key_partition_counts) < 1500


def test_join_group_summary_handles_null_keys_and_global_aggregates(spark):
    df = make_df(spark, "key string, x int", [("a", 1), (None, 2), (None, 4)])
    per_key_df = join_group_summary(
        df, df.groupBy("key").agg(F.sum("x").alias("own")), ["key"]
    )
    result_df = join_group_summary(per_key_df, df.agg(F.sum("x").alias("all")))
    assert_same_rows(
        result_df.collect(), [("a", 1, 1, 7), (None, 2, 6, 7), (None, 4, 6, 7)]
    )
    assert "NestedLoopJoin" not in get_physical_plan(result_df)
