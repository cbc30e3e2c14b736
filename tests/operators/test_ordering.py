"""Test distributed ordering operators against Spark's single-task window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, ntile, spark_partition_id

from metricworks.operators.ordering import (
    asc_nulls_last,
    with_ntile,
    running_totals,
    top_k,
)
from tests.comparison import assert_same_rows
from tests.frames import make_df, get_physical_plan


def make_tied_scores_df(spark, num_rows):
    rng = random.Random(num_rows)
    groups = ["big"] * 8 + ["small", None, None]
    scores = [1, 1, 1, 2, 5, None]
    rows = [(n, rng.choice(groups), rng.choice(scores), n % 7) for n in range(num_rows)]
    return make_df(spark, "id int, team string, score int, weight int", rows)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals(spark, by):
    df = make_tied_scores_df(spark, 500)
    window = Window.partitionBy(*by)
    expected_df = df.select(
        "*",
        F.sum("weight").over(window.orderBy(*asc_nulls_last("score", "id"))),
        F.sum("weight").over(window),
    )
    totals_df = running_totals(df, ["weight"], ["score", "id"], by)
    assert_same_rows(totals_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("as_if_large")
def test_large_group_sort_is_balanced_across_partitions(spark):
    totals_df = running_totals(
        make_tied_scores_df(spark, 4000), ["weight"], ["score", "id"]
    )
    partition_sizes = (
        totals_df.groupBy(spark_partition_id()).agg(F.count("weight_through")).collect()
    )
    assert len(partition_sizes) == 8
    assert max(size for _, size in partition_sizes) < 750


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("count, tiers", [(0, 3), (2, 4), (9, 3), (10, 4), (101, 3)])
def test_with_ntile_matches_spark_ntile(spark, count, tiers):
    df = make_tied_scores_df(spark, count)
    expected_df = df.select(
        "*", ntile(tiers).over(Window.orderBy(*asc_nulls_last("score", "id")))
    )
    assert_same_rows(
        with_ntile(df, tiers, ["score", "id"]).collect(), expected_df.collect()
    )


def test_top_k_breaks_ties_and_limits_before_shuffle(spark):
    rows = [("a", 5, None), ("a", 5, "y"), ("a", 5, "x"), ("a", 1, "a"), ("b", 2, None)]
    df = make_df(spark, "team string, score int, name string", rows)
    top_df = top_k(df, 2, [desc("score"), *asc_nulls_last("name")], ["team"])
    assert_same_rows(
        top_df.collect(), [("a", 1, 5, "x"), ("a", 2, 5, "y"), ("b", 1, 2, None)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert "TakeOrderedAndProject" in get_physical_plan(top_k(df, 2, [desc("score")]))
