"""Test that merges into a bucketed summary match a full recompute and shuffle only the changes."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricworks.session import SHUFFLE_PARTITIONS, overridden
from metricworks.sources.keyed import KeyedSummary
from tests.comparison import assert_same_rows
from tests.frames import make_df

DDL = "`user id` string, day int, n bigint"


def totals(rows):
    return rows.groupBy("user id", "day").agg(F.sum("n").alias("n"))


@pytest.fixture
def summary(out):
    return KeyedSummary(out.table("the shop's totals"), ["user id", "day"], totals)


def users(spark, count):
    return spark.range(count).selectExpr(
        "string(id) AS `user id`", "1 AS day", "1L AS n"
    )


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_merges_match_full_recompute_when_shuffle_partitions_change(spark, summary):
    rng = random.Random(3)
    expected = Counter()
    file_counts = []
    summary.table.create_if_absent(DDL)
    for step, (partitions, size) in enumerate(
        [(3, 200), (3, 90), (2, 90), (7, 90), (7, 0)]
    ):
        user_ids = [None, "", *["busy"] * 20, *map(str, range(40))]
        rows = [
            (rng.choice(user_ids), rng.choice([None, 1]), 1 + step) for _ in range(size)
        ]
        with overridden(spark, {SHUFFLE_PARTITIONS: str(partitions)}):
            summary.merge(make_df(spark, DDL, rows), step=step)
        for user, day, n in rows:
            expected[user, day] += n
        actual = spark.read.parquet(summary.table.location).collect()
        assert_same_rows(actual, [(*key, n) for key, n in expected.items()])
        file_counts.append(len(list(Path(summary.table.location).glob("*.parquet"))))
    assert file_counts == [3, 3, 3, 7, 7]
    assert summary.table.properties == {"step": 4}
    assert not spark.catalog.listTables("default", "buckets_*")


@pytest.mark.parametrize("partitions", [2, 5])
def test_shuffled_row_count_is_independent_of_history_size(spark, summary, partitions):
    changes_df = make_df(spark, DDL, [(str(user), 1, 1) for user in range(10)])
    shuffle_counts = []
    for history_size in (100, 20_000):
        with overridden(spark, {SHUFFLE_PARTITIONS: "5"}):
            summary.replace(users(spark, history_size))
        with overridden(spark, {SHUFFLE_PARTITIONS: str(partitions)}):
            shuffle_counts.append(
                count_shuffled_rows(
                    summary.table.buckets.deal(summary.with_changes(changes_df))
                )
            )
    assert 10 <= shuffle_counts[0] == shuffle_counts[1] <= 20


def test_empty_summary_supports_read_and_merge(spark, summary):
    summary.replace(users(spark, 0))
    assert spark.read.parquet(summary.table.location).columns == ["user id", "day", "n"]
    summary.merge(users(spark, 3))
    assert summary.table.read().count() == 3


def test_table_overwritten_without_bucketing_is_treated_as_unbucketed(spark, summary):
    summary.replace(users(spark, 50))
    summary.table.replace(summary.table.read().repartition(3))
    assert summary.table.buckets is None
    summary.merge(users(spark, 50))
    assert_same_rows(
        summary.table.read().collect(), [(str(user), 1, 2) for user in range(50)]
    )
