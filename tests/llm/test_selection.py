"""Tests that selecting documents by ID returns the same rows for every join strategy."""

import pytest

from metricworks.llm.selection import _prefilter_by_id, join_on_id
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import make_documents


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "count", [20, 5000, 10**10], ids=["broadcast", "bitmap", "shuffle"]
)
def test_join_on_id_separates_matched_and_unmatched_rows(spark, count):
    rows = [(n, f"text {n}") for n in range(-20, 200)] + [
        (None, None),
        *[(7, "hot")] * 400,
    ]
    selected_ids = [None, -3, 7, 150, 2**40]
    docs_df = make_documents(spark, rows, "page", "bits", "_salt")
    ids_df = make_df(
        spark, "doc_id bigint, note string", [(n, "listed") for n in selected_ids]
    )

    matched_df = join_on_id(docs_df, ids_df, count)
    assert matched_df.columns == [*docs_df.columns, "note"]
    actual = matched_df.select("doc_id", "text", "note").collect()
    assert_same_rows(
        actual, [(*row, "listed") for row in rows if row[0] in selected_ids]
    )

    unmatched_df = join_on_id(docs_df, ids_df, count, "anti")
    assert unmatched_df.columns == docs_df.columns
    actual = unmatched_df.select("doc_id", "text").collect()
    assert_same_rows(actual, [row for row in rows if row[0] not in selected_ids])


def test_bitmap_prefilter_excludes_most_unmatched_rows_from_shuffle(spark):
    df = spark.range(100_000).toDF("doc_id")
    candidates_df, excluded_df = _prefilter_by_id(
        df, df.filter("doc_id % 10 = 0"), 10_000
    )
    assert excluded_df.filter("doc_id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - excluded_df.count() < 13_500
