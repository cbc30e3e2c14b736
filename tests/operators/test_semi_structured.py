"""Test duplicate detection and distinct counts on VARIANT and map columns."""

import pytest
from pyspark.sql.functions import array, col, create_map, lit, parse_json, struct, when

from metricworks.operators import duplicates
from metricworks.operators.profiling import value_counts
from metricworks.plans.quality.tables import nested_field_profile, table_profile
from metricworks.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.frames import make_df

# Each list holds equivalent JSON representations of one value.
EQUIVALENT_JSON_GROUPS = [
    ['{"a":1,"b":[{"c":null,"d":2}]}', '{ "b": [{"d": 2, "c": null}], "a": 1 }'],
    ['{"a":1}'],
    ["[1,2]"],
    ["[2,1]"],
    ["1", " 1", "1 "],
    ['"1"'],
    ["null"],
    [None, None],
]
JSON_STRINGS = [text for group in EQUIVALENT_JSON_GROUPS for text in group]


@pytest.fixture(scope="module")
def table(spark):
    value = parse_json("text")
    is_even = col("id") % 2 == 0
    entries = [lit("x"), value], [lit("y"), parse_json(lit("0"))]
    mixed_order_map = when(is_even, create_map(*entries[0], *entries[1])).otherwise(
        create_map(*entries[1], *entries[0])
    )
    df = make_df(spark, "id int, text string", enumerate(JSON_STRINGS)).select(
        "id",
        value.alias("pay.load"),
        when(value.isNotNull(), array(struct(value.alias("inner")))).alias("nested"),
        mixed_order_map.alias("tags"),
    )
    return materialize(df)


def test_profile_counts_nulls_distinct_values_and_duplicates(spark, table, out):
    profile_df = table_profile(
        spark,
        {"log": table},
        out.location,
        table="log",
        categories=["pay.load"],
        ids=["id"],
    )
    column_stats = {"id": (0, 12), "pay.load": (2, 7), "nested": (2, 7), "tags": (0, 8)}
    expected = [
        *[
            ("rows", None, None, 12),
            ("copies", None, None, 4),
            ("tidy_copies", None, None, 4),
        ],
        *[("nulls", name, None, nulls) for name, (nulls, _) in column_stats.items()],
        *[
            ("distinct", name, None, distinct)
            for name, (_, distinct) in column_stats.items()
        ],
        *[
            ("value", "pay.load", group[0], len(group))
            for group in EQUIVALENT_JSON_GROUPS
        ],
    ]
    assert_same_rows(profile_df.drop("table_name").collect(), expected)
    assert out.last_report("table_profile")["column_types"]["pay.load"] == "variant"
    expected_counts = [
        ("pay.load", group[0], len(group)) for group in EQUIVALENT_JSON_GROUPS
    ]
    assert_same_rows(value_counts(table, ["pay.load"]).collect(), expected_counts)


@pytest.mark.usefixtures("either_size")
def test_duplicates_are_counted_listed_and_dropped(table):
    content_df = table.drop("id")
    assert duplicates.summarize_duplicates(content_df).first()[:4] == (12, 3, 7, 4)
    numbered_df = duplicates.number_exact_duplicates(content_df)
    assert numbered_df.dtypes[:3] == content_df.dtypes
    assert sorted(row.copy_no for row in numbered_df.collect()) == [1, 1, 1, 2, 2, 2, 3]

    first_ids = dict(
        duplicates.find_duplicates_ignoring_id(table, "id")
        .select("id", "first_id")
        .collect()
    )
    assert first_ids == {0: 0, 1: 0, 5: 5, 6: 5, 7: 5, 10: 10, 11: 10}
    deduplicated_df = duplicates.drop_duplicates_ignoring_id(table, "id")
    assert sorted(row.id for row in deduplicated_df.collect()) == [
        0,
        2,
        3,
        4,
        5,
        8,
        9,
        10,
    ]
    unique_key_df, _ = duplicates.filter_unique_key_rows(table, ["pay.load"])
    assert sorted(row.id for row in unique_key_df.collect()) == [2, 3, 4, 8, 9]


def test_json_strings_are_compared_and_profiled_by_parsed_value(spark):
    tables = {"log": make_df(spark, "props string", zip([*JSON_STRINGS, "{cut off"]))}
    profile_df = table_profile(spark, tables, table="log", json=["props"])
    assert profile_df.filter("finding = 'copies'").first().tally == 4
    expected = [
        *[
            ("", "object", 3, 2),
            ("", "array", 2, 2),
            ("", "bigint", 3, 1),
            ("", "string", 2, 2),
        ],
        *[("", "null", 1, 1), ("", "missing", 2, 0), ("[]", "bigint", 4, 2)],
        *[(".a", "bigint", 3, 1), (".b", "array", 2, 1), (".b[]", "object", 2, 1)],
        *[(".b[].c", "null", 2, 1), (".b[].d", "bigint", 2, 1)],
    ]
    actual = nested_field_profile(
        spark, tables, table="log", columns=["props"]
    ).collect()
    assert_same_rows(actual, [(f"props{path}", *stats) for path, *stats in expected])
