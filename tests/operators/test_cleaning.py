"""Tests for cleaning, deduplication and profiling operators on hand-written rows."""

from datetime import date

import pytest
from pyspark.sql.functions import count

from metricworks.operators import cleaning, duplicates, profiling
from metricworks.sources.inputs import SchemaError
from tests.comparison import assert_same_rows
from tests.frames import make_df


def test_colliding_headers_require_explicit_rename():
    headers = [" Company \t ID", "company_id"]
    with pytest.raises(SchemaError, match="company_id"):
        cleaning.to_snake_case_names(headers)
    renamed = cleaning.to_snake_case_names(headers, {"company_id": "Other ID"})
    assert renamed == ["company_id", "other_id"]


@pytest.mark.usefixtures("either_size")
def test_imputation_skips_null_keys_and_all_null_groups(spark):
    unchanged_rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("a", 4.0),
        ("b", None),
        (None, 9.0),
        (None, None),
    ]
    df = make_df(spark, "g string, x double", [*unchanged_rows, ("a", None)])
    assert_same_rows(
        cleaning.impute_group_mean(df, ["x"], ["g"]).collect(),
        [*unchanged_rows, ("a", 2.0)],
    )


def test_quantile_limit_is_inclusive_and_percentile_bound_is_exclusive(spark):
    df = make_df(
        spark, "g string, x int", [("a", 1), ("a", 2), ("a", 3), ("a", None), ("z", 2)]
    )
    quantile_limits = cleaning.compute_quantile_limits(
        df, "x", "g", ["a", "absent"], 0.5
    )
    assert quantile_limits == {"a": 2.0}
    assert df.filter(cleaning.within_limits("x", "g", quantile_limits)).collect() == [
        ("a", 1),
        ("a", 2),
    ]
    percentile_limits = cleaning.compute_percentile_limits(
        df, [cleaning.PercentileBound("x", "below", 0.5)]
    )
    assert df.filter(
        cleaning.within_percentile_limits(percentile_limits)
    ).collect() == [("a", 1), ("a", None)]


def test_currency_conversion_matches_case_insensitive_code_and_exact_date(spark):
    monday = date(2024, 9, 2)
    tuesday = date(2024, 9, 3)
    quotes = [("KZT", monday, 20.0, 100), ("usd", monday, 90.0, 1)]
    rates_df = make_df(
        spark, "currency string, rate_date date, rate double, nominal int", quotes
    )
    expected = [
        ("RUB", tuesday, 50.0, 50.0),
        ("kzt", monday, -50.0, -10.0),
        ("USD", monday, 2.0, 180.0),
        ("kzt", tuesday, 50.0, None),
        (None, monday, 50.0, None),
    ]
    df = make_df(spark, "code string, day date, amount double", expected)
    converted_df = cleaning.convert_currency(
        df, rates_df, "amount", "code", "day", "rub", "in_rub"
    )
    assert_same_rows(converted_df.collect(), expected)


@pytest.mark.usefixtures("either_size")
def test_deduplication_ignoring_id_treats_nulls_as_equal(spark):
    rows = [
        (7, "a", None),
        (3, "a", None),
        (5, "a", None),
        (1, "A", None),
        (2, None, None),
    ]
    df = make_df(spark, "id int, name string, note string", rows)
    duplicates_df = duplicates.find_duplicates_ignoring_id(df, "id").select(
        "id", "first_id", "group_size"
    )
    assert_same_rows(duplicates_df.collect(), [(3, 3, 3), (5, 3, 3), (7, 3, 3)])
    deduped_df = duplicates.drop_duplicates_ignoring_id(df, "id")
    assert {row.id for row in deduped_df.collect()} == {1, 2, 3}
    assert duplicates.summarize_duplicates(df.drop("id")).first() == (
        5,
        1,
        3,
        2,
        0.4,
        0.6,
    )


def test_keep_first_returns_earliest_row_even_with_nulls(spark):
    df = make_df(
        spark, "key int, line int, name string", [(1, 9, "late"), (1, 2, None)]
    )
    deduped_df = duplicates.keep_first(df, ["key"], "line", lines=count("*"))
    assert deduped_df.collect() == [(1, None, 2)]


def test_profiles_handle_special_characters_in_column_names(spark):
    df = make_df(
        spark, "`price.net` string, `a b` int", [("1.5", None), ("2", 7), ("tbd", 7)]
    )
    assert profiling.null_profile(df).select("column_name", "null_count").collect() == [
        ("price.net", 0),
        ("a b", 1),
    ]
    assert profiling.text_type_profile(df).collect() == [
        ("price.net", 3, 2, 0, "number", 1)
    ]
    assert profiling.value_counts(df, df.columns).count() == 5


def test_text_profile_is_empty_without_string_columns(spark):
    assert profiling.text_type_profile(spark.range(3)).isEmpty()
