"""Edge-case tests for text, date, band and ratio expressions."""

import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import concat_ws, lit

from metricworks.functions import arithmetic, bands, dates, text
from tests.frames import make_df


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def assert_maps(spark, expression, data_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


def test_normalize_text_trims_only_leading_and_trailing_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    cases = {f"{space}Ёж{space}Б{space}": f"ёж{space}б" for space in spaces}
    assert_maps(
        spark, text.normalize_text("x"), "string", cases | {" \t": "", None: None}
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"2006.0": 2006.0, " -1e2 ": -100.0, ".5": 0.5, "5.": 5.0, "+3": 3.0}
    invalid = ["tbd", "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "٣", None]
    assert_maps(spark, text.parse_number("x"), "string", valid | dict.fromkeys(invalid))


def test_is_plain_number_requires_strict_decimal_format(spark):
    invalid = dict.fromkeys(["1.", ".5", "+1", " 1", "1\n", "1e3", ""], False)
    assert_maps(
        spark,
        text.is_plain_number("x"),
        "string",
        {"-0.50": True, "007": True} | invalid,
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2011-02-30",
        "2011-2-3",
        "2011",
        " 2011-02-03",
        "2011-02-03\n",
        "0000-01-01",
    ]
    cases = {"2012-02-29": date(2012, 2, 29)} | dict.fromkeys(invalid)
    assert_maps(spark, text.parse_date("x"), "string", cases)


def test_parse_timestamp_ignores_session_time_zone(spark):
    cases = {
        "2020-03-08T02:30:00.000001": datetime(2020, 3, 8, 2, 30, 0, 1),
        "2020-03-08 02:30": datetime(2020, 3, 8, 2, 30),
        "2020-03-08 02:30:00+03:00": None,
        "2020-03-08 25:00:00": None,
    }
    assert_maps(spark, text.parse_timestamp("x"), "string", cases)


def test_calendar_labels(spark):
    months = [date(2024, month, 1) for month in range(1, 13)]
    seasons = evaluate(spark, dates.season("x"), "date", months)
    assert seasons == ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + [
        "autumn"
    ] * 3 + ["winter"]
    assert_maps(spark, dates.month_name("x"), "int", {1: "January", 9: "September"})
    friday_to_monday = [date(2024, 9, day) for day in (6, 7, 8, 9)]
    label = concat_ws(" ", dates.weekday_name("x"), dates.day_type("x"))
    labels = evaluate(spark, label, "date", friday_to_monday)
    assert labels == ["Fri weekday", "Sat weekend", "Sun weekend", "Mon weekday"]


def test_week_is_168_hours_across_dst_transition(spark):
    start = lit("2020-03-01 02:30:00").cast("timestamp_ntz")
    end = datetime(2020, 3, 8, 2, 30)
    later = datetime(2020, 3, 8, 2, 30, 0, 1)
    assert_maps(spark, dates.elapsed_days(start, "x"), "timestamp_ntz", {end: 7.0})
    assert_maps(
        spark,
        dates.within_days("x", start, 7),
        "timestamp_ntz",
        {end: True, later: False},
    )


def test_left_and_right_closed_band_boundaries(spark):
    score = bands.left_closed_band("x", [0, 3, 8, 10], ["low", "mid", "high"])
    cases = {0: "low", 2.9: "low", 3: "mid", 8: "high", 10: "high"}
    assert_maps(
        spark, score, "double", cases | dict.fromkeys([-1, 10.1, None], "unknown")
    )
    size = bands.right_closed_band("x", [1, 2, 10], "abcd")
    assert_maps(
        spark, size, "int", {1: "a", 2: "b", 3: "c", 10: "c", 11: "d", None: None}
    )


@pytest.mark.parametrize("places", [2, 3, 4])
def test_ratio_rounds_half_up_without_float_error(spark, places):
    scale = 10**places
    numerators = range(1, 4 * scale, 2)
    actual = evaluate(
        spark, arithmetic.ratio("x", lit(2 * scale), places), "int", numerators
    )
    assert actual == [(numerator + 1) // 2 / scale for numerator in numerators]


def test_percent_change_from_zero_is_null(spark):
    change = arithmetic.percent_change("x", lit(3))
    assert_maps(spark, change, "int", {0: None, None: None, 4: -25.0})
