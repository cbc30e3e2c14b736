"""Test business rules at their boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from metricworks.jobs import JOBS
from metricworks.sources import schemas
from tests.comparison import assert_same_rows
from tests.frames import source


def add_sequential_ids(rows, *id_columns, **common):
    return [
        dict.fromkeys(id_columns, index) | common | row
        for index, row in enumerate(rows)
    ]


def make_ticket_tables(spark, orders):
    defaults = {
        "user_id": "u",
        "event_id": 1,
        "created_dt_msk": date(2024, 9, 1),
        "revenue": 1.0,
    }
    return source(
        spark,
        {
            schemas.TICKET_ORDERS: add_sequential_ids(
                orders, "order_id", currency_code="rub", **defaults
            ),
            schemas.TICKET_EVENTS: [{"event_id": 1}],
            schemas.FX_RATES: [],
        },
    )


def test_refunds_and_free_orders_lower_only_rub_revenue_limit(spark, out):
    revenues = [-1.0, 0.0, 10.0, 20.0, 30.0]
    orders = [
        {"currency_code": code, "revenue": r}
        for code in ("RUB", "kzt")
        for r in revenues
    ]
    tables = make_ticket_tables(spark, [*orders, {"event_id": 404, "revenue": 1e6}])
    prepared_df = JOBS["ticket_orders_prepare"](
        spark, tables, out.location, trim_level=0.5
    )
    assert out.last_report("ticket_orders_prepare")["revenue_limits"] == {
        "rub": 10,
        "kzt": 20,
    }
    assert {row.order_id for row in prepared_df.collect()} == {1, 2, 7, 8}


def test_age_rating_sold_only_in_summer_is_listed_with_zero_buyers(spark):
    orders = [
        {"age_limit": 6, "device_type_canonical": "mobile"},
        {
            "age_limit": 18,
            "device_type_canonical": "desktop",
            "created_dt_msk": date(2024, 8, 31),
        },
    ]
    mix_df = JOBS["ticket_device_audience_mix"](
        spark, make_ticket_tables(spark, orders)
    ).drop("dimension")
    expected_desktop = [("desktop", "6", 0, None), ("desktop", "18", 0, None)]
    expected_mobile = [("mobile", "6", 1, 100.0), ("mobile", "18", 0, 0.0)]
    assert_same_rows(mix_df.collect(), expected_desktop + expected_mobile)


def test_single_arm_experiment_has_null_test_results(spark, out):
    arm = {"ab_test": "checkout_test", "test_group": "A"}
    participants = [arm | {"user_id": "a", "device": "tv"}, arm | {"user_id": "b"}]
    tables = source(
        spark, {schemas.AB_PARTICIPANTS: participants, schemas.AB_EVENTS: []}
    )
    ratio_check = JOBS["experiment_sample_ratio_check"](spark, tables).collect()
    assert ratio_check == [("checkout_test", 1, 2, 2, None, None, None)]
    readout = JOBS["conversion_experiment_readout"](
        spark, tables, out.location
    ).collect()
    assert readout == [(2, 0, 0, 0, 0.0, None, None, None, None, False)]
    assert out.table("conversion_device_mix").read().collect() == [
        (*arm.values(), "tv", 1, 100)
    ]


@pytest.mark.parametrize("users, enough", [(2 * 3762, True), (2 * 3762 - 1, False)])
def test_both_arms_must_reach_required_sample_size(spark, users, enough):
    participants = [
        {"user_id": str(user), "ab_test": "checkout_test", "test_group": "AB"[user % 2]}
        for user in range(users)
    ]
    tables = source(
        spark, {schemas.AB_PARTICIPANTS: participants, schemas.AB_EVENTS: []}
    )
    assert (
        JOBS["conversion_experiment_readout"](spark, tables).first().enough_users
        is enough
    )


def test_placeholder_date_is_reported_as_first_day(spark):
    sessions = [{"session_date": date.min}, {"session_date": date(2025, 10, 14)}]
    tables = source(
        spark,
        {
            schemas.APP_SESSIONS: add_sequential_ids(
                sessions, user_id="u", test_group="B"
            )
        },
    )
    actual = JOBS["session_first_day_check"](spark, tables).collect()
    assert actual == [(date.min, 0, 1, 0, None, 0)]


def test_ltv_rounds_half_away_from_zero_and_excludes_null_commission(spark):
    sales = [
        {"rest_id": "gain", "revenue": Decimal(1), "commission": Decimal("0.005")},
        {"rest_id": "loss", "revenue": Decimal(-1), "commission": Decimal("0.005")},
        {"rest_id": "unknown", "revenue": Decimal(900)},
    ]
    rows = add_sequential_ids(
        sales, "order_id", city_name="c", log_date=date(2021, 6, 30)
    )
    top_df = JOBS["delivery_top_restaurants"](
        spark, source(spark, {schemas.DELIVERY_EVENTS: rows})
    )
    cent = Decimal("0.01")
    assert top_df.select("rest_id", "ltv").collect() == [
        ("gain", cent),
        ("loss", -cent),
    ]


@pytest.mark.parametrize(
    "first, second, u",
    [([5], [1, 2], None), ([3, 3], [3, 3], None), ([2, 5], [1, 2], 3.5)],
)
def test_mann_whitney_requires_two_values_per_city_and_nonzero_variance(
    spark, first, second, u
):
    spends = [*(("Ostrivan", x) for x in first), *(("Velmorsk", x) for x in second)]
    rows = [
        {"user_id": str(user), "city_name": city, "revenue": Decimal(spend)}
        for user, (city, spend) in enumerate(spends)
    ]
    results_df = JOBS["two_city_spend_test"](
        spark, source(spark, {schemas.DELIVERY_EVENTS: rows})
    )
    mann_whitney = results_df.filter("test_name = 'mann_whitney'").first()
    assert mann_whitney.statistic == u
    assert (
        (mann_whitney.p_value is None) == (mann_whitney.reject is None) == (u is None)
    )


def test_years_with_at_most_fifty_funding_rounds_are_excluded(spark):
    rows = [{"funded_at": "2010-12-31"}] * 50 + [{"funded_at": "2011-01-01"}] * 51
    tables = source(
        spark,
        {
            schemas.COMPANY_ROUNDS: add_sequential_ids(
                rows, "line_no", raised_amount=0.0
            )
        },
    )
    assert JOBS["startup_round_size_by_year"](spark, tables).collect() == [
        (2011, 51, 0.0)
    ]


def test_funding_at_upper_iqr_fence_is_not_an_outlier(spark):
    companies = [
        {"funding_total": total} for total in (1, 1, 2, 2, 9, 15.5, 15.5, 35.75, 35.76)
    ]
    defaults = {"funding_rounds": 1, "deals": [{"price_amount": 1}]}
    rows = add_sequential_ids(companies, "line_no", "company_id", **defaults)
    tables = source(spark, {schemas.COMPANY_ROUNDS: rows})
    assert JOBS["startup_funding_profile"](spark, tables).first().outlier_count == 1
    outliers_df = JOBS["startup_token_deal_outliers"](spark, tables).filter(
        "is_outlier"
    )
    assert [row[3:] for row in outliers_df.collect()] == [
        (35.76, 0.0, 35.75, True, 0, 89)
    ]


def test_localities_are_ranked_before_minimum_size_filter(spark):
    listings = [
        *[{"city": "shown", "days_exposition": 19.0}] * 70,
        *[{"city": "small", "days_exposition": 1.0}] * 69,
        {"total_area": 900.0},
        {"total_area": 900.0},
    ]
    rows = add_sequential_ids(
        listings, "listing_id", total_area=40.0, first_day_exposition=date(2016, 1, 1)
    )
    tables = source(spark, {schemas.FLAT_LISTINGS: rows})
    (result,) = JOBS["listing_locality_liquidity"](spark, tables).collect()
    assert (result.city, result.months_to_close, result.sale_rank) == ("shown", 0.63, 2)
    assert (result.avg_studio_area, result.median_parks_around3000) == (0, 0)
    assert result.median_rooms is None
