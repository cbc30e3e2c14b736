"""Test jobs on small synthetic datasets against hand-calculated expected results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from metricworks.jobs import JOBS
from metricworks.plans.tickets.prepare import PREPARED_ORDERS
from metricworks.sources import schemas
from tests.comparison import assert_same_rows
from tests.frames import source

MAY, JUNE = date(2021, 5, 1), date(2021, 6, 1)
SEPTEMBER, OCTOBER, NOVEMBER = (date(2018, month, 1) for month in (9, 10, 11))
SATURDAY = date(2024, 9, 7)
MONDAY = date(2024, 9, 9)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_december_timestamp(day):
    return datetime(2020, 12, day)


def make_decimals(*amounts):
    return [None if amount is None else Decimal(str(amount)) for amount in amounts]


def make_deals(*prices):
    return [{"price_amount": price, "term_code": " Cash"} for price in prices]


BILLING = {
    schemas.USAGE_RECORDS: rows(
        "user_id usage_date duration meter",
        *[
            (user, day, Decimal(minutes), "call")
            for user, day, minutes in [
                *[(1, SEPTEMBER, 100), (1, OCTOBER, 510), (1, NOVEMBER, 10)],
                *[(2, SEPTEMBER, 1100), (3, SEPTEMBER, 900), (4, SEPTEMBER, 1)],
            ]
        ],
    ),
    # User 1 is duplicated, 2 has both tariffs, 3 has churned and 4 has a tariff without prices.
    schemas.SUBSCRIBERS: rows(
        "user_id tariff churn_date",
        *[(1, "smart", None)] * 2,
        *[
            (2, "smart", None),
            (2, "ultra", None),
            (3, "smart", OCTOBER),
            (4, "legacy", None),
        ],
    ),
    # The second row supersedes the first, and the third takes effect mid-month.
    schemas.TARIFFS: rows(
        """price_id tariff_name valid_from monthly_fee price_per_minute price_per_gb
        price_per_message minutes_included mb_included messages_included""",
        (1, "smart", OCTOBER, *make_decimals(5500, 3, 0, 0), 500, 0, 0),
        (2, "smart", OCTOBER, *make_decimals(549.99, 3, 0, 0), 500, 0, 0),
        (3, "smart", date(2018, 10, 2), *make_decimals(500, 0.5, 0, 0), 5, 0, 0),
    ),
}
DELIVERY = {
    # Branches r1 and r2 of one chain rank highest; the r2/r3 tie is broken by ID.
    schemas.DELIVERY_EVENTS: rows(
        "city_name user_id first_date log_date order_id rest_id chain_name dish_name revenue "
        "commission",
        ("X", "ann", MAY, MAY, 1, "r1", "grill", "soup", *make_decimals(10, 0.1)),
        ("X", "ann", MAY, MAY, 1, "r1", "grill", "pie", *make_decimals(30, 0.1)),
        (
            "X",
            "bob",
            MAY,
            date(2021, 5, 3),
            2,
            "r2",
            "grill",
            "soup",
            *make_decimals(20, 0.1),
        ),
        (
            "X",
            "ann",
            MAY,
            date(2021, 5, 3),
            None,
            "r3",
            "wok",
            "rice",
            *make_decimals(20, 0.1),
        ),
        ("X", "cy", JUNE, JUNE, 3, "r4", None, "tea", *make_decimals(900.05, 0.1)),
    )
}
TICKETS = {
    PREPARED_ORDERS: rows(
        """user_id created_dt_msk month_number season event_id event_type_main
        device_type_canonical region_name service_name revenue_rub one_ticket_revenue_rub""",
        (
            "ann",
            date(2024, 7, 1),
            7,
            "summer",
            1,
            "show",
            "mobile",
            "north",
            "p",
            10.0,
            10.0,
        ),
        ("ann", SATURDAY, 9, "autumn", 1, "show", "mobile", "north", "p", 20.0, 20.0),
        ("ann", SATURDAY, 9, "autumn", 1, "show", "desktop", "north", "q", None, 10.0),
        ("bob", MONDAY, 9, "autumn", 2, "film", "mobile", "south", "q", 90.0, 30.0),
        ("bob", MONDAY, 9, "autumn", 3, None, "mobile", "south", None, 5.0, None),
    )
}
RAW_ORDERS = {
    schemas.TICKET_ORDERS: rows(
        "order_id currency_code device_type_canonical revenue",
        *[
            (n, "rub", "mobile", value)
            for n, value in enumerate([-20.0, 0.0, 2.0, 2.0, None])
        ],
        (5, "RUB", "mobile", 4.0),
    )
}
SHOP = {
    # Dee is in both experiments, so cleaning empties arm C of the first and all of the second.
    schemas.AB_PARTICIPANTS: rows(
        "user_id ab_test test_group device",
        *[
            ("ann", "one", "A", "tv"),
            ("ann", "one", "A", "phone"),
            ("bob", "one", "A", "tv"),
        ],
        *[
            ("cy", "one", "B", "tv"),
            ("dee", "one", "C", "tv"),
            ("dee", "two", "A", "tv"),
        ],
    ),
    schemas.AB_EVENTS: rows(
        "user_id event_name event_dt details",
        *[
            ("ann", "registration", make_december_timestamp(1), "1"),
            ("ann", "purchase", make_december_timestamp(8), None),
        ]
        * 2,
        *[
            ("bob", "registration", make_december_timestamp(2), ""),
            ("bob", "purchase", make_december_timestamp(10), "9"),
        ],
        *[
            ("dee", "registration", make_december_timestamp(5), None),
            ("cy", "promo_end", make_december_timestamp(3), None),
        ],
    ),
}
SPLIT = {
    schemas.AB_PARTICIPANTS: rows(
        "user_id ab_test test_group",
        *[(f"{arm}{n}", "one", arm) for arm in "AB" for n in range(500)],
        *[("both", "one", "C"), ("both", "two", "A"), ("stray", "off", "A")],
    ),
    schemas.AB_PLAN: rows(
        "plan_id ab_test test_group weight",
        *[
            (1, "one", "A", 9),
            (2, "one", "B", 1),
            (3, "one", "A", 1),
            (4, "one", "C", 0),
        ],
        (5, "unborn", "A", 1),
    ),
}
SESSIONS = {
    schemas.APP_SESSIONS: rows(
        "user_id session_id session_date page_counter registration_flag test_group",
        *[("ann", "s1", MAY, 2, 1, None), ("ann", "s1", MAY, 5, 0, None)],
        *[("bob", "s2", MAY, 5, None, None), ("bob", "s3", MAY, None, 0, None)],
        ("cy", "s4", MAY, 9, 1, "A"),
    )
}
STAFF = [
    {"person_id": 7, "network_username": "Ace ", "institutions": ["MIT", "mit", None]},
    None,
]
STARTUPS = {
    # Deduplication keeps only the first row for company 1.
    schemas.COMPANY_ROUNDS: rows(
        "line_no company_id status category_code funding_rounds network_username deals staff",
        (1, 1, "Acquired", "web", 0, "ace", make_deals(0, 100), STAFF),
        (2, 1, "closed", "web", 9, "ACE", make_deals(7), STAFF),
        (3, 2, "acquired", "bio", 3, "bee", make_deals(50, None), None),
    )
}
GAMES = {
    schemas.GAME_CATALOG: rows(
        "game_name genre platform year_of_release user_score critic_score",
        *[
            ("Go", "x", "PC", 2000.0, "8", 29.9),
            (" go", "X", "PC", 2000.0, "8.0", 29.0),
        ],
        *[
            ("Hex", "x", "DS", 2013.0, "tbd", 80.0),
            *[("Old", "x", "DS", 1999.0, "3", None)] * 2,
        ],
    )
}
LISTINGS = {
    # The largest flat is filtered out as an outlier, and the listing before it is still open.
    schemas.FLAT_LISTINGS: rows(
        "settlement_type first_day_exposition days_exposition total_area last_price",
        ("town", date(2016, 1, 31), 0.5, 10.0, 100.0),
        ("town", date(2016, 1, 31), 1.0, 20.0, 400.0),
        ("town", date(2016, 3, 1), 31.0, 30.0, None),
        ("town", date(2016, 5, 1), None, 30.0, 1.0),
        ("town", date(2016, 6, 1), 1.0, 99.0, 1.0),
    )
}
TRIAL = {
    # A has mean 4 and variance 4; B has mean 2 and variance 2. A > B in five of six pairs.
    schemas.APP_SESSIONS: rows(
        "region device test_group page_counter",
        *[("east", "tv", "A", pages) for pages in (2, 4, 6, None)],
        *[("east", "tv", "B", pages) for pages in (1, 3)],
        *[("west", "tv", "A", 7), (None, "tv", "B", 1), ("east", "tv", None, 9)],
    )
}
TWO_CITIES = {
    # Ann buys twice and Eve buys in both cities. Trimming removes each city's top spender.
    schemas.DELIVERY_EVENTS: rows(
        "city_name user_id revenue",
        *zip(
            ["Ostrivan"] * 6,
            "ann ann bob cy dee eve".split(),
            make_decimals(1, 3, 4, 7, 90, 5),
        ),
        *zip(["Velmorsk"] * 4, "eve fay gus hal".split(), make_decimals(5, 1, 3, 4)),
    )
}
ROUNDS = {
    schemas.COMPANY_ROUNDS: rows(
        "line_no company_id company_id_incomplete funding_round_id funded_at funding_round_type",
        (1, 5, 6, 10, "2021-05-01", " Angel"),
        (2, None, 6, 11, "soon", None),
        (3, 7, None, None, "2021-06-01", "other"),
    )
}
RAW = RAW_ORDERS | SHOP | SESSIONS | GAMES | ROUNDS | {schemas.TICKET_EVENTS: []}

# Job name -> (input tables, columns to compare or "*" for all, expected rows).
EXAMPLES = {
    "plan_revenue": (
        BILLING,
        "*",
        [("smart", 2, 4, 1007.5), ("ultra", 1, 1, 2050.0), ("legacy", 1, 1, None)],
    ),
    "plan_overpayment": (
        BILLING,
        "*",
        [("smart", 2, 2, 1465.0, 915.0), ("ultra", 1, 1, 2050.0, 100.0)],
    ),
    "plan_switch_savings": (
        BILLING,
        "*",
        [
            ("smart", "smart", 1, 0.0),
            ("smart", "ultra", 1, 300.0),
            ("ultra", "ultra", 1, 0.0),
        ],
    ),
    "subscriber_plan_conflicts": (BILLING, "*", [(2, 2)]),
    "tariff_change_bills": (
        BILLING,
        "user_id dt_month price_id total_cost cost_change",
        [
            *[(user, SEPTEMBER, None, None, None) for user in (1, 2, 2, 3, 4)],
            *[(1, OCTOBER, 2, 579.99, None), (1, NOVEMBER, 3, 502.5, -47.49)],
        ],
    ),
    "delivery_top_dishes": (
        DELIVERY,
        "place dish_name ltv",
        [(1, "pie", 3), (2, "soup", 3)],
    ),
    "delivery_average_order_value": (
        DELIVERY,
        "*",
        [
            ("X", MAY, 2, *make_decimals("8.00", "4.00")),
            ("X", JUNE, 1, *make_decimals(90.01, 90.01)),
        ],
    ),
    "delivery_cohort_retention": (
        DELIVERY,
        "*",
        [("X", MAY, 0, 1, 1.0), ("X", MAY, 2, 2, 1.0), ("X", JUNE, 0, 1, 1.0)],
    ),
    "delivery_weekly_cohort_retention": (
        DELIVERY,
        "cohort_week day_since_install retention_rate",
        [
            (date(2021, 4, 26), 0, 0.5),
            (date(2021, 4, 26), 2, 1.0),
            (date(2021, 5, 31), 0, 1.0),
        ],
    ),
    "city_spend_distribution": (
        DELIVERY,
        "value_count min_value p25 p50",
        [(3, 20.0, 40.0, 60.0)],
    ),
    "ticket_season_mix": (
        TICKETS,
        "segment summer_orders autumn_orders summer_share autumn_share",
        [
            *[("show", 1, 2, 1.0, 0.5), ("film", None, 1, None, 0.25)],
            *[("mobile", 1, 3, 1.0, 0.75), ("desktop", None, 1, None, 0.25)],
        ],
    ),
    "ticket_unit_revenue_change": (
        TICKETS,
        "*",
        [("show", 10.0, 15.0, 50.0), ("film", None, 30.0, None)],
    ),
    "ticket_weekly_cycle": (
        TICKETS,
        "day_label day_count mean_one_ticket",
        [
            *[
                ("Mon", 1, 30.0),
                ("weekday", 1, 30.0),
                ("Sat", 1, 15.0),
                ("weekend", 1, 15.0),
            ],
            *[(day, 0, None) for day in ("Tue", "Wed", "Thu", "Fri", "Sun")],
        ],
    ),
    "ticket_region_leaderboard": (
        TICKETS,
        "ranked_by place region_name event_share order_share",
        [
            *[("orders", 1, "north", 0.3333, 0.6), ("orders", 2, "south", 0.6667, 0.4)],
            *[("events", 1, "south", 0.6667, 0.4), ("events", 2, "north", 0.3333, 0.6)],
        ],
    ),
    "ticket_partner_leaderboard": (
        TICKETS,
        "*",
        [(1, "p", 1, 2, 30.0, 0.25), (2, "q", 2, 2, 90.0, 0.75)],
    ),
    "ticket_device_overlap": (
        TICKETS,
        "*",
        [("both", 1, 2, 50.0), ("mobile", 1, 2, 50.0)],
    ),
    "ticket_buyer_box_stats": (
        TICKETS,
        "metric device value_count q2",
        [
            ("orders_per_user", "mobile", 1, 2.0),
            ("mean_days_between", "mobile", 0, None),
        ],
    ),
    "numeric_describe": (
        RAW_ORDERS,
        "column_name value_count mean_value std_value p50",
        [
            ("revenue", 5, -2.4, math.sqrt(98.8), 2.0),
            *[
                (c, 0, None, None, None)
                for c in ("total", "tickets_count", "days_since_prev")
            ],
        ],
    ),
    "revenue_box_stats": (
        RAW_ORDERS,
        "*",
        [("rub", "mobile", 5, 0.0, 2.0, 2.0, 0.0, 4.0, 1, 0)],
    ),
    "revenue_sign_audit": (
        RAW_ORDERS,
        "revenue_kind order_count revenue_sum",
        [
            ("negative", 1, -20.0),
            ("zero", 1, 0.0),
            ("positive", 3, 8.0),
            ("missing", 1, 0.0),
        ],
    ),
    "duplicate_order_groups": (
        RAW_ORDERS,
        "order_id first_order_id group_size",
        [(2, 2, 2), (3, 2, 2)],
    ),
    "event_type_overview": (
        SHOP,
        "event_name is_notice row_count user_count",
        [
            ("registration", False, 4, 3),
            ("purchase", False, 3, 2),
            ("promo_end", True, 1, 1),
        ],
    ),
    "events_per_user_distribution": (
        SHOP,
        "stage user_count mean_events p25",
        [("all_users", 3, 5 / 3, 1.5), ("trimmed", 3, 5 / 3, 1.5)],
    ),
    "missing_details_by_event": (
        SHOP,
        "*",
        [("registration", 3, 1, 1 / 3), ("purchase", 2, 1, 0.5)],
    ),
    "experiment_audience_overlap": (SHOP, "*", [("one", "two", 3, 1, 0, 0.25, 1.0)]),
    "experiment_arm_balance": (
        SHOP,
        "test_group device device_percent arm_users size_diff_percent",
        [
            ("A", "tv", 66.67, 2, 0.0),
            ("A", "phone", 33.33, 2, 0.0),
            ("B", "tv", 100.0, 1, 50.0),
        ],
    ),
    "experiment_enrolment_periods": (
        SHOP,
        "*",
        [
            ("one", 4, 3, make_december_timestamp(1), make_december_timestamp(5), 1),
            ("two", 1, 1, make_december_timestamp(5), make_december_timestamp(5), 1),
        ],
    ),
    "attribution_window_events": (
        SHOP,
        "user_id lifetime_days",
        [("ann", 0.0), ("ann", 7.0), ("bob", 0.0), ("dee", 0.0)],
    ),
    "conversion_experiment_plan": (
        SHOP,
        "ab_test control_rate smallest_arm enough_users",
        [("one", 0.5, 0, False), ("two", None, 0, None)],
    ),
    "conversion_funnel_by_arm": (
        SHOP,
        "test_group step_no users",
        [
            *zip("AAAAA", range(1, 6), [2, 0, 0, 0, 1]),
            *zip("BBBBB", range(1, 6), [0] * 5),
        ],
    ),
    "experiment_sample_ratio_check": (
        SPLIT,
        "ab_test arm_count smallest_arm chi_square is_mismatched",
        [
            ("one", 3, 0, 500.0, True),
            ("two", 1, 0, None, None),
            ("off", 1, 1, None, None),
        ],
    ),
    "experiment_planned_split_check": (
        SPLIT,
        "ab_test test_group users expected_users p_value is_mismatched",
        [
            *[("one", arm, 500, 500.0, 1.0, False) for arm in "AB"],
            *[("one", "C", 0, 0.0, 1.0, False), ("off", "A", 1, 0.0, None, True)],
            *[(name, "A", 0, 0.0, None, False) for name in ("two", "unborn")],
        ],
    ),
    "session_history_page_depth": (SESSIONS, "*", [(2, 1, 0.75), (5, 2, 0.5)]),
    "session_daily_registration": (SESSIONS, "*", [(MAY, 2, 1, 0.5)]),
    "most_active_user_sessions": (
        SESSIONS,
        "user_id session_id",
        [("bob", "s2"), ("bob", "s3")],
    ),
    "startup_status_rounds": (STARTUPS, "*", [("acquired", 2, 1.5, 1.5, 3)]),
    "startup_category_prices": (
        STARTUPS,
        "*",
        [(1, "web", 2, 25.0, 50.0, 75.0, 50.0), (2, "bio", 1, 50.0, 50.0, 50.0, 0.0)],
    ),
    "startup_headcount_quantiles": (STARTUPS, "company_count max_people", [(1, 2)]),
    "startup_username_key_check": (
        STARTUPS,
        "*",
        [("companies", 3, 2, 1, 1 / 3, 1, 0.5), ("people", 1, 1, 0, 0.0, 1, 1.0)],
    ),
    "startup_records_prepare": (
        STARTUPS,
        "column_name row_count surplus_rows null_count distinct_count",
        [
            *[
                ("company_id", 4, 0, 0, 2),
                ("deal_id", 4, 0, 4, 0),
                ("term_code", 4, 0, 0, 1),
            ],
            *[("price_amount", 4, 0, 1, 3), ("acquired_at", 4, 0, 4, 0)],
            *[("company_id", 2, 0, 0, 1), ("person_id", 2, 0, 1, 1)],
            ("network_username", 2, 0, 1, 1),
            *[
                ("company_id", 3, 1, 0, 1),
                ("person_id", 3, 1, 0, 1),
                ("institution", 3, 1, 1, 1),
            ],
        ],
    ),
    "game_score_bands": (
        GAMES,
        "*",
        [
            ("user", "high", 1),
            ("user", "unknown", 1),
            ("critic", "low", 1),
            ("critic", "high", 1),
        ],
    ),
    "listing_seasonality": (
        LISTINGS,
        "month_name ads_opened rank_opened avg_price_per_m2_opened ads_closed rank_closed",
        [
            *[("January", 2, 1, 15.0, 1, 1), ("February", None, None, None, 1, 1)],
            *[("March", 1, 2, None, None, None), ("April", None, None, None, 1, 1)],
        ],
    ),
    "game_top_platforms": (GAMES, "*", [(1, "DS", 1), (2, "PC", 1)]),
    "game_catalog_duplicate_rows": (
        GAMES,
        "game_name group_size copy_no",
        [("go", 2, 1), ("go", 2, 2), ("old", 2, 1), ("old", 2, 2)],
    ),
    "sorted_table_preview": (
        BILLING,
        "place user_id tariff",
        [
            *[(1, 1, "smart"), (2, 1, "smart"), (3, 2, "smart"), (4, 2, "ultra")],
            *[(5, 3, "smart"), (6, 4, "legacy")],
        ],
    ),
    "session_depth_tests_by_segment": (
        TRIAL,
        "region n_a n_b mean_a mean_b t_statistic welch_df u_statistic",
        [
            ("east", 3, 2, 4.0, 2.0, 2 / math.sqrt(4 / 3 + 1), 49 / 17, 5.0),
            ("west", 1, 0, 7.0, None, None, None, 0.0),
        ],
    ),
    "two_city_spend_test": (
        TWO_CITIES,
        "test_name n_1 n_2 mean_1 mean_2 statistic",
        [
            ("welch", 3, 2, 5.0, 2.0, 3 / math.sqrt(2)),
            ("mann_whitney", 4, 3, 26.25, 8 / 3, 11.0),
        ],
    ),
    "startup_funding_rounds": (
        ROUNDS,
        "funding_round_id company_id funded_at funding_round_type",
        [(10, 5, MAY, "angel"), (11, 6, None, None)],
    ),
    "duplicate_stats": (
        RAW,
        "table_name row_count duplicate_groups rows_in_groups surplus_rows",
        [
            *[("ab_events", 8, 2, 4, 2), ("ab_participants", 6, 0, 0, 0)],
            *[("app_sessions", 5, 1, 2, 1), ("ticket_orders", 6, 1, 2, 1)],
            ("game_catalog", 5, 1, 2, 1),
        ],
    ),
    "category_value_counts": (
        RAW,
        "value_text row_count",
        [("rub", 5), ("RUB", 1), ("2", 1), ("5", 2), ("9", 1), (None, 1)],
    ),
    "text_column_type_check": (
        RAW,
        "column_name filled_count suggested_type lost_count",
        [
            ("user_score", 5, "number", 1),
            ("funded_at", 3, "date", 1),
            ("rating", 0, "text", 0),
        ],
    ),
    "table_profile_report": (
        RAW,
        "finding value_text tally",
        [
            ("nulls", None, 0),
            ("distinct", None, 2),
            ("value", "tv", 5),
            ("value", "phone", 1),
        ],
    ),
}
# Profiling output is large, so only the rows for these columns are compared.
PROFILED_COLUMNS = {
    "category_value_counts": ["currency_code", "page_counter"],
    "text_column_type_check": ["user_score", "funded_at", "rating"],
    "table_profile_report": ["device"],
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a future per selected job. Jobs run concurrently since planning dominates runtime."""

    def run_job(name):
        tables, columns, _ = EXAMPLES[name]
        result_df = JOBS[name](spark, source(spark, tables))
        if name in PROFILED_COLUMNS:
            result_df = result_df.filter(
                result_df["column_name"].isin(PROFILED_COLUMNS[name])
            )
        return result_df.select(*columns.split()).collect()

    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (t.callspec.params["name"] for t in tests)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
