"""Test the auxiliary tables and run reports that jobs write to their output directory."""

from datetime import date

import pytest

from metricworks.jobs import JOBS
from metricworks.plans.delivery.dashboard import REPORTS
from metricworks.plans.plain_sql import load_sql
from metricworks.sources.schemas import COMPANY_ROUNDS, GAME_CATALOG
from tests.comparison import assert_matches_sql, assert_same_rows, query
from tests.frames import make_df, source


@pytest.fixture
def run(spark, awkward_tables, out):
    """Run a job on the edge-case tables, writing to the test's output directory."""
    return lambda name, **options: JOBS[name](
        spark, awkward_tables, out.location, **options
    )


@pytest.fixture
def count(awkward_tables):
    """Count the rows returned by a SQL query on the edge-case tables."""
    return lambda sql: len(query(awkward_tables, sql))


def test_ticket_reports_require_only_published_orders(spark, awkward_tables, out, run):
    for _ in range(2):
        run("ticket_orders_prepare")
    kpis_df = JOBS["ticket_daily_kpis"](spark, out.location)
    assert_matches_sql(kpis_df, load_sql("ticket_daily_kpis"), awkward_tables)
    steps = [
        tuple(step.values())
        for step in out.last_report("ticket_orders_prepare")["steps"]
    ]
    assert_same_rows(steps, query(awkward_tables, load_sql("ticket_cleaning_row_loss")))


def test_device_test_buyer_counts_reconcile(out, run, count):
    run("ticket_device_test")
    included = count(
        f"SELECT DISTINCT user_id FROM ({load_sql('single_device_orders')})"
    )
    total = count(f"""SELECT DISTINCT user_id FROM ({load_sql("ticket_orders_prepare")})
        WHERE season = 'autumn' AND device_type_canonical IN ('mobile', 'desktop')""")
    assert out.table("ticket_buyers").read().count() == included
    assert out.last_report("ticket_device_test") == {
        "users_on_both_devices": total - included
    }


def test_event_cleaning_row_counts_reconcile(out, run, count):
    clean_count = run("experiment_events_clean").count()
    report = out.last_report("experiment_events_clean")
    removed = [
        report[f"{kind}_removed"] for kind in ("notices", "copies", "heavy_user_events")
    ]
    assert removed[0] == count("FROM ab_events WHERE event_name = 'promo_end'")
    assert clean_count + sum(removed) == count("FROM ab_events")
    heavy_users = dict(out.table("heavy_users").read().collect())
    assert len(heavy_users) == report["heavy_users_removed"]
    assert heavy_users["shared"] > report["event_limit"]


def test_clean_participants_exclude_only_contaminated_users(awkward_tables, out, run):
    run("experiment_contaminated_users")
    expected_sql = f"""FROM ab_participants
        ANTI JOIN ({load_sql("experiment_contaminated_users")}) USING (user_id)"""
    assert_matches_sql(
        out.table("clean_participants").read(), expected_sql, awkward_tables
    )


def test_conversion_readout_applies_experiment_and_goal_options(out, run, count):
    result = run(
        "conversion_experiment_readout", experiment="Z", goal="nothing", days=1
    ).first()
    report = out.last_report("conversion_experiment_readout")
    enrolled_count = count(
        "SELECT DISTINCT user_id FROM ab_participants WHERE ab_test || test_group IN ('ZA', 'ZB')"
    )
    assert (
        result.users_a + result.users_b + report["contaminated_users_removed"]
        == enrolled_count
    )
    assert result.converters_a == result.converters_b == 0
    assert report["verdict"] == result.asDict()
    assert {
        row.ab_test for row in out.table("conversion_device_mix").read().collect()
    } == {"Z"}
    mix = out.spark.read.parquet(report["device_mix"]["table"]).collect()
    assert {row.ab_test for row in mix} == {"Z"} and len(mix) == report["device_mix"][
        "row_count"
    ]


def test_session_readout_writes_daily_and_category_tables(out, run, count):
    result = run("session_experiment_readout", min_pages=500).first()
    expected_successes = count(
        "FROM app_sessions WHERE test_group = 'A' AND page_counter >= 500"
    )
    assert result.successes_a == expected_successes
    row_count = result.sessions_a + result.sessions_b
    daily_sessions = out.table("daily_sessions_by_arm").read().collect()
    assert sum(row.session_rows for row in daily_sessions) == row_count
    devices_df = (
        out.table("session_category_values").read().filter("column_name = 'device'")
    )
    assert {row.value_text for row in devices_df.collect()} == {"phone", "tv", None}
    distinct_count = count(
        "SELECT DISTINCT user_id, session_id FROM app_sessions WHERE test_group IN ('A', 'B')"
    )
    duplicate_stats = out.last_report("session_experiment_readout")["repeated_sessions"]
    assert duplicate_stats["surplus_rows"] == row_count - distinct_count


def test_single_city_refresh_overwrites_only_that_city(awkward_tables, out, run):
    run("delivery_dashboard_refresh", start=date(2021, 4, 1), end=date(2021, 5, 20))
    tables = {report.__name__: out.table(report.__name__) for report in REPORTS}
    in_city = "city_name = 'Ostrivan'"
    not_in_city = "city_name != 'Ostrivan'"
    other_rows = {
        name: table.read().filter(not_in_city).collect()
        for name, table in tables.items()
    }
    summary_df = run("delivery_dashboard_refresh", city="Ostrivan")
    assert [row.city_name for row in summary_df.collect()] == ["Ostrivan"]
    for name, table in tables.items():
        expected_sql = f"FROM ({load_sql(name)}) WHERE {in_city}"
        assert_matches_sql(table.read().filter(in_city), expected_sql, awkward_tables)
        assert other_rows[name]
        assert_same_rows(table.read().filter(not_in_city).collect(), other_rows[name])


def test_conversion_jobs_reuse_counts_only_from_same_log(
    spark, awkward_tables, out, run, request
):
    run("experiment_events_clean")
    job_name = "events_per_user_distribution"
    result_df = JOBS[job_name](spark, awkward_tables, cleaned=out.location)
    assert all("user_event_counts" in path for path in result_df.inputFiles())
    assert_matches_sql(result_df, load_sql(job_name), awkward_tables)
    with pytest.raises(ValueError, match="not counted from this log"):
        JOBS[job_name](
            spark, request.getfixturevalue("empty_tables"), cleaned=out.location
        )


def test_profile_and_unique_key_filter_support_any_table(spark, out):
    rows = [(1, "Rex", [1]), (2, " rex", [1]), (3, "Rex", [1]), (4, None, None)]
    tables = {
        "pets": make_df(spark, "id int, `pet.name` string, count array<int>", rows)
    }
    profile_df = JOBS["table_profile"](
        spark, tables, out.location, table="pets", categories=["pet.name"], ids=["id"]
    )
    expected = [
        *[
            ("rows", None, None, 4),
            ("copies", None, None, 1),
            ("tidy_copies", None, None, 2),
        ],
        *[
            ("nulls", name, None, n)
            for name, n in [("id", 0), ("pet.name", 1), ("count", 1)]
        ],
        *[
            ("distinct", name, None, n)
            for name, n in [("id", 4), ("pet.name", 2), ("count", 1)]
        ],
        *[
            ("value", "pet.name", text, n)
            for text, n in [("Rex", 2), (" rex", 1), (None, 1)]
        ],
    ]
    assert_same_rows(profile_df.drop("table_name").collect(), expected)
    assert out.last_report("table_profile")["column_types"]["count"] == "array<int>"

    job = JOBS["single_enrolment_users"]
    unique_key_df = job(spark, tables, out.location, table="pets", keys=["pet.name"])
    assert_same_rows(unique_key_df.collect(), rows[1::2])
    expected_metrics = {"rows_kept": 2, "rows_removed": 2, "removed_percent": 50}
    assert out.last_report("single_enrolment_users") == expected_metrics


def test_city_test_reports_exclusions_and_trimming_limits(out, run, count):
    run("two_city_spend_test", first_city="velmorsk")
    report = out.last_report("two_city_spend_test")
    assert report["users_in_both_cities"] == count(
        f"""SELECT user_id FROM ({load_sql("customer_spend")})
        WHERE lower(city_name) = 'velmorsk' GROUP BY user_id HAVING count(*) = 2"""
    )
    assert set(report["trimming_limits"]) == {"velmorsk", "Velmorsk"}


def test_startup_jobs_report_rows_without_company_id(out, run, count):
    orphans = count(
        "FROM company_rounds WHERE coalesce(company_id, company_id_incomplete) ISNULL"
    )
    run("startup_companies_split")
    assert out.last_report("startup_companies_split") == {
        "lines_without_company": orphans
    }
    funding_df = out.table("funding_rounds").read()
    assert funding_df.count() == count(
        "FROM company_rounds WHERE funding_round_id NOTNULL"
    )
    assert dict(funding_df.dtypes)["funded_at"] == "date"

    outlier_flags = [
        row.is_outlier for row in run("startup_token_deal_outliers").collect()
    ]
    assert out.last_report("startup_token_deal_outliers") == {
        "lines_without_company": orphans,
        "outliers": sum(outlier_flags),
        "outlier_share": sum(outlier_flags) / len(outlier_flags),
    }


def test_game_catalog_row_counts_reconcile(out, run, count):
    clean_count = run("game_catalog_prepare").count()
    report = out.last_report("game_catalog_prepare")
    assert report["missing_values"]["genre"] == count(
        "FROM game_catalog WHERE genre ISNULL"
    )
    dropped_by_step = {step["step_name"]: step["rows_lost"] for step in report["steps"]}
    incomplete_count = count(
        "FROM game_catalog WHERE game_name || genre || year_of_release ISNULL"
    )
    assert dropped_by_step["complete"] == incomplete_count
    assert dropped_by_step["deduplicated"] > 0
    assert clean_count + sum(dropped_by_step.values()) == count("FROM game_catalog")


def test_dropped_rows_are_reported_when_output_is_empty(spark, out):
    tables = source(
        spark, {GAME_CATALOG: [{"genre": "x"}], COMPANY_ROUNDS: [{"line_no": 1}]}
    )
    for job_name in ("game_catalog_prepare", "startup_token_deal_outliers"):
        assert JOBS[job_name](spark, tables, out.location).isEmpty()
    assert out.last_report("game_catalog_prepare")["missing_values"]["game_name"] == 1
    assert out.last_report("startup_token_deal_outliers")["lines_without_company"] == 1


def test_outlier_fence_reports_five_thresholds(awkward_tables, out, run):
    run("listing_outlier_fence")
    thresholds = out.last_report("listing_outlier_fence")
    sql = "SELECT quantile_disc(ceiling_height, [0.01, 0.99]) FROM flat_listings"
    height_bounds = [
        thresholds["ceiling_height_above"],
        thresholds["ceiling_height_below"],
    ]
    assert query(awkward_tables, sql) == [(height_bounds,)]
    assert len(thresholds) == 5


def test_audit_tables_match_reported_incomplete_counts(out, run):
    incomplete_count = run("subscriber_base_audit").first().incomplete_rows
    assert out.table("incomplete_subscribers").read().count() == incomplete_count > 0
    incomplete_count = run("call_records_audit").first().incomplete_calls
    assert out.table("incomplete_calls").read().count() == incomplete_count > 0
