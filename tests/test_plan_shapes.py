"""Test physical plans for predicate pushdown, pruning, and scan and shuffle counts."""

import re

import pytest

from metricworks.jobs import JOBS
from metricworks.session import overridden
from tests.frames import get_physical_plan, written_plans
from tests.settings import LARGE_SCALE_SETTINGS


@pytest.fixture
def plan_of(spark, sample_tables):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: get_physical_plan(JOBS[name](spark, sample_tables))


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name, table, columns, shuffles",
    [
        ("delivery_retention", "delivery_events", 4, 2),
        ("delivery_daily_conversion", "delivery_events", 4, 2),
        ("session_daily_success", "app_sessions", 3, 2),
        ("approx_active_users", "ab_events", 2, 2),
        ("monthly_usage", "usage_records", 5, 1),
    ],
)
def test_single_column_pruned_scan_and_shuffle_count(
    plan_of, name, table, columns, shuffles
):
    plan = plan_of(name)
    (scan,) = find_table_scans(plan, table)
    assert re.search(r"FileScan parquet \[(.*?)\]", scan)[1].count("#") == columns
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


@pytest.mark.parametrize(
    "name, table, pushed",
    [
        ("delivery_dau", "delivery_events", "GreaterThanOrEqual(log_date,2021-05-01)"),
        ("peak_call_days", "usage_records", "EqualTo(meter,call)"),
        ("listing_outlier_fence", "flat_listings", "LessThan(total_area,"),
        ("session_covariate_balance", "app_sessions", "EqualTo(session_date,"),
        ("conversion_tests_by_segment", "ab_events", "EqualTo(event_name,purchase)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan_of, name, table, pushed):
    assert any(pushed in scan for scan in find_table_scans(plan_of(name), table))


@pytest.mark.usefixtures("plan_of")
@pytest.mark.parametrize(
    "name, table, settings, scans",
    [
        ("ticket_monthly_volume", "ticket_orders", {}, 1),
        ("ticket_orders_prepare", "ticket_orders", LARGE_SCALE_SETTINGS, 2),
        ("ticket_cleaning_row_loss", "ticket_orders", LARGE_SCALE_SETTINGS, 2),
        ("delivery_dashboard_refresh", "delivery_events", {}, 2),
        ("game_catalog_prepare", "game_catalog", {}, 1),
        ("startup_token_deal_outliers", "company_rounds", {}, 1),
    ],
)
def test_total_raw_table_scan_count(
    spark, awkward_tables, name, table, settings, scans
):
    with overridden(spark, settings), written_plans() as get_write_plans:
        result_plan = get_physical_plan(JOBS[name](spark, awkward_tables))
        assert len(find_table_scans(get_write_plans() + result_plan, table)) == scans


@pytest.mark.usefixtures("plan_of")
def test_autumn_reports_prune_month_partitions(spark, awkward_tables, out):
    JOBS["ticket_orders_prepare"](spark, awkward_tables, out.location)
    for name in ("ticket_daily_kpis", "ticket_device_overlap"):
        plan = get_physical_plan(JOBS[name](spark, out.location))
        assert re.search(r"PartitionFilters: \[month_number#\d+ IN \(9,10,11\)", plan)
