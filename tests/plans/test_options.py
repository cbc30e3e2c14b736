"""Test non-default job parameters on data that makes their effect clear."""

from datetime import date

import pytest

from metricworks.jobs import JOBS
from metricworks.sources.schemas import APP_SESSIONS, COMPANY_ROUNDS
from tests.comparison import assert_same_rows
from tests.frames import source


@pytest.mark.parametrize(
    "count_records, expected",
    [(False, ("small", 1, 2, 0.5)), (True, ("medium", 1, 3, 1 / 3))],
)
def test_count_records_option_counts_employee_per_institution(
    spark, count_records, expected
):
    staff = [{"institutions": ["north", "south"]}, {"institutions": None}]
    tables = source(
        spark, {COMPANY_ROUNDS: [{"line_no": 1, "company_id": 1, "staff": staff}]}
    )
    gaps_df = JOBS["startup_education_gaps"](spark, tables, count_records=count_records)
    assert_same_rows(gaps_df.filter("company_count > 0").collect(), [expected])


def test_larger_effect_requires_smaller_sample_size(spark):
    sessions = [
        {"user_id": str(user), "session_date": date(2025, 9, 1)} for user in range(1000)
    ]
    tables = source(spark, {APP_SESSIONS: sessions})
    plan = JOBS["session_experiment_plan"](spark, tables, relative_effect=0.1).first()
    assert plan == (0, pytest.approx(3761.6, abs=0.1), 1000, 8)


def test_time_on_market_applies_year_range_and_main_city_options(spark, sample_tables):
    def count_by_region(**options):
        profile_df = JOBS["listing_time_on_market"](spark, sample_tables, **options)
        return dict(profile_df.groupBy("region").sum("count_ads").collect())

    early_counts = count_by_region(main_city="nowhere", last_year=2016)
    late_counts = count_by_region(main_city="nowhere", first_year=2017)
    assert early_counts.keys() == late_counts.keys() == {"province"}
    assert early_counts["province"] + late_counts["province"] == sum(
        count_by_region().values()
    )


def test_invalid_season_raises_value_error(spark, sample_tables):
    with pytest.raises(ValueError, match="but got fall"):
        JOBS["ticket_daily_kpis"](spark, sample_tables, season="fall")
