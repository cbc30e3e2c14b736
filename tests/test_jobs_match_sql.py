"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from metricworks.jobs import JOBS
from metricworks.plans.plain_sql import load_sql, find_statement_files
from metricworks.session import overridden
from tests.comparison import assert_matches_sql
from tests.frames import get_physical_plan, written_plans
from tests.settings import LARGE_SCALE_SETTINGS

JOBS_WITH_SQL = [name for name in JOBS if name in find_statement_files()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "percentile(",
)
SETTINGS = {
    "sample_tables": {},
    "awkward_tables": LARGE_SCALE_SETTINGS,
    "empty_tables": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def checks(request, spark):
    """Check each selected job on one dataset and return the completed futures by job name.

    Small jobs are dominated by single-threaded query planning, so several run concurrently.
    """
    source_dir = request.getfixturevalue(request.param)

    def check_job(name, get_write_plans):
        result_df = JOBS[name](spark, source_dir)
        plan = get_write_plans() + get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        row_count = assert_matches_sql(result_df, load_sql(name), source_dir)
        assert row_count > 0 or request.param == "empty_tables"

    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in tests)
    conf_override = overridden(spark, SETTINGS[request.param])
    with conf_override, written_plans() as get_write_plans, ThreadPoolExecutor(
        6
    ) as pool:
        return {
            name: pool.submit(check_job, name, get_write_plans)
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
