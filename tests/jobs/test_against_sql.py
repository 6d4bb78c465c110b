"""Test that each job with a reference SQL query returns exactly that query's columns and rows.

Query planning dominates the runtime on tables this small, so the selected jobs run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbline.expected import statement_files
from plumbline.operators.skew import HOT_KEY_ROWS_OPTION
from plumbline.registry import all_jobs
from tests.random_sources import write_random_sources
from tests.support import (
    assert_matches_sql,
    configured,
    get_generated_source_dir,
    write_sources,
)

JOBS_WITH_SQL = [name for name in all_jobs() if name in statement_files()]
OTHER_JOBS = sorted({*all_jobs()} - {*JOBS_WITH_SQL, "validate_schedule_items"})
ORDERED_JOBS = {
    "cross_platform_engagement",
    "cross_platform_totals",
    "prefix_like_totals",
    "recent_top_posts",
    "top_followed_accounts",
    "validation_report_history",
}
# Force small tables through the code paths used for large tables.
LARGE_SCALE_CONFIG = {
    HOT_KEY_ROWS_OPTION: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_generate_tests(metafunc):
    extra_cases = (
        ["empty", "random", "larger", "hot"]
        if metafunc.config.getoption("thorough")
        else []
    )
    if "comparisons" in metafunc.fixturenames:
        metafunc.parametrize(
            "comparisons", ["rough", *extra_cases], indirect=True, scope="module"
        )


def run_selected_jobs_concurrently(request, task):
    """Run `task` for the job of each selected test that uses the requesting fixture.

    Return the completed futures, keyed by job name.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = sorted({test.callspec.params["name"] for test in tests}, reverse=True)
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(task, name) for name in job_names}


@pytest.fixture(scope="module")
def comparisons(request, spark, rough, tmp_path_factory):
    case, jobs = request.param, all_jobs()
    source_factories = {
        "empty": lambda: write_sources(tmp_path_factory.mktemp(case)),
        "random": lambda: write_random_sources(tmp_path_factory.mktemp(case), seed=100),
        "larger": lambda: get_generated_source_dir("sf0.01"),
    }
    source = source_factories[case]() if case in source_factories else rough

    def compare_with_sql(name):
        assert_matches_sql(
            jobs[name](spark, source), source, name, name in ORDERED_JOBS
        )

    with configured(spark, LARGE_SCALE_CONFIG if case == "hot" else {}):
        return run_selected_jobs_concurrently(request, compare_with_sql)


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    source = write_sources(tmp_path_factory.mktemp("empty"))
    jobs = all_jobs()
    return run_selected_jobs_concurrently(
        request, lambda name: jobs[name](spark, source).collect()
    )


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_jobs_without_sql_return_no_rows_for_empty_tables(empty_runs, name):
    assert empty_runs[name].result() == []
