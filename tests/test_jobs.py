"""Test every job against its reference SQL on typical, edge-case and empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from rostrum.catalogue import discover_jobs, get_reference_sql
from tests.support import assert_same_table, physical_plan, run_sql

JOBS = discover_jobs()
# Jobs run concurrently here, so any job that reads tables by name needs its own namespace.
OPTIONS = {"build_sql_catalog": {"database": "side_by_side"}}

ASCENDING_SORT_COLUMNS = {
    "athletes_per_season": "year",
    "entries_by_year_sex": "year",
    "entries_in_time_order": "year",
    "entries_per_name": "games_count",
    "medals_by_year": "year",
    "sports_per_season": "year",
}
DESCENDING_SORT_COLUMNS = {
    "athlete_medals": "medal_count",
    "avg_age_by_region_sex": "avg_age",
    "avg_height_by_region_sex": "avg_height",
    "avg_weight_by_region_sex": "avg_weight",
    "city_games": "game_count",
    "entries_by_sport_sex": "gender_count",
    "events_per_games": "event_count",
    "medals_by_team": "medal_count",
    "oldest_medalists": "age",
    "shared_names": "count",
    "sport_sex_counts": "male_count",
    "team_medal_breakdown": "medal_count",
    "teams_per_games": "team_count",
    "top_teams": "medal_count",
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected jobs concurrently, since Spark overhead dominates on tiny tables."""

    def run_job(name):
        result_df = JOBS[name](spark, data_dir, **OPTIONS.get(name, {}))
        return result_df.toArrow(), physical_plan(result_df)

    tests = [item for item in request.session.items if "runs" in item.fixturenames]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(name, runs, data_dir):
    result, plan = runs[name].result()

    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    if sql := get_reference_sql(JOBS[name]):
        assert_same_table(result, run_sql(data_dir, sql))
    if column := (ASCENDING_SORT_COLUMNS | DESCENDING_SORT_COLUMNS).get(name):
        nulls_first_keys = [
            (value is not None, value) for value in result[column].to_pylist()
        ]
        assert nulls_first_keys == sorted(
            nulls_first_keys, reverse=name in DESCENDING_SORT_COLUMNS
        )


def test_jobs_have_docstrings_and_require_only_spark_and_data_dir():
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]
        assert job.__doc__


def test_every_sql_file_belongs_to_a_job():
    files = (resources.files("rostrum.jobs") / "sql").iterdir()
    assert {file.name.removesuffix(".sql") for file in files} - set(JOBS) == {"stages"}
