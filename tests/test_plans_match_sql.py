"""Check that each job with a reference SQL query returns the same result as that query."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from linkready.plans import sql
from linkready.plans.catalog import get_batch_plans
from tests.support import assert_same_table, get_physical_plan, run_sql

PLANS = get_batch_plans()
PLANS_WITH_SQL = [
    name for name in PLANS if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently because query planning dominates runtime."""

    def run_job(name, folder):
        result_df = PLANS[name](spark, folder)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
        )
        return result_df.toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run_job, name, request.getfixturevalue(f"{tables}_folder")
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(f"{tables}_folder"), f"FROM ${name}")
    assert expected.num_rows or tables == "empty"
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_job_without_sql_handles_edge_case_and_empty_tables(results, name, tables):
    n_rows = results[name, tables].result().num_rows
    assert n_rows > 1 if tables == "awkward" else n_rows <= 1
