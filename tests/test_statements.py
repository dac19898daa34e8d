"""Run every job on typical, edge-case and empty tables, and compare it with its reference SQL where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import to_multiset, run_reference_sql
from tillroll.plans.catalogue import discover_jobs
from tillroll.plans.statements import get_sql_path

JOBS = discover_jobs()
DATA_DIR_FIXTURES = ("tiny_dir", "odd_dir", "empty_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected test case. Cases run concurrently because jobs on small tables mostly wait."""

    def run_job(name: str, data_dir: str):
        result_df = JOBS[name](spark, data_dir)
        return result_df.dtypes, to_multiset(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job(request, outcomes, name, folder):
    dtypes, rows = outcomes[name, folder].result()
    if get_sql_path(JOBS[name]).exists():
        assert (dtypes, rows) == run_reference_sql(
            JOBS[name], request.getfixturevalue(folder)
        )
    elif folder == "empty_dir":
        assert not rows
    elif folder == "tiny_dir":
        assert rows
