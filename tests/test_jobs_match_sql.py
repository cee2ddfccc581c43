"""Every job with an exact result returns the same rows as its reference SQL query."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tabweave.plans import all_jobs
from tests.support import LARGE_TABLE_CONF, assert_same_rows, run_sql, settings

SETUPS = {
    "usual tables": ("data_dir", {}),
    "awkward tables, large plans": ("awkward_dir", LARGE_TABLE_CONF),
}


def get_reference_sql(job):
    sql_module = f"{job.__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), job.__name__.upper(), None
    )


@pytest.fixture(scope="module", params=list(SETUPS))
def runs(request, spark):
    """Yield the input directory and a future for each selected job.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(job):
        result_df = job(spark, input_dir)
        return result_df.columns, result_df.collect()

    fixture_name, conf = SETUPS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with settings(spark, conf), ThreadPoolExecutor(4) as pool:
        yield input_dir, {
            params["job"]: pool.submit(run_job, params["job"])
            for params in selected_params
            if params["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in all_jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(runs, job):
    input_dir, futures = runs
    columns, rows = futures.pop(job).result()
    expected = run_sql(input_dir, get_reference_sql(job))
    assert columns == expected.columns
    assert rows
    assert_same_rows(rows, expected.fetchall())
