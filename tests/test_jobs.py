"""Test each job against its reference SQL on sample, corrupted and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from funnelwright import jobs
from funnelwright.plans.statements import get_sql_statement
from funnelwright.sources.schemas import SCHEMAS
from tests.support import TABLE_JOBS
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.results import assert_same_rows, rows, run_reference_sql
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def datasets(samples, tmp_path_factory):
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=1).all()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
        ),
    }


@pytest.fixture(scope="module")
def runs(request, spark, datasets):
    """Yield futures for the selected jobs, run concurrently because one small job leaves most cores idle."""

    def run_job(name, dataset):
        result_df = getattr(jobs, name)(spark, datasets[dataset])
        return result_df.columns, rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_matches_reference_sql(runs, datasets, name, dataset):
    job = getattr(jobs, name)
    actual_columns, actual_rows = runs[name, dataset].result()
    assert actual_rows or dataset == "empty"
    if get_sql_statement(job) is not None:
        expected_columns, expected_rows = run_reference_sql(job, datasets[dataset])
        assert actual_columns == expected_columns
        assert_same_rows(actual_rows, expected_rows)


def test_every_job_sql_file_is_used():
    jobs_with_sql_files = {
        path.stem for path in Path(jobs.__file__).parent.rglob("*.sql")
    } & set(jobs.__all__)
    assert jobs_with_sql_files == {
        name for name in jobs.__all__ if get_sql_statement(getattr(jobs, name))
    }
