"""Compare each job with its reference SQL, where available, on recorded, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import write_edge_case_archive, write_archive
from tests.comparing import assert_matches_sql
from tickloom.jobs.catalog import JOBS
from tickloom.jobs.expected import has_expected_sql

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def archives(archive, tmp_path_factory):
    return {
        "recorded": archive,
        "awkward": write_edge_case_archive(tmp_path_factory.mktemp("awkward")),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result_of(spark, archives, request):
    """Run the selected tests' jobs concurrently, one session each, because query planning dominates small jobs."""

    def run_job(job, source):
        return JOBS[job](spark.newSession(), archives[source]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {
        (case["job"], source): pool.submit(run_job, case["job"], source)
        for case in selected_cases
        for source in ([case["source"]] if "source" in case else ["awkward", "empty"])
    }
    yield lambda job, source: futures[job, source].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["recorded", "awkward", "empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if has_expected_sql(name)])
def test_job_matches_reference_sql(result_of, archives, job, source):
    assert_matches_sql(result_of(job, source), job, archives[source])


@pytest.mark.parametrize("job", [name for name in JOBS if not has_expected_sql(name)])
def test_job_without_reference_sql_has_same_schema_on_edge_case_and_empty_input(
    result_of, job
):
    edge_case_result = result_of(job, "awkward")
    empty_input_result = result_of(job, "empty")
    assert edge_case_result.num_rows > 1 >= empty_input_result.num_rows
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_input_result.schema.names,
        empty_input_result.schema.types,
    )
