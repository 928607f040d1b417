"""Tests that compare job results with their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, run_ahead
from tidemark.plans.catalog import get_all_jobs, load_expected_sql

JOBS = get_all_jobs()
JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if load_expected_sql(job)]


def prefetch_job_results(request, spark, data_dir):
    return run_ahead(request, lambda job: JOBS[job](spark, data_dir).toArrow())


@pytest.fixture(scope="class")
def sample_results(request, spark, small_data):
    with prefetch_job_results(request, spark, small_data) as results:
        yield results


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_data):
    with prefetch_job_results(request, spark, empty_data) as results:
        yield results


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_data, low_limits):
    with prefetch_job_results(request, spark, awkward_data) as results:
        yield results


class TestSampleTables:
    @pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
    def test_result_matches_sql(self, job, sample_results, small_data):
        result = sample_results[job].result()
        assert result.num_rows > 0
        assert_matches_sql(result, small_data, load_expected_sql(JOBS[job]))


class TestEmptyTables:
    @pytest.mark.parametrize("job", JOBS)
    def test_result_is_empty_or_matches_sql(self, job, empty_results, empty_data):
        result = empty_results[job].result()
        if job in JOBS_WITH_EXPECTED_SQL:
            assert_matches_sql(result, empty_data, load_expected_sql(JOBS[job]))
        else:
            assert result.num_rows == 0


class TestAwkwardTables:
    @pytest.mark.parametrize("job", JOBS)
    def test_result_is_non_empty_and_matches_sql_if_defined(
        self, job, awkward_results, awkward_data
    ):
        result = awkward_results[job].result()
        assert result.num_rows > 0
        if job in JOBS_WITH_EXPECTED_SQL:
            assert_matches_sql(result, awkward_data, load_expected_sql(JOBS[job]))
