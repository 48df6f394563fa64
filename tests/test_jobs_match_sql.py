"""Tests that each job with a SQL equivalent returns the same result as that query."""

import inspect

import pytest

from tarn import jobs
from tarn.tables import Warehouse
from tests.comparing import assert_matches_sql
from tests.sql_cases import SQL_BY_JOB

parametrize_all_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def parametrize_default_jobs(*default_jobs):
    """Like ``parametrize_all_jobs``, but mark jobs not in ``default_jobs`` as ``thorough``."""
    cases = [
        pytest.param(
            job,
            id=job.__name__,
            marks=[] if job in default_jobs else pytest.mark.thorough,
        )
        for job in SQL_BY_JOB
    ]
    return pytest.mark.parametrize("job", cases)


@parametrize_all_jobs
def test_matches_sql_on_edge_case_data(spark, awkward_data, job):
    assert_matches_sql(job(spark, awkward_data), awkward_data, SQL_BY_JOB[job])


@pytest.mark.thorough
@parametrize_all_jobs
def test_matches_sql_on_sample_tables(spark, medium_data, job):
    assert_matches_sql(job(spark, medium_data), medium_data, SQL_BY_JOB[job])


@parametrize_default_jobs(
    jobs.live_files,
    jobs.branch_divergence,
    jobs.account_identity_groups,
    jobs.trip_corrections_merge,
    jobs.permit_feed_upsert,
    jobs.click_backfill_merge,
)
def test_matches_sql_on_large_input_code_paths(spark, awkward_data, as_if_large, job):
    assert_matches_sql(job(spark, awkward_data), awkward_data, SQL_BY_JOB[job])


@parametrize_default_jobs(
    jobs.click_stream_ingest, jobs.permit_json_load, jobs.trip_time_travel
)
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), empty_data, SQL_BY_JOB[job])


@pytest.mark.thorough
@pytest.mark.parametrize(
    "job",
    [job for job in SQL_BY_JOB if "warehouse" in inspect.signature(job).parameters],
    ids=lambda job: job.__name__,
)
def test_matches_sql_on_rerun_with_same_warehouse(spark, awkward_data, warehouse, job):
    job(spark, awkward_data, warehouse)
    rerun_df = job(spark, awkward_data, Warehouse(spark, warehouse.root))
    assert_matches_sql(rerun_df, awkward_data, SQL_BY_JOB[job])
