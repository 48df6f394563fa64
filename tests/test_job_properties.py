"""Tests for invariants of jobs with partially specified output, and for intermediate job steps."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn import jobs
from tarn.errors import NotFoundError
from tarn.jobs.clicks.equivalent_sql import TIMED_CLICKS
from tarn.jobs.logs.equivalent_sql import FITTING_LOGS_SQL
from tarn.jobs.trips.corrections import merge_corrections, deduplicate_trips
from tarn.sources.datasets import read_dataset
from tarn.sources.schemas import DOUBLE, PERMIT, TRIP
from tarn.tables import Warehouse
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.inputs import BOROUGHS, time_at
from tests.sql_cases import SQL_BY_JOB


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name", [n for n in jobs.__all__ if getattr(jobs, n) not in SQL_BY_JOB]
)
def test_jobs_without_sql_handle_edge_case_and_empty_tables(
    spark, awkward_data, empty_data, name
):
    job = getattr(jobs, name)
    edge_case_df = job(spark, awkward_data)
    empty_case_df = job(spark, empty_data)
    assert edge_case_df.dtypes == empty_case_df.dtypes
    assert len(to_sorted_rows(edge_case_df)) >= len(to_sorted_rows(empty_case_df))


def test_distributed_write_assigns_each_user_to_one_writer(spark, medium_data):
    written_df = jobs.click_distributed_write(spark, medium_data)
    expected = run_sql(
        medium_data, "SELECT user_id, count(*) FROM click_history GROUP BY ALL"
    )
    assert_same_rows(written_df.drop("writer"), expected)
    assert 0.35 < written_df.agg(F.avg("writer")).first()[0] < 0.65


def test_approx_hot_keys_finds_all_hot_keys_with_counts_within_tolerance(
    spark, medium_data
):
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_rows(jobs.approx_hot_keys(spark, medium_data))
    }
    exact_counts_sql = """
        SELECT name, "value", count(*), sum(count(*)) OVER (PARTITION BY name)::BIGINT
        FROM (UNPIVOT click_history ON user_id, url) GROUP BY name, "value"
    """
    for column, value, count, total in to_sorted_rows(
        run_sql(medium_data, exact_counts_sql)
    ):
        if (column, value) in estimates:
            estimate, n_rows = estimates.pop((column, value))
            assert n_rows == total and abs(estimate - count) <= 0.001 * total <= count
        else:
            assert count < 0.002 * total
    assert not estimates


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_active_users_is_within_tolerance(spark, request, data):
    exact_counts_sql = f"""
        WITH {TIMED_CLICKS},
        visits AS (SELECT DISTINCT site_id, t::DATE AS d, user_id FROM timed WHERE user_id NOTNULL)
        SELECT site_id, a.d, count(DISTINCT user_id) FILTER (a.d = b.d), count(DISTINCT user_id)
        FROM (SELECT DISTINCT site_id, d FROM visits) a JOIN visits b USING (site_id)
        WHERE b.d BETWEEN a.d - 6 AND a.d GROUP BY ALL
    """
    data_dir = request.getfixturevalue(data)
    estimates = to_sorted_rows(jobs.approx_active_users(spark, data_dir))
    for estimate, expected in zip(
        estimates, to_sorted_rows(run_sql(data_dir, exact_counts_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_data):
    trips_pdf = run_sql(medium_data, "FROM taxi_trips").to_pandas()
    estimates = jobs.approx_trip_quantiles(spark, medium_data).collect()
    assert len(estimates) == trips_pdf.file_month.nunique() * 3 * 6
    for month, measure, percentile, n_values, estimate in estimates:
        values = trips_pdf[measure][
            (trips_pdf.file_month == month) & np.isfinite(trips_pdf[measure])
        ]
        target_rank = len(values) * percentile / 100
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= target_rank + tolerance
        assert (values <= estimate).sum() >= target_rank - tolerance


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, data_of):
    stratum_sizes = {None: 1, 1: 100, 2: 101, 3: 20_000}
    vendors = [vendor for vendor, size in stratum_sizes.items() for _ in range(size)]
    trips = [(i, "2022-01", vendor) for i, vendor in enumerate(vendors)]
    sample = to_sorted_rows(
        jobs.trip_stratified_sample(spark, data_of(taxi_trips=trips))
    )
    sample_sizes = {
        vendor: math.ceil(size / 100) for vendor, size in stratum_sizes.items()
    }
    assert Counter(row[2] for row in sample) == sample_sizes
    for trip_id, month, vendor, _, weight in sample:
        assert (trip_id, month, vendor, weight) == (
            *trips[trip_id],
            stratum_sizes[vendor] / sample_sizes[vendor],
        )
    assert 0.4 < np.mean([row[0] for row in sample]) / len(trips) < 0.6
    assert (
        to_sorted_rows(
            jobs.trip_stratified_sample(spark, data_of(taxi_trips=trips[::-1]))
        )
        == sample
    )


def test_relayout_reports_daily_then_hourly_partitions(spark, awkward_data, warehouse):
    report_df = jobs.trip_load_and_relayout(spark, awkward_data, warehouse)
    expected_sql = """
        SELECT stage, unit, date_trunc(unit, tpep_pickup_datetime), count(*) FROM (
            SELECT *, unnest(['loaded', 'switched', 'rewritten']) AS stage,
                   unnest(['day', 'day', 'hour']) AS unit FROM taxi_trips) GROUP BY ALL
    """
    assert_same_rows(report_df.drop("n_files"), run_sql(awkward_data, expected_sql))
    assert report_df.where("n_files NOT BETWEEN 1 AND n_trips").isEmpty()
    versions = (
        warehouse.table("taxi.hourly_trips_versions")
        .read()
        .orderBy("version")
        .collect()
    )
    assert [version.operation for version in versions] == ["append"] * 6 + ["replace"]


def test_maintenance_compacts_files_and_preserves_rows_on_rerun(
    spark, awkward_data, warehouse
):
    for run_warehouse in (warehouse, Warehouse(spark, warehouse.root)):
        stages = jobs.trip_table_maintenance(
            spark, awkward_data, run_warehouse, 8000
        ).collect()
    totals_sql = "SELECT count(*), sum(fare_amount) FILTER (isfinite(fare_amount)) FROM taxi_trips"
    assert_same_rows(
        [row[1:3] for row in stages],
        to_sorted_rows(run_sql(awkward_data, totals_sql)) * 3,
    )
    n_initial_files = stages[0].n_files
    assert n_initial_files > 1
    assert [row[3:] for row in stages] == [
        (n_initial_files, n_initial_files, 1),
        (1, n_initial_files + 1, 2),
        (1, 1, 1),
    ]


def test_file_statistics_match_per_vendor_aggregates(spark, awkward_data):
    double_columns = ", ".join(field.name for field in TRIP if field.dataType == DOUBLE)
    expected_sql = f"""
        SELECT vendorid, name, count(*), count(*) - count(x), count(*) FILTER (isnan(x)),
               min(x) FILTER (NOT isnan(x)), max(x) FILTER (NOT isnan(x)), 1
        FROM taxi_trips UNPIVOT INCLUDE NULLS (x FOR name IN ({double_columns})) GROUP BY vendorid, name
    """
    stats_df = jobs.trip_file_statistics(spark, awkward_data)
    assert_same_rows(stats_df, run_sql(awkward_data, expected_sql))


def test_clustering_enables_data_skipping_on_either_column(
    spark, medium_data, warehouse
):
    trips_pdf = (
        jobs.trip_clustered_rewrite(spark, medium_data, warehouse).toArrow().to_pandas()
    )
    files_pdf = trips_pdf.drop_duplicates("file_path")
    table = warehouse.table("taxi.clustered_trips")
    assert len(files_pdf) <= 64 and files_pdf.file_rows.sum() == len(trips_pdf)
    assert_same_rows(table.read(), table.read(version=1))
    reported_costs = {
        row[:2]: row[2]
        for row in to_sorted_rows(warehouse.table(f"{table.name}_costs").read())
    }
    for column, suffix in (
        ("tpep_pickup_datetime", "pickup"),
        ("pulocationid", "zone"),
    ):
        values, values_by_file = (
            trips_pdf[column].dropna(),
            trips_pdf.groupby("file_path")[column],
        )
        assert trips_pdf[f"min_{suffix}"].equals(
            values_by_file.transform("min").astype(trips_pdf[f"min_{suffix}"].dtype)
        )
        bounds = zip(
            files_pdf[f"min_{suffix}"], files_pdf[f"max_{suffix}"], files_pdf.file_rows
        )
        scan_cost = sum(
            values.between(low, high).mean() * n for low, high, n in bounds
        ) / len(trips_pdf)
        assert (
            scan_cost == pytest.approx(reported_costs["after", column])
            and scan_cost < 0.3
        )


def test_log_level_scan_reports_source_file_for_each_row(
    spark, awkward_data, warehouse
):
    scanned_df = jobs.log_level_scan(spark, awkward_data, warehouse)
    expected_sql = f"""
        SELECT date_trunc('hour', event_time), * EXCLUDE (level)
        FROM ({FITTING_LOGS_SQL}) WHERE level = 'error'
    """
    assert_same_rows(scanned_df.drop("file_path"), run_sql(awkward_data, expected_sql))
    matching_files_df = warehouse.table("ops.logs_matching_files").read()
    scanned_files_df = scanned_df.select("file_path", "hour_start").distinct()
    assert_same_rows(
        scanned_files_df, matching_files_df.select("file_path", "partition_start")
    )
    valid_df, rejected_df = (
        warehouse.table(name).read() for name in ("ops.logs", "ops.logs_rejects")
    )
    logs_df = read_dataset(spark, awkward_data, "app_logs")
    assert_same_rows(valid_df.union(rejected_df.drop("reason")), logs_df)


def test_log_load_validates_extra_rows(spark, empty_data):
    rows = [
        ("info", time_at(microseconds=1), "it's up", ["a", "b"]),
        ("info", None, "untimed", []),
    ]
    assert_same_rows(
        jobs.log_validated_load(spark, empty_data, extra_rows=rows), rows[:1]
    )


def test_event_import_generates_unique_stable_ids(spark, awkward_data):
    imported_df = jobs.user_event_file_import(spark, awkward_data)
    assert_same_rows(
        imported_df.drop("event_id"), read_dataset(spark, awkward_data, "user_events")
    )
    rows = to_sorted_rows(imported_df)
    assert rows == to_sorted_rows(imported_df)
    assert all(row[0] == row[1] for row in rows if row[1] is not None)
    generated_ids = [row[0] for row in rows if row[1] is None]
    assert len(set(generated_ids)) == len(generated_ids) > 0
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", event_id)
        for event_id in generated_ids
    )


@pytest.mark.parametrize(
    "job", [jobs.trip_daily_summary_refresh, jobs.trip_delivery_audit_gate]
)
def test_rerun_does_not_duplicate_deliveries(spark, data_of, warehouse, job):
    valid_fields = {
        "tpep_pickup_datetime": time_at(),
        "tpep_dropoff_datetime": time_at(),
        "fare_amount": 1.0,
    }
    trips = [{"trip_id": i, "file_month": f"2022-0{i}", **valid_fields} for i in (3, 4)]
    job(spark, data_of(taxi_trips=trips[:1]), warehouse)
    data_dir = data_of(taxi_trips=trips)
    assert_same_rows(
        job(spark, data_dir, Warehouse(spark, warehouse.root)), job(spark, data_dir)
    )


def test_corrections_merge_and_deduplication_are_idempotent(
    spark, awkward_data, warehouse
):
    jobs.trip_corrections_merge(spark, awkward_data, warehouse)
    table = warehouse.table("taxi.corrected_trips")
    first_run_df = table.read()
    merge_corrections(table, read_dataset(spark, awkward_data, "trip_corrections"))
    assert_same_rows(table.read(), first_run_df)
    assert not deduplicate_trips(table).isEmpty()
    assert deduplicate_trips(table).isEmpty()


def test_discarded_branch_raises_not_found(spark, awkward_data, warehouse):
    jobs.permit_branch_discard(spark, awkward_data, warehouse)
    table = warehouse.table("city.guarded_permits")
    assert table.head == 1
    with pytest.raises(NotFoundError):
        table.on_branch("new_etl_job")


@pytest.mark.parametrize(
    "job", [jobs.permit_staged_audit_publish, jobs.permit_branch_audit_publish]
)
def test_delete_is_published_when_audit_passes(spark, data_of, job):
    data_dir = data_of(
        permit_feed=[
            (i, time_at(), f'[{{"borough": "{borough}"}}]')
            for i, borough in enumerate(BOROUGHS)
        ]
    )
    stages = to_sorted_rows(job(spark, data_dir))
    assert all(row[-1] for row in stages)
    assert_same_rows(stages, run_sql(data_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize(("retain_last", "kept"), [(2, 4), (5, 8)])
def test_expiry_plan_retains_versions_per_branch(
    spark, data_of, warehouse, retain_last, kept
):
    """Use ten commits, each replacing its parent's file, with branch heads at commits 9 and 6."""
    data_dir = data_of(
        table_commits=[
            (i, "t", i - 1 if i else None, time_at(), "overwrite") for i in range(10)
        ],
        commit_files=[(i, f"f{i}", "added", None, 1, 100) for i in range(10)]
        + [(i + 1, f"f{i}", "deleted", None, 1, 100) for i in range(9)],
        ref_moves=[(1, "t", "main", 9, time_at()), (2, "t", "fix", 6, time_at())],
    )
    plan_df = jobs.expiry_plan(spark, data_dir, warehouse, retain_last=retain_last)
    assert to_sorted_rows(plan_df) == [
        ("t", kept, 10 - kept, kept, 10 - kept, 100 * (10 - kept))
    ]
    expired_versions_df = warehouse.table("ops.expired_versions").read()
    freed_paths_df = warehouse.table("ops.freed_paths").read()
    assert_same_rows(
        freed_paths_df.select("file_path"),
        expired_versions_df.select(F.concat(F.lit("f"), "snapshot_id")),
    )
