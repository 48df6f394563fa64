"""Edge case tests for jobs, with hand-computed expected results."""

from datetime import timedelta

from tarn import jobs
from tarn.functions.times import epoch_micros
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.inputs import time_at, make_click


def test_relative_times_resolve_against_current_time():
    now = time_at(days=10, hours=6)
    assert epoch_micros("today", now) == epoch_micros("2022-03-11")
    assert epoch_micros(timedelta(days=7), now) == epoch_micros("2022-03-04T06:00")


def test_gap_equal_to_timeout_does_not_end_session(spark, data_of):
    data_dir = data_of(click_history=[make_click(second) for second in (0, 1800, 3601)])
    sessions_df = jobs.click_sessions(spark, data_dir).select(
        "session_start", "session_end"
    )
    assert_same_rows(
        sessions_df,
        [
            (time_at(), time_at(seconds=1800)),
            (time_at(seconds=3601), time_at(seconds=3601)),
        ],
    )


def test_transitions_span_midnight_and_skip_duplicates_and_nulls(spark, data_of):
    midnight = 86400
    clicks = [
        make_click(midnight - 1800, "a"),
        make_click(midnight, "b"),
        make_click(midnight, ""),
    ] * 2
    clicks += [
        make_click(midnight + 1801, "a"),
        make_click(3 * midnight, "a"),
        make_click(midnight, "a", "bob"),
    ]
    clicks += [
        make_click(midnight - 1, None),
        make_click(midnight - 1, "c", timestamp=None),
    ]
    clicks += [make_click(second, "a", None) for second in (1, 2)]
    transitions_df = jobs.click_event_transitions(spark, data_of(click_history=clicks))
    assert_same_rows(
        transitions_df, [("a", "", 1, 1.0, 1800.0), ("", "b", 1, 1.0, 0.0)]
    )


def test_delivery_with_exactly_five_percent_invalid_rows_is_published(spark, data_of):
    def make_delivery(days, n_trips):
        timestamps = dict.fromkeys(
            ["tpep_pickup_datetime", "tpep_dropoff_datetime"], time_at(days=days)
        )
        month = f"{time_at(days=days):%Y-%m}"
        return [
            {
                "trip_id": days + i,
                "file_month": month,
                "fare_amount": i - 1.0,
                **timestamps,
            }
            for i in range(n_trips)
        ]

    report_df = jobs.trip_delivery_audit_gate(
        spark, data_of(taxi_trips=make_delivery(0, 20) + make_delivery(40, 19))
    )
    decisions_df = report_df.select("file_month", "n_faulty", "published", "main_trips")
    assert to_sorted_rows(decisions_df) == [
        ("2022-03", 1, True, 20),
        ("2022-04", 1, False, 20),
    ]


def test_change_feed_includes_correction_with_unchanged_amount(spark, data_of):
    trips = [
        {"trip_id": i, "file_month": "2022-03", "fare_amount": 5.0} for i in (1, 2, 3)
    ]
    corrections = [
        (7, 1, time_at(), "delete"),
        (8, 1, time_at(), "update", 5.0),
        (9, 2, time_at(), "delete"),
    ]
    feed_df = jobs.trip_correction_feed(
        spark, data_of(taxi_trips=trips, trip_corrections=corrections)
    )
    expected = [(1, False, -1), (1, True, 1), (2, False, -1)]
    assert_same_rows(feed_df.select("trip_id", "corrected", "change"), expected)


def test_orphan_file_is_attributed_to_table_with_longest_path_prefix(spark, data_of):
    cutoff = time_at(days=24)
    before_cutoff = cutoff - timedelta(microseconds=1)
    expected = [
        ("lake/a/b/c/1", before_cutoff, "a.b.c", True),
        ("lake/a/b/cd", cutoff, "a.b", False),
        ("lake/a/b/only-deleted", None, "a.b", False),
        ("lake/a/1", before_cutoff, None, False),
    ]
    files = [*expected, ("lake/a/b/added", before_cutoff)]
    data_dir = data_of(
        table_commits=[
            (i, name, None, time_at(), "append")
            for i, name in enumerate(["a/b.c", "a.b.c", "a.b"])
        ],
        commit_files=[
            (9, "lake/a/b/added", "added"),
            (2, "lake/a/b/only-deleted", "deleted"),
        ],
        storage_files=[
            (i, path, 1, modified_at) for i, (path, modified_at, *_) in enumerate(files)
        ],
    )
    assert_same_rows(
        jobs.orphan_file_report(spark, data_dir).drop("file_bytes"), expected
    )


def test_recovery_point_can_be_between_damaged_versions(spark, data_of):
    """Version 1 adds a missing file, 2 replaces it, 3 adds a truncated file and 4 one of unknown size."""
    entries = [(1, "lost", "added"), (2, "lost", "deleted"), (2, "whole", "added")]
    entries += [(3, "cut", "added"), (4, "unsized", "added"), (9, "gone", "added")]
    data_dir = data_of(
        table_commits=[(i, "t", i - 1, time_at(), "append") for i in (1, 2, 3, 4)]
        + [(9, "u", None, time_at(), "append")],
        commit_files=[(*entry, None, 7, 100) for entry in entries],
        ref_moves=[(1, "t", "main", 4, time_at()), (2, "u", "main", 9, time_at())],
        storage_files=[(1, "whole", 100), (2, "cut", 99), (3, "unsized", None)],
    )
    expected = [("t", 4, 1, 7, 2, 2), ("u", 9, 1, 7, None, None)]
    assert to_sorted_rows(jobs.table_recovery_points(spark, data_dir)) == expected
