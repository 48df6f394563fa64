"""Tests that recovery point detection handles inconsistent commit logs and skips intact files."""

import pytest
from pyspark.errors import PythonException

from tarn import jobs
from tarn.operators.joins import Lookup
from tests.comparing import to_sorted_rows
from tests.inputs import time_at


def make_commit_chain(table_name, commit_ids):
    return [(i, table_name, i - 1, time_at(seconds=i), "append") for i in commit_ids]


def with_file_stats(entries):
    return [(*entry, None, 7, 100) for entry in entries]


def test_intact_files_are_excluded_from_lineage_join(spark, data_of, monkeypatch):
    intact_paths = [f"whole-{n}" for n in range(20)]
    changes = [(1, "added"), (2, "deleted")]
    data_dir = data_of(
        table_commits=make_commit_chain("t", (1, 2)),
        commit_files=with_file_stats(
            (i, path, status)
            for path in [*intact_paths, "lost"]
            for i, status in changes
        ),
        ref_moves=[(1, "t", "main", 2, time_at())],
        storage_files=[(n, path, 100) for n, path in enumerate(intact_paths)],
    )
    original_join, joined_paths = Lookup.join, set()

    def record_and_join(lookup, facts_df, how="inner"):
        if lookup.keys == ["snapshot_id"]:
            joined_paths.update(row.file_path for row in facts_df.collect())
        return original_join(lookup, facts_df, how)

    monkeypatch.setattr(Lookup, "join", record_and_join)
    assert to_sorted_rows(jobs.table_recovery_points(spark, data_dir)) == [
        ("t", 2, 0, 0, 2, 0)
    ]
    assert joined_paths == {"lost"}


@pytest.mark.parametrize("is_large", [False, True])
def test_damage_detection_handles_nulls_and_duplicates(
    spark, data_of, warehouse, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    # Synthetic log: commit 4 is unpublished, 11 belongs to another table and 99 is unknown.
    entries = [(2, "lost", "added")] * 2 + [(i, "lost", "deleted") for i in (4, 11, 99)]
    entries += [(2, None, "added"), (3, None, "deleted"), (3, "no status", None)]
    entries += [(3, "unnumbered", "added"), (3, "listed twice", "added")]
    entries += [
        (4, "staged", "added"),
        (None, "stray", "added"),
        (21, "nameless", "added"),
    ]
    data_dir = data_of(
        table_commits=make_commit_chain("t", (1, 2, 3, 4))
        + make_commit_chain("u", [11])
        + make_commit_chain(None, [21]),
        commit_files=with_file_stats(entries),
        ref_moves=[
            (i, table_name, "main", i, time_at())
            for table_name, i in [("t", 3), ("u", 11), (None, 21)]
        ],
        storage_files=[
            (None, "unnumbered", 100),
            (1, "listed twice", 98),
            (2, "listed twice", 99),
        ],
    )
    recovery_points_df = jobs.table_recovery_points(spark, data_dir, warehouse)
    assert to_sorted_rows(recovery_points_df) == [
        ("t", 3, 5, 35, 1, 2),
        ("u", 11, 0, 0, 11, 0),
    ]
    assert to_sorted_rows(warehouse.table("ops.damaged_files").read()) == [
        ("t", "listed twice", 3, 7, 100, 98),
        ("t", "listed twice", 3, 7, 100, 99),
        ("t", "lost", 2, 7, 100, None),
        ("t", "lost", 2, 7, 100, None),
        ("t", "unnumbered", 3, 7, 100, 100),
    ]


@pytest.mark.parametrize("repeated", [1, 2, 3])
def test_duplicate_commit_is_rejected(spark, data_of, repeated):
    data_dir = data_of(
        table_commits=make_commit_chain("t", (1, 2, 3, repeated)),
        commit_files=[],
        ref_moves=[(1, "t", "main", 3, time_at())],
        storage_files=[],
    )
    with pytest.raises(PythonException, match="cycle"):
        jobs.table_recovery_points(spark, data_dir)
