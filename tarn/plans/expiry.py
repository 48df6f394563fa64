"""Find the snapshots that a retention policy expires and the data files left unreferenced."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true
from tarn.functions.times import TimeSpec, timestamp_literal
from tarn.operators.joins import lookup_join
from tarn.operators.ordering import running_totals
from tarn.plans.lineage import (
    ADDED,
    DELETED,
    get_branch_heads,
    number_commits,
    get_recent_ancestors,
)
from tarn.workspace import checkpoint

# Running totals over a path's range endpoints are computed in blocks of at most 2**20 positions.
_BLOCK_BITS = 20
_PATH_KEYS = ["table_name", "file_path"]


class ExpiryPlan(NamedTuple):
    """Every commit with ``is_kept``, and every added path with ``file_bytes`` and ``is_used``."""

    versions: DataFrame
    paths: DataFrame


def plan_expiry(
    commits: DataFrame,
    entries: DataFrame,
    ref_moves: DataFrame,
    retain_since: TimeSpec,
    retain_last: int = 1,
) -> ExpiryPlan:
    """Plan to expire commits before ``retain_since``, except the last ``retain_last`` per branch.

    Listing the files of every retained commit would cost O(commits * files). Instead, retained
    commits are numbered so that any commit's descendants form a range. A path is still referenced
    if some position is in the range of a commit that added it but of no commit that deleted it.
    """
    if retain_last < 1:
        raise ValueError("every branch must retain its head")
    retained = get_recent_ancestors(commits, get_branch_heads(ref_moves), retain_last)
    is_kept = (F.col("committed_at") >= timestamp_literal(retain_since)) | is_true(
        F.col("is_retained")
    )
    flagged = lookup_join(
        commits,
        retained.withColumn("is_retained", F.lit(True)),
        ["snapshot_id"],
        "left",
    ).select(
        "snapshot_id",
        "parent_id",
        "table_name",
        "committed_at",
        is_kept.alias("is_kept"),
    )
    numbered = number_commits(flagged, F.col("is_kept").cast("int"))
    ranges = numbered.select("snapshot_id", "table_name", "tree", "lo", "hi")
    entry_ranges = lookup_join(entries, ranges, ["snapshot_id"])

    added = entry_ranges.where(F.col("status") == ADDED).select(
        *_PATH_KEYS, "file_bytes"
    )
    referenced = _find_referenced_paths(entry_ranges).withColumn("is_used", F.lit(True))
    paths = (
        added.unionByName(referenced, allowMissingColumns=True)
        .groupBy(_PATH_KEYS)
        .agg(
            F.max("file_bytes").alias("file_bytes"),
            is_true(F.max("is_used")).alias("is_used"),
        )
    )
    versions = numbered.select("table_name", "snapshot_id", "committed_at", "is_kept")
    return ExpiryPlan(versions, checkpoint(paths))


def _find_referenced_paths(entry_ranges: DataFrame) -> DataFrame:
    """Find referenced paths with a sweep line that counts the open add and delete ranges."""
    endpoints = F.stack(F.lit(2), "lo", F.lit(1), "hi", F.lit(-1)).alias(
        "position", "opens"
    )
    deltas = (
        entry_ranges.where(F.col("lo") < F.col("hi"))
        .select(*_PATH_KEYS, "tree", "status", endpoints)
        .groupBy(*_PATH_KEYS, "tree", "position")
        .agg(
            F.sum(F.when(F.col("status") == ADDED, F.col("opens"))).alias("adds"),
            F.sum(F.when(F.col("status") == DELETED, F.col("opens"))).alias("deletes"),
        )
    )
    totals = running_totals(
        deltas,
        [*_PATH_KEYS, "tree"],
        ["position"],
        {"open_adds": F.col("adds"), "open_deletes": F.col("deletes")},
        block=F.shiftright("position", _BLOCK_BITS),
    )
    return totals.where((F.col("open_adds") > 0) & (F.col("open_deletes") == 0)).select(
        _PATH_KEYS
    )
