"""Table maintenance that leaves rows unchanged: compaction, layout rewrites and version expiry."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import Lookup, lookup_join
from tarn.operators.ordering import running_totals
from tarn.plans.compaction import TARGET_FILE_BYTES, plan_compaction
from tarn.tables.changes import to_file_selection
from tarn.tables.data import ORIGIN_COLUMN, FileSelection
from tarn.tables.log import Load
from tarn.tables.retention import expire_versions
from tarn.tables.table import Table


class Compaction(NamedTuple):
    """An uncommitted compaction: the ``merged`` load and the ``small`` files it replaces."""

    merged: Load
    small: FileSelection

    def commit(self, table: Table) -> int:
        """Commit the replacement on the latest version, preserving concurrent streaming appends."""
        return table.commit_on_latest("replace", [self.merged], self.small)


def compact_and_expire(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files left by micro-batches and expire all but the latest version."""
    table.log.catch_up()
    compact_files(table, target_file_bytes)
    expire_versions(table, retain_last=1)


def compact_files(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> int | None:
    """Compact small files in each partition of the current layout to roughly the target size.

    Returns the new version, or ``None`` if no partition would end up with fewer files.
    """
    compaction = merge_small_files(table, target_file_bytes)
    return compaction.commit(table) if compaction else None


def merge_small_files(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> Compaction | None:
    """Run the expensive rewrite phase of ``compact_files`` without committing the result."""
    files_df = table.files(
        table.files_outside(table.selection(), _select_old_layout_files(table))
    )
    plan_df = plan_compaction(files_df, ["partition"], target_file_bytes)
    plan = Lookup(plan_df, ["partition"], n_files=F.sum("files_after"))
    if plan.n_rows == 0:
        return None
    if table.log.layout:
        files_df = plan.join(files_df, "left_semi")
    small_files = to_file_selection(
        table, files_df.where(F.col("file_bytes") < target_file_bytes)
    )
    df = _repartition_by_planned_file(table.scan(files=small_files), plan).drop(
        ORIGIN_COLUMN
    )
    return Compaction(table.write(df, shuffle=False), small_files)


def rewrite_layout(table: Table) -> int | None:
    """Rewrite files from older layouts in the current one. Return ``None`` if there are none."""
    old_files = _select_old_layout_files(table)
    if not old_files:
        return None
    rewritten_load = table.write(table.scan(files=old_files).drop(ORIGIN_COLUMN))
    return table.commit_on_latest("replace", [rewritten_load], old_files)


def _select_old_layout_files(table: Table) -> FileSelection:
    current = table.log.layout
    return {
        load: files
        for load, files in table.selection().items()
        if load.layout != current
    }


def _repartition_by_planned_file(df: DataFrame, plan: Lookup) -> DataFrame:
    """Repartition to one task per planned file, spreading each table partition's rows evenly."""
    n_files = plan.metrics["n_files"]
    if plan.n_rows == 1:
        return df.coalesce(1) if n_files == 1 else df.repartition(n_files)
    totals_df = running_totals(
        plan.rows, [], ["partition"], {"_last": F.col("files_after")}
    )
    task_ranges_df = totals_df.select("partition", "_last", "files_after").toDF(
        "_partition", "_last", "_n"
    )
    keyed_df = df.withColumn("_partition", F.col(f"{ORIGIN_COLUMN}.partition"))
    bucket = F.pmod(
        F.xxhash64(f"{ORIGIN_COLUMN}.file_path", f"{ORIGIN_COLUMN}.row_index"),
        F.col("_n"),
    )
    return (
        lookup_join(keyed_df, task_ranges_df, ["_partition"])
        .repartitionById(n_files, (F.col("_last") - 1 - bucket).cast("int"))
        .drop("_partition", "_last", "_n")
    )
