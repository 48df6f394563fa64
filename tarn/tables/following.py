"""Incrementally sync appended rows from one table to another with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tarn.errors import ResumeError
from tarn.tables.loading import append
from tarn.tables.log import Version
from tarn.tables.table import Table


def sync_appends(
    source: Table, target: Table, transform: Callable[[DataFrame, int], DataFrame]
) -> int:
    """Append ``transform(df, version_id)`` for each new source append and return the append count.

    Only the appended files are read, and compactions are skipped. The target checkpoints the source
    version in the same commit as the data, so a restart neither loses nor duplicates rows. Raises
    ``ResumeError`` if a pending version has expired, or if it deleted or updated rows.
    """
    source.log.catch_up()
    checkpoint_key = f"table/{source.name}/{source.log.generation}"
    pending = _versions_after(source, target.progress(checkpoint_key))
    for version in pending:
        checkpointed_target = target.with_marks({checkpoint_key: version.id})
        if version.operation == "append":
            append(
                checkpointed_target,
                transform(source.read_added(version.id), version.id),
            )
        elif version.operation == "replace":
            checkpointed_target.commit("append")
        else:
            raise ResumeError(
                f"version {version.id} of {source.name} is {version.operation}"
            )
    return sum(version.operation == "append" for version in pending)


def _versions_after(source: Table, last_synced_id: int | None) -> list[Version]:
    pending = []
    for version in source.log.lineage(source.head):
        if version.id == last_synced_id:
            return pending[::-1]
        pending.append(version)
    if last_synced_id is not None:
        raise ResumeError(
            f"{source.name} has expired or rolled back what followed version {last_synced_id}"
        )
    return pending[::-1]
