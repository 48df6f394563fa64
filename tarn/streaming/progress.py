"""Keep a stream's checkpoint consistent with the data committed to its branch.

Each batch commits a progress marker with the stream name and batch ID. The branch head therefore
identifies the source position to resume from, even after branching, publishing or a rollback. If
the checkpoint belongs to another branch or is ahead of the table, the stream resumes from a copy
of the checkpoint as of that batch.
"""

from __future__ import annotations

import json
import uuid

from tarn.errors import ResumeError
from tarn.filesystem import FileSystem
from tarn.tables import Table

_STREAMS_PREFIX = "streams/"


def get_resume_point(table: Table) -> tuple[str, int]:
    """Return the stream name and next batch ID for the table's branch.

    The stream name is its checkpoint directory, relative to the table location.
    """
    branch_prefix = f"{_STREAMS_PREFIX}{table.log.branched_at[table.branch]}-"
    new_name = branch_prefix + uuid.uuid4().hex
    for name, batch_id in table.log.marks(table.head):
        if name.startswith(_STREAMS_PREFIX):
            fs = FileSystem(table.spark, table.location)
            committed_ids = [
                int(n)
                for n in fs.names(f"{table.location}/{name}/commits")
                if n.isdigit()
            ]
            if (
                name.startswith(branch_prefix)
                and max(committed_ids, default=0) <= batch_id
            ):
                return name, batch_id + 1
            _copy_checkpoint_as_of(
                fs, f"{table.location}/{name}", f"{table.location}/{new_name}", batch_id
            )
            return new_name, batch_id + 1
    return new_name, 0


def _copy_checkpoint_as_of(
    fs: FileSystem, source_dir: str, target_dir: str, batch_id: int
) -> None:
    if not fs.exists(f"{source_dir}/commits/{batch_id}"):
        raise ResumeError(
            f"{source_dir} does not hold the position after batch {batch_id}"
        )
    for subpath in (
        "sources",
        "state",
        f"offsets/{batch_id - 1}",
        f"offsets/{batch_id}",
        f"commits/{batch_id}",
    ):
        if fs.exists(f"{source_dir}/{subpath}"):
            fs.copy(f"{source_dir}/{subpath}", f"{target_dir}/{subpath}")
    fs.create(f"{target_dir}/metadata", json.dumps({"id": str(uuid.uuid4())}).encode())
