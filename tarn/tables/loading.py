"""Table load operations. Each commits one version per batch and returns its id."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import SchemaMismatchError
from tarn.session import run_concurrently
from tarn.sources.files import (
    create_dataframe,
    read_parquet,
    estimate_parquet_row_bytes,
)
from tarn.tables import columns
from tarn.tables.data import ORIGIN_COLUMN, write_settings
from tarn.tables.log import Load
from tarn.tables.table import Table

# Files that exceed the target size by more than this factor are split.
OVERSIZE_FACTOR = 1.5


def append(table: Table, rows: DataFrame, target_file_bytes: int | None = None) -> int:
    """Append a batch, matching columns by name, with an optional target file size."""
    if target_file_bytes is None:
        return table.commit("append", [table.write(rows)])
    return table.commit(
        "append", write_with_target_size(table, rows, target_file_bytes)
    )


def append_batches(table: Table, batches: Iterable[DataFrame]) -> list[int]:
    """Append batches in order, one version each. If any write fails, nothing is committed."""
    with write_settings(table.spark, bool(table.log.layout)):
        loads = run_concurrently(table.spark, table.write, batches)
    return [table.commit("append", [load]) for load in loads]


def append_by_column_value(
    table: Table, rows: DataFrame, column: str
) -> dict[str, int]:
    """Append one version per value of a string column, in ascending order, from a single write."""
    loads = table.write_split(rows, column)
    return {value: table.commit("append", [load]) for value, load in loads.items()}


def insert_by_position(
    table: Table, rows: DataFrame, target_file_bytes: int | None = None
) -> int:
    """Append a batch, matching columns by position instead of by name."""
    return append(
        table, columns.align_by_position(rows, table.schema), target_file_bytes
    )


def insert_values(table: Table, rows: Iterable[Sequence]) -> int:
    """Append literal rows whose values follow the table's column order."""
    return append(table, create_dataframe(table.spark, rows, table.schema).coalesce(1))


def append_validated(table: Table, rows: DataFrame, quarantine: Table) -> int:
    """Append rows that satisfy the table's NOT NULL constraints and quarantine the rest.

    The quarantine table has the same columns, all nullable, plus a ``reason`` column.
    """
    aligned_df = columns.align_by_name(rows, table.schema)
    reason = columns.first_constraint_violation(table.schema)
    append(
        quarantine, aligned_df.where(reason.isNotNull()).withColumn("reason", reason)
    )
    return append(table, aligned_df.where(reason.isNull()))


def append_files(table: Table, *paths: str) -> int:
    """Copy rows from external Parquet files into the table."""
    return append(table, read_parquet(table.spark, *paths))


def commit_staged_files(table: Table, load: Load) -> int:
    """Commit files staged by ``Table.write`` as is, if they still match the table schema."""
    if load.n_rows:
        staged_df = table.spark.read.parquet(
            table.data.folder(load.name), mergeSchema=True, recursiveFileLookup=True
        )
        expected = {
            (f.name, f.dataType.simpleString())
            for f in columns.physical_schema(table.schema)
        }
        if mismatched := set(staged_df.dtypes) - expected:
            raise SchemaMismatchError(
                f"{table.name} has no columns {sorted(mismatched)}"
            )
    return table.commit("append", [load])


def overwrite(table: Table, rows: DataFrame) -> int:
    """Atomically replace all rows. Earlier versions stay readable."""
    return table.commit("overwrite", [table.write(rows)], _select_all_files(table))


def truncate(table: Table) -> int:
    """Remove all rows, keeping the schema and the partitioning."""
    return table.commit("delete", dropped=_select_all_files(table))


def truncate_and_reload(table: Table, loads: Sequence[Load]) -> list[int]:
    """Truncate the table and append previously written loads, one version each."""
    truncate(table)
    return [table.commit("append", [load]) for load in loads]


def write_with_target_size(
    table: Table, rows: DataFrame, target_file_bytes: int
) -> list[Load]:
    """Write rows to files of roughly the target size, without an extra shuffle.

    The row limit per file is estimated from the mean row size in the input files. Output files are
    then measured and split if oversized, which covers much wider rows and non-file sources.
    """
    row_bytes = estimate_parquet_row_bytes(rows)
    loads = []
    max_rows = max(int(target_file_bytes / row_bytes), 1) if row_bytes else None
    load = table.write(rows, max_rows)
    while max_rows != 1 and (
        oversized := _find_oversized_files(
            table, load, OVERSIZE_FACTOR * target_file_bytes
        )
    ):
        rows = table.scan(files={load: oversized}).drop(ORIGIN_COLUMN)
        max_rows = max(target_file_bytes * rows.count() // sum(oversized.values()), 1)
        split_load = table.write(rows, max_rows, shuffle=False)
        table.data.remove(load, oversized)
        loads.append(load._replace(n_rows=load.n_rows - split_load.n_rows))
        load = split_load
    return [*loads, load]


def _find_oversized_files(table: Table, load: Load, max_bytes: float) -> dict[str, int]:
    oversized_df = table.files({load: None}).where(F.col("file_bytes") > max_bytes)
    relative_path = F.substring_index("file_path", f"={load.name}/", -1)
    return dict(oversized_df.select(relative_path, "file_bytes").collect())


def _select_all_files(table: Table) -> dict[Load, None]:
    return dict.fromkeys(table.log.contents(table.head))
