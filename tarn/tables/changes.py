"""Row-level operations. Each rewrites only the affected files and commits one new version."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true
from tarn.operators.joins import Lookup, join_null_safe
from tarn.operators.relational import last_per_key, union_all
from tarn.tables import columns
from tarn.tables.data import ORIGIN_COLUMN
from tarn.tables.layout import Scope, TimeRange
from tarn.tables.loading import append, overwrite
from tarn.tables.log import Load
from tarn.tables.table import Table

# A Column or a SQL expression string.
Expression = Column | str
FilesByLoad = dict[Load, set[str]]

REVISION_COLUMN = "revision"
# Maximum number of appended revision loads before they are compacted.
MAX_REVISION_LOADS = 256

_FILE_KEY_COLUMNS = [f"{ORIGIN_COLUMN}.load", f"{ORIGIN_COLUMN}.file_path"]


def update_rows(
    table: Table, assignments: Mapping[str, Expression], where: Expression | None = None
) -> int:
    """Update rows matching ``where``, or all rows if omitted. Assignments see pre-update values."""
    condition = F.lit(True) if where is None else _parse_expression(where)
    updates = {}
    for name, value in assignments.items():
        field = columns.find_field(table.schema.toNullable(), name)
        new_value = _parse_expression(value).cast(field.dataType)
        updates[field.name] = F.when(condition, new_value).otherwise(
            columns.quoted_col(field.name)
        )
    files = (
        table.selection()
        if where is None
        else collect_source_files(table, table.scan().where(where))
    )
    updated = table.scan(files=files).drop(ORIGIN_COLUMN).withColumns(updates)
    return table.commit("overwrite", [table.write(updated)], files)


def delete_rows(table: Table, where: Expression) -> int:
    """Delete rows matching ``where``. Rows for which it evaluates to null are kept."""
    return _delete(table, _parse_expression(where), table.scan(), {})


def delete_time_range(table: Table, time_range: TimeRange) -> int:
    """Delete rows in a time range. Fully covered partitions are dropped without being read."""
    covered_listings = []
    for layout, listing in table.data.listings(table.selection()).items():
        fields = table.fields_on(time_range.column, layout)
        is_covered = (
            time_range.covered_partitions(fields[0]) if fields else F.lit(False)
        )
        covered_listings.append(listing.where(is_covered).select(ORIGIN_COLUMN))
    files_to_drop = collect_source_files(table, union_all(covered_listings))
    remaining_files = table.files_outside(table.selection(), files_to_drop)
    return _delete(
        table,
        time_range.rows(),
        table.scan(time_range, files=remaining_files),
        files_to_drop,
    )


def rewrite_matching_files(
    table: Table,
    source: Lookup,
    transform: Callable[[DataFrame], DataFrame],
    *scopes: Scope,
) -> int:
    """Rewrite the files containing any key in ``source``, applying ``transform`` to all their rows.

    ``transform`` may update, delete and insert rows. ``scopes`` are used for partition pruning
    and must cover every matching row.
    """
    matches = source.join(
        table.scan(*scopes).select(*source.keys, _source_file_column()), "left_semi"
    )
    files = collect_source_files(table, matches)
    transformed = transform(table.scan(files=files).drop(ORIGIN_COLUMN))
    return table.commit("overwrite", [table.write(transformed)], files)


def delete_keys(table: Table, keys: Lookup) -> int:
    """Delete rows matching any of ``keys``."""
    return rewrite_matching_files(table, keys, lambda df: keys.join(df, "left_anti"))


def replace_keys(
    table: Table, keys: Lookup, new_rows: DataFrame, *scopes: Scope
) -> int:
    """Delete rows matching any of ``keys`` and insert ``new_rows``."""
    new_rows = columns.align_by_name(new_rows, table.schema)
    if table.head is None:
        return table.commit("overwrite", [table.write(new_rows)])
    return rewrite_matching_files(
        table, keys, lambda df: keys.join(df, "left_anti").union(new_rows), *scopes
    )


def upsert(table: Table, df: DataFrame, keys: Sequence[str], *scopes: Scope) -> int:
    """Insert ``df``, replacing all existing rows with matching keys. Keys must be unique in ``df``."""
    source = Lookup(df, keys)
    return replace_keys(table, source, source.rows, *scopes)


def append_revisions(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert into a table with a ``revision`` column by appending rows (merge-on-read).

    Superseded rows remain until the appended rows outnumber those in the oldest load. Only then is
    the table rewritten, so the amortized cost per changed row is constant. Until then,
    ``read_latest`` filters out the superseded rows.
    """
    append(
        table,
        df.withColumn(REVISION_COLUMN, F.lit(table.log.n_versions)).hint("rebalance"),
    )
    *delta_loads, base_load = list(table.log.contents(table.head)) or [None]
    if delta_loads and sum(load.n_rows for load in delta_loads) > base_load.n_rows:
        overwrite(table, last_per_key(table.read(), keys, [REVISION_COLUMN]))
    elif len(delta_loads) >= MAX_REVISION_LOADS:
        files = {
            load: names
            for load, names in table.selection().items()
            if load != base_load
        }
        merged = last_per_key(
            table.scan(files=files).drop(ORIGIN_COLUMN), keys, [REVISION_COLUMN]
        )
        table.commit("overwrite", [table.write(merged)], files)


def read_latest(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision per key from a table written by ``append_revisions``."""
    return last_per_key(table.read(), keys, [REVISION_COLUMN]).drop(REVISION_COLUMN)


def insert_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> int:
    """Append rows whose keys are not yet in the table. Keys must be unique in ``df``."""
    existing_keys = table.read().select(*keys).distinct()
    return append(table, join_null_safe(df, existing_keys, keys, "left_anti"))


def collect_source_files(table: Table, df: DataFrame) -> FilesByLoad:
    """Return the source files of scanned rows, collecting only one path per file to the driver."""
    return to_file_selection(table, df.select(_FILE_KEY_COLUMNS).distinct())


def to_file_selection(table: Table, files: DataFrame) -> FilesByLoad:
    """Convert ``load`` and ``file_path`` rows from the head version into a file selection."""
    loads_by_name = {load.name: load for load in table.log.contents(table.head)}
    selection: FilesByLoad = {}
    for load_name, path in files.select("load", "file_path").collect():
        selection.setdefault(loads_by_name[load_name], set()).add(
            path.rpartition(f"={load_name}/")[2]
        )
    return selection


def _source_file_column() -> Column:
    """Return the origin struct with only the load and file path, to reduce shuffle size."""
    return F.struct(*_FILE_KEY_COLUMNS).alias(ORIGIN_COLUMN)


def _parse_expression(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def _delete(
    table: Table, where: Column, candidates: DataFrame, files_to_drop: FilesByLoad
) -> int:
    files = collect_source_files(table, candidates.where(where))
    retained_rows = table.scan(files=files).drop(ORIGIN_COLUMN).where(~is_true(where))
    new_loads = [table.write(retained_rows)] if files else []
    for load, names in files_to_drop.items():
        files.setdefault(load, set()).update(names)
    return table.commit("delete", new_loads, files)
