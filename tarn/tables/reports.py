"""Table metadata reports: columns, versions, history, branches, loads, partitions and files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from tarn.operators.relational import bag_difference, register_temp_view
from tarn.operators.statistics import count_nan, is_floating
from tarn.sources.files import create_dataframe
from tarn.tables.columns import COMMENT_KEY, quoted_col
from tarn.tables.data import ORIGIN_COLUMN
from tarn.tables.layout import Scope
from tarn.tables.log import EXPIRED
from tarn.tables.retention import expired_versions, expiry_runs, freed_paths
from tarn.tables.table import Table

_PARTITION_COLUMNS = ["partition", "time_unit", "partition_start"]
_FILE_COLUMNS = ["file_path", "file_bytes", "load", *_PARTITION_COLUMNS]


def create_views(table: Table, name: str) -> None:
    """Register the current snapshot as temp view ``name`` and its reports as ``name_<report>``."""
    register_temp_view(name, table.read())
    for suffix, build_report in {
        "columns": describe_table,
        "versions": versions_report,
        "history": history_report,
        "branches": branches_report,
        "loads": loads_report,
        "partitions": partitions_report,
        "files": files_report,
        "expiry_runs": expiry_runs,
        "expired_versions": expired_versions,
        "freed_paths": freed_paths,
    }.items():
        register_temp_view(f"{name}_{suffix}", build_report(table))


def describe_table(table: Table) -> DataFrame:
    """Return each column's position, name, type, nullability, comment and current partitioning."""
    rows = [
        (
            position,
            field.name,
            field.dataType.simpleString(),
            not field.nullable,
            field.metadata.get(COMMENT_KEY),
            [
                part_field.unit
                for part_field in table.fields_on(field.name, table.log.layout)
            ],
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    return create_dataframe(
        table.spark,
        rows,
        "position int, column_name string, data_type string, required boolean, comment string,"
        " partitioned_by array<string>",
    )


def versions_report(table: Table) -> DataFrame:
    """List retained versions, including staged ones, with their summary and written row count."""
    rows = [
        (
            v.id,
            v.parent,
            v.committed_at,
            v.operation,
            v.summary,
            sum(load.n_rows for load in v.added),
        )
        for v in table.log.kept_versions()
    ]
    return create_dataframe(
        table.spark,
        rows,
        "version int, parent_version int, committed_at timestamp, operation string,"
        " summary map<string,string>, written_rows bigint",
    )


def history_report(table: Table) -> DataFrame:
    """List each time a retained version became current, and whether the head descends from it."""
    log = table.log
    ancestors = {version.id for version in log.lineage(table.head)}
    rows = [
        (
            entry,
            made_current_at,
            version,
            log.versions[version].parent,
            version in ancestors,
        )
        for branch, entry, version, made_current_at in log.moves
        if branch == table.branch
    ]
    return create_dataframe(
        table.spark,
        rows,
        "entry int, made_current_at timestamp, version int, parent_version int,"
        " is_current_ancestor boolean",
    )


def branches_report(table: Table) -> DataFrame:
    """List each branch and its head version."""
    return create_dataframe(
        table.spark, table.log.branches.items(), "branch string, version int"
    )


def loads_report(table: Table, files: DataFrame | None = None) -> DataFrame:
    """List the head's loads with their live file totals and the retained version that added each.

    Pass an existing file report as ``files`` to avoid listing the files again.
    """
    files = table.files() if files is None else files
    rows = [
        (load.name, None if version.operation == EXPIRED else version.id, load.n_rows)
        for version in table.log.lineage(table.head)
        for load in version.added
    ]
    loads_df = create_dataframe(
        table.spark, rows, "load string, added_in int, written_rows bigint"
    )
    aggregations = [F.count("*").alias("n_files"), F.sum("file_bytes").alias("n_bytes")]
    return loads_df.join(files.groupBy("load").agg(*aggregations), "load")


def partitions_report(table: Table, version: int | None = None) -> DataFrame:
    """Return row, file and byte counts per non-empty partition without reading data columns."""
    is_first_row = F.col("row_index") == 0
    return (
        table.scan(files=table.selection(version))
        .select(f"{ORIGIN_COLUMN}.*")
        .groupBy(_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_first_row).alias("n_files"),
            F.sum(F.when(is_first_row, F.col("file_bytes"))).alias("n_bytes"),
        )
    )


def summarize_partitions(files: DataFrame) -> DataFrame:
    """Aggregate a file report into a partition report without rescanning the table."""
    return files.groupBy(_PARTITION_COLUMNS).agg(
        F.sum("record_count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_bytes").alias("n_bytes"),
    )


def files_report(table: Table) -> DataFrame:
    """Return each data file's path, format, size, row count and per-column ``statistics``.

    The statistics are ``null_count``, ``nan_count`` and, for atomic types, ``lower_bound`` and
    ``upper_bound``. The bounds exclude nulls and NaN.
    """
    statistics = F.struct(*[_column_statistics(field) for field in table.schema])
    return (
        table.scan()
        .groupBy(*_origin_columns(), F.lit("parquet").alias("file_format"))
        .agg(F.count("*").alias("record_count"), statistics.alias("statistics"))
    )


def find_matching_files(
    table: Table, *scopes: Scope, where: Column | None = None
) -> DataFrame:
    """Return files with rows matching ``scopes`` and ``where``, and the match count per file."""
    df = table.scan(*scopes)
    df = df if where is None else df.where(where)
    return df.groupBy(_origin_columns()).agg(F.count("*").alias("n_matches"))


def find_orphan_files(table: Table) -> DataFrame:
    """Return files that no retained version references, for cleanup by storage tools.

    Orphans come from failed writes and from expiring versions written by an earlier run. Files
    from in-progress writes also appear in the result.
    """
    referenced_df = table.files(table.data.select(table.log.used_by()))
    return table.data.stored_files().join(referenced_df, "file_path", "left_anti")


def diff_versions(table: Table, old_version: int | None, new_version: int) -> DataFrame:
    """Return distinct rows whose count differs between two versions, with the delta in ``change``.

    Files shared by both versions are skipped. An ``old_version`` of ``None`` means an empty table.
    """
    old_files = {} if old_version is None else table.selection(old_version)
    new_files = table.selection(new_version)
    before_df, after_df = (
        table.scan(files=table.files_outside(selection, excluded)).drop(ORIGIN_COLUMN)
        for selection, excluded in ((old_files, new_files), (new_files, old_files))
    )
    diff_df = bag_difference(before_df, after_df, ("_before", "_after"))
    return diff_df.select(
        *before_df.columns, (F.col("_after") - F.col("_before")).alias("change")
    )


def _origin_columns() -> list[Column]:
    return [F.col(ORIGIN_COLUMN)[name].alias(name) for name in _FILE_COLUMNS]


def _column_statistics(field: StructField) -> Column:
    value = quoted_col(field.name)
    stats = [
        F.count_if(value.isNull()).alias("null_count"),
        count_nan(field).alias("nan_count"),
    ]
    if isinstance(field.dataType, AtomicType):
        non_nan = F.when(~F.isnan(value), value) if is_floating(field) else value
        stats += [
            F.min(non_nan).alias("lower_bound"),
            F.max(non_nan).alias("upper_bound"),
        ]
    return F.struct(*stats).alias(field.name)
