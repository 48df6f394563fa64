"""Writes in which it matters which rows share a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import lookup_join
from tarn.operators.ordering import Order, running_totals
from tarn.tables.data import ORIGIN_COLUMN
from tarn.tables.loading import overwrite
from tarn.tables.retention import expire_versions
from tarn.tables.table import Table

DEFAULT_WRITERS = 2


def export_sorted(table: Table, rows: DataFrame, order: Order) -> str | None:
    """Replace the table's rows by one folder whose files, by name, hold them in total order.

    Returns that folder, or ``None`` without rows. The earlier export is freed once the new one is
    complete.
    """
    overwrite(table, rows.orderBy(*order))
    expire_versions(table)
    return latest_export_folder(table)


def latest_export_folder(table: Table) -> str | None:
    """The folder of the latest export, or ``None`` if it had no rows."""
    return next(
        (table.data.folder(load.name) for load in table.log.contents(table.head)), None
    )


def read_in_file_order(table: Table) -> DataFrame:
    """Read an export with each row's ``file_number`` and overall ``position``, both from 1.

    A position is the row's index in its file plus the rows of earlier files, so nothing is sorted.
    """
    rows = table.scan().withColumn("_file", F.col(f"{ORIGIN_COLUMN}.file_path"))
    totals = {"file_number": F.lit(1), "_through": F.col("count")}
    files = running_totals(rows.groupBy("_file").count(), [], ["_file"], totals).select(
        "_file",
        F.col("file_number").cast("int"),
        (F.col("_through") - F.col("count")).alias("_before"),
    )
    return (
        lookup_join(rows, files, ["_file"])
        .withColumn(
            "position", F.col("_before") + F.col(f"{ORIGIN_COLUMN}.row_index") + 1
        )
        .drop(ORIGIN_COLUMN, "_file", "_before")
    )


def writer_id_for(keys: Sequence[str], n_writers: int) -> Column:
    """The writer, from 0, that a row's keys belong to. It is the same on every run."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_writers)).cast("int")


def write_distributed(
    rows: DataFrame, folder: str, keys: Sequence[str], n_writers: int = DEFAULT_WRITERS
) -> DataFrame:
    """Write each key's rows below one ``writer=<n>`` folder, and read them back with ``writer``.

    A writer is a folder and not a task, so two writers do not mean two busy cores, and a key
    with a third of the rows is written by as many tasks as read it.
    """
    assigned = rows.withColumn("writer", writer_id_for(keys, n_writers))
    assigned.write.partitionBy("writer").parquet(folder)
    return rows.sparkSession.read.schema(assigned.schema).parquet(folder)
