"""Tests for staging, branches, rollback, compaction and version expiration."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarn.errors import ConcurrentWriteError
from tarn.tables import Warehouse, by_value, data, reports
from tarn.tables.changes import delete_rows
from tarn.tables.loading import append, insert_values
from tarn.tables.migration import change_partitioning
from tarn.tables.upkeep import compact_files, merge_small_files, rewrite_layout
from tests.comparing import assert_same_rows, ids


@pytest.fixture
def table(spark, warehouse):
    """Create a single-version table with IDs 0 to 3 split across two files."""
    return warehouse.save_table("lab.numbers", spark.range(0, 4, numPartitions=2))


def history_versions(table):
    return [
        row.version for row in reports.history_report(table).orderBy("entry").collect()
    ]


def test_compaction_allows_concurrent_appends_but_conflicts_with_deletes(
    spark, warehouse, table
):
    def prepare_concurrent_compaction():
        other_handle = Warehouse(spark, warehouse.root).table(table.name)
        return other_handle, merge_small_files(other_handle)

    other_handle, compaction = prepare_concurrent_compaction()
    insert_values(table, [(4,)])
    compaction.commit(other_handle)
    assert (ids(warehouse.table(table.name).read()), table.files().count()) == (
        [0, 1, 2, 3, 4],
        2,
    )

    other_handle, compaction = prepare_concurrent_compaction()
    delete_rows(table, F.col("id") == 4)
    with pytest.raises(ConcurrentWriteError):
        compaction.commit(other_handle)
    assert ids(warehouse.table(table.name).read()) == [0, 1, 2, 3]


def test_compaction_and_layout_rewrite_operate_per_partition(spark, warehouse):
    df = spark.range(30).withColumn(
        "part", F.when(F.col("id") % 3 > 0, F.col("id") % 3)
    )
    table = warehouse.save_table("lab.parts", df)
    change_partitioning(table, add=[by_value("part")])
    append(table, df.where("part IS DISTINCT FROM 1"))
    assert rewrite_layout(table) == 3 and rewrite_layout(table) is None
    compact_files(table)
    partitions_df = reports.partitions_report(table).select("n_rows", "n_files")
    assert_same_rows(partitions_df, [(20, 1), (10, 1), (20, 1)])
