"""Maintenance jobs for the click table: deduplication, cleanup, partitioning and skew detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.relational import bag_difference, count_by, first_per_key
from tarn.operators.sketches import find_frequent_values
from tarn.sources.clicks import CLICK_KEY_COLUMNS
from tarn.sources.datasets import Inputs, read_dataset
from tarn.tables import Warehouse
from tarn.tables.changes import delete_rows, update_rows
from tarn.tables.exports import DEFAULT_WRITERS, write_distributed
from tarn.tables.publishing import create_branch
from tarn.workspace import new_folder


def click_dedupe(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate clicks by key, recording each key's original row count in ``n_copies``.

    When duplicates differ in their non-key columns, keep the row that sorts first by those columns.
    """
    clicks = read_dataset(spark, inputs, "click_history")
    order_cols = ["site_id", "url", "on_site_seconds", "viewed_percent"]
    return first_per_key(clicks, CLICK_KEY_COLUMNS, order_cols, n_copies=F.count("*"))


def click_branch_diff(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a cleanup on a branch and return the rows whose counts differ from main.

    The cleanup deletes clicks with a null or empty ``user_id`` and sets ``viewed_percent`` values
    outside [0, 100] to null.
    """
    warehouse = warehouse or Warehouse(spark)
    history = read_dataset(spark, inputs, "click_history")
    table = warehouse.save_table("web.cleanup_clicks", history)
    branch = create_branch(table, "cleanup")
    delete_rows(branch, F.col("user_id").isNull() | (F.col("user_id") == ""))
    update_rows(
        branch,
        {"viewed_percent": F.lit(None)},
        ~F.col("viewed_percent").between(0, 100),
    )
    return bag_difference(table.read(), branch.read(), ("n_main", "n_branch"))


def click_distributed_write(
    spark: SparkSession,
    inputs: Inputs,
    folder: str | None = None,
    keys: Sequence[str] = ("user_id",),
    n_writers: int = DEFAULT_WRITERS,
) -> DataFrame:
    """Partition clicks across writers by key and count the rows written per key and writer."""
    clicks = read_dataset(spark, inputs, "click_history")
    written = write_distributed(
        clicks, folder or new_folder(spark, "clicks"), keys, n_writers
    )
    return count_by(written, *keys, "writer", name="n_clicks")


def approx_hot_keys(
    spark: SparkSession, inputs: Inputs, min_share: float = 0.002
) -> DataFrame:
    """Find user IDs and URLs frequent enough to skew a write or a join."""
    clicks = read_dataset(spark, inputs, "click_history")
    key_values = clicks.unpivot([], ["user_id", "url"], "column_name", "key_value")
    return find_frequent_values(key_values, "column_name", "key_value", min_share)
