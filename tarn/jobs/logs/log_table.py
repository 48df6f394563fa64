"""The validated log table, partitioned by hour and level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.files import create_dataframe
from tarn.sources.schemas import LOG, TEXT
from tarn.tables import OneOf, Table, Warehouse, by_hour, by_value
from tarn.tables.data import ORIGIN_COLUMN
from tarn.tables.loading import append_validated
from tarn.tables.reports import find_matching_files

LOGS_TABLE = "ops.logs"
REJECTS_TABLE = "ops.logs_rejects"
MATCHING_FILES_TABLE = "ops.logs_matching_files"


def log_validated_load(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    extra_rows: Sequence[Sequence] = (),
) -> DataFrame:
    """Load the logs and any literal ``extra_rows`` into a new table and return its rows."""
    logs = read_dataset(spark, inputs, "app_logs")
    if extra_rows:
        logs = logs.union(create_dataframe(spark, extra_rows, LOG))
    return load_logs(warehouse or Warehouse(spark), logs).read()


def log_level_scan(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    level: str = "error",
    columns: Sequence[str] = ("event_time", "message", "call_stack"),
) -> DataFrame:
    """Load the logs and return one level's rows with their hour partition and data file path.

    Files for other levels are pruned. The list of matching files is saved to a separate table.
    """
    warehouse = warehouse or Warehouse(spark)
    table = load_logs(warehouse, read_dataset(spark, inputs, "app_logs"))
    level_filter = OneOf("level", [level])
    warehouse.save_table(MATCHING_FILES_TABLE, find_matching_files(table, level_filter))
    return table.scan(level_filter).select(
        F.col(f"{ORIGIN_COLUMN}.partition_start").alias("hour_start"),
        *columns,
        f"{ORIGIN_COLUMN}.file_path",
    )


def load_logs(warehouse: Warehouse, logs: DataFrame) -> Table:
    """Replace the log table. Rows without a level, time or message, or with a null stack frame,
    are quarantined with a rejection reason.
    """
    table = warehouse.replace_table(
        LOGS_TABLE, LOG, [by_hour("event_time"), by_value("level")]
    )
    quarantine = warehouse.replace_table(
        REJECTS_TABLE, LOG.toNullable().add("reason", TEXT)
    )
    append_validated(table, logs, quarantine)
    return table
