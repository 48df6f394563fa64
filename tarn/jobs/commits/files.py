"""Data file reports and maintenance plans for every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.times import DAY, TimeSpec, period_index
from tarn.operators.joins import lookup_join
from tarn.plans.compaction import TARGET_FILE_BYTES, plan_compaction
from tarn.plans.expiry import plan_expiry
from tarn.plans.lineage import get_published_entries
from tarn.sources.datasets import Inputs, read_dataset
from tarn.tables import Warehouse
from tarn.workspace import checkpoint

PARTITION_KEYS = ["table_name", "partition_value"]


def live_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the data files that make up each table's published version."""
    return (
        get_published_entries(*_read_commit_log(spark, inputs))
        .where("is_live")
        .select(
            "table_name",
            F.col("snapshot_id").alias("added_in"),
            "file_path",
            "partition_value",
            "record_count",
            "file_bytes",
            "min_time",
            "max_time",
        )
    )


def partition_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the size of each published partition and its share of the table's records."""
    partitions = checkpoint(
        live_files(spark, inputs)
        .groupBy(PARTITION_KEYS)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("record_count").alias("n_records"),
            F.sum("file_bytes").alias("n_bytes"),
            F.min("min_time").alias("min_time"),
            F.max("max_time").alias("max_time"),
        )
    )
    table_totals = partitions.groupBy("table_name").agg(
        F.sum("n_records").alias("table_records")
    )
    share = F.try_divide("n_records", "table_records").alias("record_share")
    return lookup_join(partitions, table_totals, ["table_name"]).select(
        *partitions.columns, share
    )


def load_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report file and record counts for each commit with live files in the published version."""
    return (
        get_published_entries(*_read_commit_log(spark, inputs))
        .groupBy(
            "table_name",
            "snapshot_id",
            "operation",
            F.col("age").cast("int").alias("age"),
        )
        .agg(
            F.count("*").alias("added_files"),
            F.count_if("is_live").alias("live_files"),
            F.sum(F.when(F.col("is_live"), F.col("record_count"))).alias(
                "live_records"
            ),
        )
        .where(F.col("live_files") > 0)
    )


def file_skipping_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how well each table's min/max time bounds let a single-day query skip files.

    ``read_share`` is the fraction of the table's bytes that such a query scans, averaged over the
    ``n_days`` in the table's time range. Files without bounds are always scanned. A value far
    above ``1 / n_days`` suggests sorting or partitioning the table by time.
    """
    min_day, max_day = (period_index(bound, DAY) for bound in ("min_time", "max_time"))
    span_days = F.when(min_day <= max_day, max_day - min_day + 1)
    n_bytes = F.col("file_bytes").cast("double")
    n_days = (
        F.max(F.when(span_days > 0, max_day))
        - F.min(F.when(span_days > 0, min_day))
        + 1
    )
    unbounded_bytes = F.sum(F.when(span_days.isNull(), n_bytes).otherwise(0))
    avg_bytes_scanned = unbounded_bytes + F.zeroifnull(
        F.sum(n_bytes * span_days) / n_days
    )
    return (
        live_files(spark, inputs)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(span_days.isNull()).alias("unbounded_files"),
            n_days.alias("n_days"),
            F.try_divide(avg_bytes_scanned, F.sum(n_bytes)).alias("read_share"),
        )
    )


def compaction_plan(
    spark: SparkSession, inputs: Inputs, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find the published partitions that would benefit from small-file compaction."""
    return plan_compaction(live_files(spark, inputs), PARTITION_KEYS, target_file_bytes)


def expiry_plan(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    keep_since: TimeSpec = "2022-03-25",
    retain_last: int = 1,
) -> DataFrame:
    """Save the versions to expire and the paths this would free, and return totals per table."""
    warehouse = warehouse or Warehouse(spark)
    plan = plan_expiry(*_read_commit_log(spark, inputs), keep_since, retain_last)
    is_kept = F.col("is_kept")
    is_used = F.col("is_used")
    warehouse.save_table(
        "ops.expired_versions", plan.versions.where(~is_kept).drop("is_kept")
    )
    warehouse.save_table("ops.freed_paths", plan.paths.where(~is_used).drop("is_used"))
    return (
        plan.versions.unionByName(plan.paths, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count_if(is_kept).alias("kept_versions"),
            F.count_if(~is_kept).alias("expired_versions"),
            F.count_if(is_used).alias("kept_files"),
            F.count_if(~is_used).alias("freed_files"),
            F.sum(F.when(~is_used, F.col("file_bytes")).otherwise(0)).alias(
                "freed_bytes"
            ),
        )
    )


def _read_commit_log(spark: SparkSession, inputs: Inputs) -> list[DataFrame]:
    names = ("table_commits", "commit_files", "ref_moves")
    return [read_dataset(spark, inputs, name) for name in names]
