"""Reconcile the commit log with a storage listing to find orphan and damaged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true
from tarn.functions.times import TimeSpec, timestamp_literal
from tarn.operators.joins import lookup_join
from tarn.operators.ordering import running_totals
from tarn.operators.relational import filter_equal
from tarn.plans.lineage import ADDED, DELETED, get_published_lineage
from tarn.sources.datasets import Inputs, read_dataset
from tarn.tables import Warehouse
from tarn.workspace import checkpoint

LAKE_PREFIX = "lake/"

# Running totals over a table's snapshot ages are computed in blocks of at most 2**20.
_BLOCK_BITS = 20


def orphan_file_report(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    older_than: TimeSpec = "2022-03-25",
) -> DataFrame:
    """Save and return the stored files that no commit ever added, matched to tables by path.

    A file is ``removable`` if it is under a table's directory and older than the cutoff, since a
    newer file may belong to an in-progress write. Nothing is deleted.
    """
    added = filter_equal(read_dataset(spark, inputs, "commit_files"), "status", ADDED)
    storage_files = read_dataset(spark, inputs, "storage_files").drop("entry_id")
    orphans = checkpoint(
        storage_files.join(
            added.select("file_path").distinct(), "file_path", "left_anti"
        )
    )
    file_tables = _match_files_to_tables(
        orphans, read_dataset(spark, inputs, "table_commits")
    )
    is_removable = F.isnotnull("table_name") & is_true(
        F.col("modified_at") < timestamp_literal(older_than)
    )
    report = orphans.join(file_tables, "file_path", "left").withColumn(
        "removable", is_removable
    )
    return (warehouse or Warehouse(spark)).save_table("ops.orphan_files", report).read()


def table_recovery_points(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count each published table's damaged files and find its latest intact version.

    Damaged files (missing or with a size mismatch) in the published versions are saved to a table.
    """
    names = ("table_commits", "ref_moves", "commit_files", "storage_files")
    commits, ref_moves, entries, storage_files = (
        read_dataset(spark, inputs, name) for name in names
    )
    lineage = checkpoint(
        get_published_lineage(commits, ref_moves).select(
            "table_name", "snapshot_id", "age"
        )
    )
    damaged = checkpoint(_find_damaged_files(entries, storage_files, lineage))

    damaged_at_head = damaged.where(F.col("live_from") == 0).drop("age", "live_from")
    report = (
        (warehouse or Warehouse(spark))
        .save_table("ops.damaged_files", damaged_at_head)
        .read()
    )
    totals = report.groupBy("table_name").agg(
        F.count("*").alias("damaged_files"),
        F.sum("record_count").alias("damaged_records"),
    )
    heads = lineage.where(F.col("age") == 0).selectExpr(
        "table_name", "snapshot_id AS head_id"
    )
    intact = lineage.join(
        _find_latest_intact_age(heads, damaged), ["table_name", "age"]
    )
    intact = intact.selectExpr(
        "table_name", "snapshot_id AS restore_id", "int(age) AS steps_back"
    )
    return (
        heads.join(totals, "table_name", "left")
        .fillna(0)
        .join(intact, "table_name", "left")
    )


def _match_files_to_tables(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Match files to tables by longest directory prefix, joining on it to avoid a cross join."""
    folder = F.concat(F.lit(LAKE_PREFIX), F.translate("table_name", ".", "/")).alias(
        "folder"
    )
    tables = commits.groupBy(folder).agg(F.min("table_name").alias("table_name"))
    depths = F.explode(F.sequence(F.lit(0), F.regexp_count("file_path", F.lit("/"))))
    prefixes = files.select("file_path", depths.alias("depth"))
    prefixes = prefixes.withColumn(
        "folder", F.expr("substring_index(file_path, '/', depth)")
    )
    matches = lookup_join(prefixes, tables, ["folder"]).groupBy("file_path")
    return matches.agg(F.max_by("table_name", "depth").alias("table_name"))


def _find_damaged_files(
    entries: DataFrame, storage_files: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return the lineage's damaged files, each live at ages ``live_from`` through ``age``."""
    published = checkpoint(
        lookup_join(
            _find_damaged_file_entries(entries, storage_files), lineage, ["snapshot_id"]
        )
    )
    file_keys = ["table_name", "file_path"]
    deletions = filter_equal(published, "status", DELETED).groupBy(file_keys)
    deletions = deletions.agg((F.max("age") + 1).alias("live_from"))
    return (
        lookup_join(
            filter_equal(published, "status", ADDED), deletions, file_keys, "left"
        )
        .fillna({"live_from": 0})
        .where(F.col("live_from") <= F.col("age"))
        .select(
            *file_keys,
            "snapshot_id",
            "record_count",
            "file_bytes",
            "stored_bytes",
            "age",
            "live_from",
        )
    )


def _find_damaged_file_entries(
    entries: DataFrame, storage_files: DataFrame
) -> DataFrame:
    """Return add entries for missing or wrong-size files, and delete entries for their paths."""
    entries = entries.select(
        "snapshot_id", "file_path", "status", "record_count", "file_bytes"
    )
    stored_sizes = storage_files.selectExpr(
        "file_path", "file_bytes AS stored_bytes", "entry_id IS NOT NULL AS is_listed"
    )
    added = lookup_join(
        filter_equal(entries, "status", ADDED), stored_sizes, ["file_path"], "left"
    )
    is_damaged = ~is_true(F.col("is_listed")) | (
        F.col("stored_bytes") != F.col("file_bytes")
    )
    damaged = checkpoint(added.where(is_damaged).drop("is_listed"))
    damaged_paths = damaged.select("file_path").distinct()
    deleted = filter_equal(entries, "status", DELETED).drop(
        "record_count", "file_bytes"
    )
    deleted = lookup_join(deleted, damaged_paths, ["file_path"], "left_semi")
    # Checkpoint to avoid recomputing these joins when a shuffled lookup join samples its fact side.
    return checkpoint(damaged.unionByName(deleted, allowMissingColumns=True))


def _find_latest_intact_age(heads: DataFrame, damaged: DataFrame) -> DataFrame:
    """Find each table's lowest snapshot age where the running count of live damaged files is 0."""
    endpoints = F.stack(F.lit(2), "live_from", F.lit(1), F.col("age") + 1, F.lit(-1))
    events = damaged.select("table_name", endpoints.alias("age", "opens"))
    events = events.union(heads.select("table_name", F.lit(0), F.lit(0)))
    deltas = events.groupBy("table_name", "age").agg(F.sum("opens").alias("opens"))
    block = F.shiftright("age", _BLOCK_BITS)
    counts = running_totals(
        deltas, ["table_name"], ["age"], {"n_live": F.col("opens")}, block
    )
    return (
        counts.where(F.col("n_live") == 0)
        .groupBy("table_name")
        .agg(F.min("age").alias("age"))
    )
