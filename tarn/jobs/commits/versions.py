"""Reports on the versions and branches of every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true
from tarn.functions.text import map_lookup
from tarn.functions.times import (
    DAY,
    TimeSpec,
    timestamp_literal,
    period_index,
    time_bucket,
)
from tarn.operators.joins import lookup_join
from tarn.operators.ordering import with_row_number
from tarn.operators.relational import (
    distinct_values,
    filter_equal,
    filter_not_null,
    last_per_key,
    project,
)
from tarn.plans import lineage
from tarn.plans.lineage import ADDED, DELETED, MAIN_REF
from tarn.sources.datasets import Inputs, read_dataset

# Commit summary keys: a staged commit's audit id, and a cherry-picked commit's source audit id.
AUDIT_ID_KEY = "wap.id"
PUBLISHED_AUDIT_ID_KEY = "published-wap-id"


def commit_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every commit with its added and deleted file and record counts and its recency rank."""
    commits = project(
        read_dataset(spark, inputs, "table_commits"),
        "snapshot_id",
        "table_name",
        "committed_at",
        "operation",
        writer=map_lookup("summary", "writer"),
    )
    status = F.col("status")
    record_count = F.col("record_count")
    changes = (
        read_dataset(spark, inputs, "commit_files")
        .groupBy("snapshot_id")
        .agg(
            F.count_if(status == ADDED).alias("added_files"),
            F.count_if(status == DELETED).alias("deleted_files"),
            F.sum(F.when(status == ADDED, record_count)).alias("added_records"),
            F.sum(F.when(status == DELETED, record_count)).alias("deleted_records"),
        )
    )
    recency_order = [F.desc("committed_at"), F.desc("snapshot_id")]
    ranked = with_row_number(commits, ["table_name"], recency_order, "recency")
    return ranked.join(changes, "snapshot_id", "left").select(
        *commits.columns,
        *[F.zeroifnull(name).alias(name) for name in changes.columns[1:]],
        F.col("recency").cast("int"),
    )


def branch_heads(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each table's branches with their head commit and whether it matches main's."""
    ref_moves = read_dataset(spark, inputs, "ref_moves")
    commits = read_dataset(spark, inputs, "table_commits")
    main_heads = lineage.get_main_heads(ref_moves).withColumnRenamed(
        "snapshot_id", "main_id"
    )
    return (
        lookup_join(
            lineage.get_branch_heads(ref_moves), main_heads, ["table_name"], "left"
        )
        .join(
            commits.select("snapshot_id", "committed_at", "operation"),
            "snapshot_id",
            "left",
        )
        .select(
            "table_name",
            "ref_name",
            "snapshot_id",
            "moved_at",
            "committed_at",
            "operation",
            is_true(F.col("snapshot_id") == F.col("main_id")).alias("same_as_main"),
        )
    )


def staged_commit_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each audit id's latest staged commit and first publish time, including cherry-picks."""
    commits = read_dataset(spark, inputs, "table_commits")
    audit_id = map_lookup("summary", AUDIT_ID_KEY)
    audit_keys = ["table_name", "audit_id"]
    staged = commits.select(
        "table_name", audit_id.alias("audit_id"), "snapshot_id", "committed_at"
    ).withColumnRenamed("committed_at", "staged_at")
    latest = last_per_key(
        filter_not_null(staged, "audit_id"),
        audit_keys,
        ["staged_at", "snapshot_id"],
        n_staged=F.count("*"),
    )
    audit_ids = F.array_compact(
        F.array(audit_id, map_lookup("summary", PUBLISHED_AUDIT_ID_KEY))
    )
    audit_commits = commits.select(
        "table_name", "snapshot_id", F.explode(audit_ids).alias("audit_id")
    )
    published = (
        _read_main_ref_moves(spark, inputs)
        .groupBy("table_name", "snapshot_id")
        .agg(F.min("moved_at").alias("moved_at"))
        .join(audit_commits, ["table_name", "snapshot_id"])
        .groupBy(audit_keys)
        .agg(F.min("moved_at").alias("published_at"))
    )
    return latest.join(published, audit_keys, "left").select(
        *audit_keys, "n_staged", "snapshot_id", "staged_at", "published_at"
    )


def table_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each time a version became current and whether it is an ancestor of the current head."""
    ref_moves = _read_main_ref_moves(spark, inputs)
    commits = read_dataset(spark, inputs, "table_commits").drop("operation")
    # The head and the parents in its lineage count as ancestors even if their commits have expired.
    parents = lineage.get_published_lineage(commits, ref_moves).select(
        "table_name", "parent_id"
    )
    ancestors = filter_not_null(
        lineage.get_main_heads(ref_moves).union(parents), "snapshot_id"
    )
    join_keys = ["table_name", "snapshot_id"]
    snapshots = commits.select(*join_keys, "parent_id").join(
        ancestors.withColumn("is_ancestor", F.lit(True)), join_keys, "full"
    )
    return lookup_join(
        filter_not_null(ref_moves, "snapshot_id"), snapshots, join_keys, "left"
    ).select(
        "move_id",
        "table_name",
        F.col("moved_at").alias("made_current_at"),
        "snapshot_id",
        "parent_id",
        is_true(F.col("is_ancestor")).alias("is_current_ancestor"),
    )


def table_daily_versions(
    spark: SparkSession,
    inputs: Inputs,
    first_day: TimeSpec = "2022-03-01",
    last_day: TimeSpec = "2022-04-01",
) -> DataFrame:
    """Find each table's published version as of each UTC midnight in a date range."""
    first_index, last_index = (
        period_index(timestamp_literal(day), DAY) for day in (first_day, last_day)
    )
    moved_at = F.col("moved_at")
    is_after_midnight = (moved_at > time_bucket(moved_at, DAY)).cast("long")
    effective_day = F.greatest(
        period_index(moved_at, DAY) + is_after_midnight, first_index
    )
    # Keep one ref move per table and day so the date range bounds each window partition's size.
    daily_moves = (
        _read_main_ref_moves(spark, inputs)
        .where(moved_at <= F.timestamp_seconds(last_index * DAY))
        .groupBy("table_name", effective_day.alias("day"))
        .agg(F.max(F.struct("move_id", "snapshot_id", moved_at)).alias("move"))
    )
    window = Window.partitionBy("table_name").orderBy("day")
    intervals = daily_moves.select(
        "table_name",
        F.max("move").over(window).alias("move"),
        F.sequence("day", F.coalesce(F.lead("day").over(window) - 1, last_index)).alias(
            "days"
        ),
    )
    return (
        filter_not_null(intervals, "move.snapshot_id")
        .withColumn("day", F.explode("days"))
        .select(
            "table_name",
            F.timestamp_seconds(F.col("day") * DAY).alias("as_of"),
            "move.snapshot_id",
            F.col("move.moved_at").alias("made_current_at"),
        )
    )


def branch_divergence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many commits each branch is ahead of and behind main, and their merge base."""
    ref_moves = read_dataset(spark, inputs, "ref_moves")
    commits = read_dataset(spark, inputs, "table_commits").drop("operation")
    branches = lineage.get_branch_heads(ref_moves.where(F.col("ref_name") != MAIN_REF))
    divergence = lineage.compute_divergence(
        commits, ref_moves, distinct_values(branches, "snapshot_id")
    )
    return project(
        lookup_join(branches, divergence, ["snapshot_id"]),
        "table_name",
        "ref_name",
        "base_id",
        "ahead",
        "behind",
        can_fast_forward=F.col("behind") == 0,
    )


def _read_main_ref_moves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return filter_equal(read_dataset(spark, inputs, "ref_moves"), "ref_name", MAIN_REF)
