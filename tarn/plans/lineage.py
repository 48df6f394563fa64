"""Branch heads, ancestry and live files in a warehouse's commit log.

The log has three tables: ``commits`` link to their parents, ``entries`` list the files each commit
added or deleted, and ``ref_moves`` record branch pointer updates. One streaming table can hold most
of the commits in a single chain, so work is never partitioned by table alone, to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true
from tarn.operators.chains import resolve_chains
from tarn.operators.joins import lookup_join
from tarn.operators.relational import filter_not_null, project
from tarn.operators.trees import number_subtrees
from tarn.workspace import checkpoint, materialize_to_parquet

MAIN_REF = "main"
ADDED = "added"
DELETED = "deleted"

# A commit's parent is nearly always a recent commit of the same table.
COMMIT_LOCALITY = ["table_name", "committed_at"]


def get_branch_heads(ref_moves: DataFrame) -> DataFrame:
    """Return the current head of each branch, excluding dropped branches."""
    latest_values = [
        F.max_by(name, "move_id").alias(name) for name in ("snapshot_id", "moved_at")
    ]
    heads = ref_moves.groupBy("table_name", "ref_name").agg(*latest_values)
    return heads.where(F.col("snapshot_id").isNotNull())


def get_main_heads(ref_moves: DataFrame) -> DataFrame:
    """Return the ``snapshot_id`` of each table's published version (the head of main)."""
    heads = get_branch_heads(ref_moves.where(F.col("ref_name") == MAIN_REF))
    return heads.select("table_name", "snapshot_id")


def number_commits(commits: DataFrame, weight: Column) -> DataFrame:
    """Add each commit's ``tree``, ``depth`` and descendant range (``lo`` to ``hi``)."""
    numbered = number_subtrees(
        commits, "snapshot_id", "parent_id", weight, COMMIT_LOCALITY
    )
    return checkpoint(numbered)


def with_published_age(commits: DataFrame, ref_moves: DataFrame) -> DataFrame:
    """Add each commit's ``depth`` and ``age``.

    ``age`` is the distance in parent links from the table's published version, or null if the
    commit is not in that version's lineage.
    """
    numbered = number_commits(commits.drop("summary"), F.lit(1))
    heads = numbered.join(
        get_main_heads(ref_moves), ["table_name", "snapshot_id"]
    ).select(
        "table_name",
        "tree",
        F.col("lo").alias("head_at"),
        F.col("depth").alias("head_depth"),
    )
    is_ancestor = is_true(
        (F.col("lo") <= F.col("head_at")) & (F.col("head_at") < F.col("hi"))
    )
    age = F.when(is_ancestor, F.col("head_depth") - F.col("depth"))
    return (
        lookup_join(numbered, heads, ["table_name", "tree"], "left")
        .withColumn("age", age)
        .drop("tree", "lo", "hi", "head_at")
    )


def get_published_lineage(commits: DataFrame, ref_moves: DataFrame) -> DataFrame:
    """Return each table's published version and its ancestors, with their ``age``."""
    return with_published_age(commits, ref_moves).where(F.col("age").isNotNull())


def get_published_entries(
    commits: DataFrame, entries: DataFrame, ref_moves: DataFrame
) -> DataFrame:
    """Return files added in each published lineage, with ``is_live`` false if deleted in it."""
    lineage = get_published_lineage(commits, ref_moves).select(
        "snapshot_id", "table_name", "operation", "age"
    )
    published = lookup_join(entries, lineage, ["snapshot_id"])
    join_keys = ["table_name", "file_path"]
    deleted = published.where(F.col("status") == DELETED).select(*join_keys).distinct()
    added = published.where(F.col("status") == ADDED)
    flagged = lookup_join(
        added, deleted.withColumn("is_live", F.lit(False)), join_keys, "left"
    )
    return flagged.fillna({"is_live": True})


def compute_divergence(
    commits: DataFrame, ref_moves: DataFrame, tips: DataFrame
) -> DataFrame:
    """Count how many commits each distinct branch tip is ``ahead`` of and ``behind`` main.

    ``base_id`` is the merge base (nearest common ancestor), if there is one. A tip is omitted
    unless both it and its table's published version are in ``commits``.
    """
    commit_ages = with_published_age(commits, ref_moves)
    age = F.col("age")
    main_lengths = project(
        commit_ages.where(age == 0), "table_name", main_length="depth"
    )
    bases = project(
        commit_ages.where(age.isNotNull()), base_id="snapshot_id", base_age="age"
    )

    # The parent chain of a commit outside main either reaches main or ends with no merge base.
    branch_edges = filter_not_null(
        commit_ages.where(age.isNull()), "parent_id"
    ).withColumns(
        {"node": F.col("snapshot_id"), "target": F.col("parent_id"), "steps": F.lit(1)}
    )
    chain_ends = resolve_chains(branch_edges, ["steps"], COMMIT_LOCALITY)
    resolved_tips = (
        commit_ages.join(tips, "snapshot_id", "left_semi")
        .join(
            chain_ends.withColumnRenamed("node", "snapshot_id"), "snapshot_id", "left"
        )
        .withColumn("base_id", F.coalesce("target", "snapshot_id"))
    )
    tips_with_base = lookup_join(
        lookup_join(resolved_tips, main_lengths, ["table_name"]),
        bases,
        ["base_id"],
        "left",
    )
    has_merge_base = F.col("base_age").isNotNull()
    return project(
        tips_with_base,
        "snapshot_id",
        base_id=F.when(has_merge_base, F.col("base_id")),
        ahead=F.when(has_merge_base, F.zeroifnull("steps")).otherwise(F.col("depth")),
        behind=F.coalesce("base_age", "main_length"),
    )


def get_recent_ancestors(
    commits: DataFrame, heads: DataFrame, n_versions: int
) -> DataFrame:
    """Return the distinct ``snapshot_id`` of the last ``n_versions`` commits ending at each head.

    Uses pointer jumping: the distance covered and the jump length both double in each iteration.
    """
    visited = heads.select("snapshot_id", F.lit(0).alias("steps")).distinct()
    jumps = commits.select("snapshot_id", F.col("parent_id").alias("ancestor")).dropna()
    jump_length = 1
    while jump_length < n_versions:
        ancestors = visited.join(jumps, "snapshot_id").select(
            "ancestor", F.col("steps") + jump_length
        )
        distances = (
            visited.union(ancestors)
            .groupBy("snapshot_id")
            .agg(F.min("steps").alias("steps"))
        )
        visited = materialize_to_parquet(
            distances.where(F.col("steps") < n_versions), "retained"
        )
        jump_length *= 2
        if jump_length < n_versions:
            doubled = lookup_join(jumps, jumps.toDF("ancestor", "next"), ["ancestor"])
            jumps = materialize_to_parquet(
                doubled.select("snapshot_id", F.col("next").alias("ancestor")), "jumps"
            )
    return visited.select("snapshot_id")
