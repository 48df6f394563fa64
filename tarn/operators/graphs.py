"""Connected components and PageRank, implemented with iterative joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.chains import STEPS_PER_CHECKPOINT
from tarn.operators.joins import Lookup
from tarn.session import get_shuffle_partitions
from tarn.workspace import checkpoint_with_metrics, materialize_to_parquet

DAMPING = 0.85
RANK_TOLERANCE = 1e-8
# Nodes with a higher out-degree than this have their edges salted across multiple tasks.
LINKS_PER_PIECE = 25_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges ``(a, b)``.

    A component is identified by its smallest node, which has no output row. Each iteration attaches
    nodes to their smallest neighbour, contracts the resulting trees to their roots and drops edges
    within a tree. The number of nodes with edges at least halves every two iterations, regardless
    of graph diameter.
    """
    edges = _deduplicate_edges(edges)
    components = edges.toDF("node", "component").limit(0)
    while not edges.isEmpty():
        roots = _find_roots(
            edges.groupBy(F.col("b").alias("child")).agg(F.min("a").alias("parent"))
        )
        merged = _replace_with_parents(components, "component", roots).union(
            roots.rows.drop("has_moved")
        )
        components = materialize_to_parquet(merged, "components")
        edges = _deduplicate_edges(
            _replace_with_parents(_replace_with_parents(edges, "a", roots), "b", roots)
        )
    return components


def _find_roots(forest: DataFrame) -> Lookup:
    """Map each ``child`` to its root by pointer jumping, halving the tree depth at each step."""
    parents = Lookup(forest, ["child"])
    for step in count(1):
        pointers = parents.rows.selectExpr(
            "child AS node", "parent AS old", "parent AS new"
        )
        forest = _replace_with_parents(pointers, "new", parents).selectExpr(
            "node AS child", "new AS parent", "new <> old AS has_moved"
        )
        forest = (
            forest
            if step % STEPS_PER_CHECKPOINT
            else materialize_to_parquet(forest, "forest")
        )
        parents = Lookup(forest, ["child"], n_moved=F.count_if("has_moved"))
        if not parents.metrics["n_moved"]:
            return parents


def _replace_with_parents(df: DataFrame, column: str, parents: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = parents.join(df.withColumn("child", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("parent", column)).select(df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_to_parquet(
        normalized.where(F.col("a") != F.col("b")).distinct(), "edges"
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Compute the ``score`` of each distinct ``node`` from edges ``(source, target, weight)``.

    The random walk follows an edge, chosen by weight, with probability ``damping``. Otherwise, or
    at a dangling node, it teleports to a random node. Iteration stops once every score's relative
    change is below ``tolerance``. Edges are partitioned once, so each iteration shuffles only
    scores. The change and the remaining teleport probability are measured in the same pass.
    """
    node_ids = Lookup(nodes.withColumn("id", F.monotonically_increasing_id()), ["node"])
    sources, transitions = _prepare_links(node_ids, edges, damping)
    n_nodes = max(node_ids.n_rows, 1)
    inflow = F.col("inflow")
    max_change = F.max(
        F.abs(inflow - F.col("old_inflow")) / (inflow + (1 - damping) / n_nodes)
    )

    ranks = node_ids.rows.join(sources, "id", "left").withColumn("inflow", F.lit(0.0))
    teleport = 1 / n_nodes
    while True:
        new_ranks = _propagate_ranks(ranks, transitions, teleport)
        ranks, metrics = checkpoint_with_metrics(
            new_ranks, followed=F.sum(inflow), change=max_change
        )
        teleport = (1 - (metrics["followed"] or 0.0)) / n_nodes
        if (metrics["change"] or 0.0) < tolerance:
            transitions.unpersist()
            return node_ids.rows.join(ranks, "id").select(
                "node", (inflow + teleport).alias("score")
            )


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    """Distribute each node's score (``inflow`` plus ``teleport``) along its outgoing edges."""
    salts = F.explode(F.sequence(F.lit(1), "n_pieces")).alias("piece")
    scores = ranks.select("id", salts, (F.col("inflow") + teleport).alias("score"))
    contributions = transitions.join(scores.hint("merge"), ["id", "piece"]).selectExpr(
        "target AS id",
        "NULL AS n_pieces",
        "share * score AS inflow",
        "0D AS old_inflow",
    )
    return (
        contributions.union(ranks.select("id", "n_pieces", F.lit(0.0), "inflow"))
        .groupBy("id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_pieces", "inflow", "old_inflow")]
        )
    )


def _prepare_links(
    node_ids: Lookup, edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return each source's salt count (``n_pieces``) and the edges partitioned by source and salt.

    An edge's ``share`` is the fraction of its source's score that it passes to its target.
    """
    for endpoint in ("source", "target"):
        joined = node_ids.join(edges.withColumnRenamed(endpoint, "node"))
        edges = joined.drop("node").withColumnRenamed("id", endpoint)
    edges, metrics = checkpoint_with_metrics(
        edges.withColumnRenamed("source", "id"), n=F.count("*")
    )
    n_salts = F.ceil(F.count("*") / LINKS_PER_PIECE).alias("n_pieces")
    sources = Lookup(
        edges.groupBy("id").agg(F.sum("weight").alias("outflow"), n_salts), ["id"]
    )
    transitions = sources.join(edges).select(
        "id",
        (F.pmod(F.xxhash64("target"), "n_pieces") + 1).alias("piece"),
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    # Use at least two partitions: a join does not treat a single partition as hash-partitioned.
    n_partitions = min(
        get_shuffle_partitions(edges.sparkSession), metrics["n"] // LINKS_PER_PIECE + 2
    )
    # Caching preserves partitioning and sort order. Lost blocks are recomputed from the checkpoint.
    partitioned = transitions.repartition(
        n_partitions, "id", "piece"
    ).sortWithinPartitions("id", "piece")
    return sources.rows.drop("outflow"), partitioned.persist()
