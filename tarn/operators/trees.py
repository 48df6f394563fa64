"""Nested-set numbering of a forest, which turns ancestry checks into range comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.chains import resolve_chains
from tarn.operators.ordering import with_previous
from tarn.workspace import checkpoint


def number_subtrees(
    nodes: DataFrame,
    node_id: str,
    parent_id: str,
    weight: Column,
    locality_columns: Sequence[str],
) -> DataFrame:
    """Add each node's ``tree``, ``depth`` and subtree range.

    A depth-first traversal of each tree keeps a running total of ``weight``. ``lo`` is the total
    before entering a node and ``hi`` the total on exit, so ``hi - lo`` is the subtree's weight.
    With weight 1, a node descends from the nodes whose range contains its ``lo``. ``depth`` counts
    the node and its ancestors. A parent missing from ``nodes`` does not count as an ancestor.

    Each step's predecessor can be derived from its siblings alone (the Euler tour technique of
    Tarjan and Vishkin), and the running totals are computed by following those links.
    """
    node, parent = F.col(node_id), F.col(parent_id)
    steps = nodes.select(
        node.alias("id"),
        *locality_columns,
        F.stack(
            F.lit(2), F.lit(False), parent, weight, F.lit(True), node, F.lit(0)
        ).alias("leaves", "family", "weight"),
    )
    # Visit siblings in the order used to batch steps, so that linked steps stay close together.
    order = [*locality_columns, "id"]
    totals = resolve_chains(
        checkpoint(_link_euler_tour_steps(steps, order)), ["weight", "depth"], order
    )
    is_exit = F.col("node").startswith("<")
    ranges = totals.groupBy(
        F.substr("node", F.lit(2)).cast(nodes.schema[node_id].dataType).alias(node_id),
        F.col("target").alias("tree"),
    ).agg(
        F.max("depth").alias("depth"),
        F.max(F.when(~is_exit, F.col("weight"))).alias("lo"),
        F.max(F.when(is_exit, F.col("weight"))).alias("hi"),
    )
    return nodes.join(ranges, node_id).withColumn("lo", F.col("lo") - weight)


def _link_euler_tour_steps(steps: DataFrame, order: Sequence[str]) -> DataFrame:
    """Link each step of the Euler tour to its predecessor.

    ``family`` groups a node's exit step with its children's entry steps. The first step in a group
    follows the node's entry, and every other step follows the previous child's exit.
    """
    node = F.col("id")
    family = F.col("family")
    is_exit = F.col("leaves")
    # Root entry steps all have a null family, so partition them by id to keep the trees separate.
    steps = steps.withColumn("root", F.when(family.isNull(), node))
    lagged = with_previous(steps, ["family", "root"], ["leaves", *order], ["id"])
    predecessor = F.coalesce(
        _make_step_id("<", F.col("previous.id")),
        _make_step_id(">", family),
        _make_step_id("^", node),
    )
    return lagged.select(
        F.when(is_exit, _make_step_id("<", node))
        .otherwise(_make_step_id(">", node))
        .alias("node"),
        predecessor.alias("target"),
        "weight",
        F.when(is_exit, -1).otherwise(1).alias("depth"),
        *order,
    )


def _make_step_id(prefix: str, node: Column) -> Column:
    """Build the step id for a node entry (``>``), node exit (``<``) or tour start (``^``)."""
    return F.concat(F.lit(prefix), node.cast("string"))
