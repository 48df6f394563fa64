"""Partition regions by pivot until each fits in a task, then run a local similarity join.

A region that pivots cannot shrink is usually a single dense cluster. Its *core* (the sets close to
the pivot) is linked by the triangle inequality without any comparisons. Only the remaining sets,
the *rim*, are compared with the rest, in *tiles* (pairs of bounded-size blocks). Tiling replicates
each set many times, so tiles are shuffled in waves, with only one wave on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.jaccard.pivots import (
    N_CANDIDATES,
    ROUNDING_TOLERANCE,
    USEFUL_SHRINK,
    SetSpace,
    label_connected_components,
)
from tarn.llm.tasks import Columns, map_groups
from tarn.operators.joins import Lookup
from tarn.operators.ordering import top_k
from tarn.operators.relational import union_all
from tarn.session import get_shuffle_partitions
from tarn.workspace import materialize_to_parquet

# A set's load is its shingle count plus a fixed overhead, bounding both memory and pairs per task.
MAX_LOAD = 1 << 20
LOAD_PER_SET = 1 << 11

_TILES_PER_TASK = 2
_MIN_BLOCK_LOAD = 32 * LOAD_PER_SET
_LOADS_PER_WAVE = 64
_MEMBER_COLUMNS = ["node", "weight", "is_home", "shingles"]


def join_regions(
    members: DataFrame, threshold: Fraction, count_links: bool, max_load: int
) -> DataFrame:
    """Run a similarity self-join on ``shingles`` within each ``region``.

    Each input ``node`` represents ``weight`` exact duplicates. Output rows contain a ``node``, a
    ``root`` it is connected to and a partial ``n_links`` count. These edges have the same connected
    components as the full similarity graph.
    """
    initial_columns = {
        "is_home": F.lit(True),
        "distance": F.lit(1.0),
        "load_before": F.lit(float("inf")),
    }
    members = members.withColumns(initial_columns)
    small_regions = []
    dense_regions = []
    while True:
        oversized = _find_oversized_regions(members, max_load)
        small_regions.append(
            oversized.join(members, "left_anti").select("region", *_MEMBER_COLUMNS)
        )
        oversized_members = oversized.join(members)
        if oversized.metrics["n_dense"]:
            dense_regions.append(
                oversized_members.where(~F.col("shrinks")).select(
                    "region", "distance", *_MEMBER_COLUMNS
                )
            )
        if not oversized.metrics["n_shrinking"]:
            break
        members = materialize_to_parquet(
            _split_regions(oversized_members.where("shrinks"), threshold, max_load),
            "regions",
        )

    tiles = [union_all(small_regions).selectExpr("*", "0L AS block", "0L AS other")]
    core_links = []
    waves = []
    if dense_regions:
        # Sets within the radius match the pivot; those within half of it also match each other.
        core_radius = (
            float(1 - threshold) / (2 if count_links else 1) - ROUNDING_TOLERANCE
        )
        clusters, n_waves = _with_cluster_stats(
            union_all(dense_regions), core_radius, max_load
        )
        wave = F.pmod(_tile_key(), F.lit(n_waves))
        waves = [_replicate_to_tiles(clusters).where(wave == n) for n in range(n_waves)]
        tiles.append(waves.pop())
        n_links = F.when(
            F.col("is_home"), F.col("core_weight") - F.col("weight")
        ).otherwise(0)
        core_links.append(
            clusters.where("is_core").select("node", "core_root", n_links)
        )
    links = [
        materialize_to_parquet(_join_tiles(wave, threshold), "wave-links")
        for wave in waves
    ]
    return union_all([_join_tiles(union_all(tiles), threshold), *links, *core_links])


def _tile_key() -> Column:
    return F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    keyed_tiles = tiles.withColumn("tile", _tile_key())
    schema = "node long, root long, n_links long"
    return map_groups(
        keyed_tiles, "tile", partial(_join_tile, threshold=threshold), schema
    )


def _estimated_load() -> Column:
    return F.size("shingles") + LOAD_PER_SET


def _find_oversized_regions(members: DataFrame, max_load: int) -> Lookup:
    """Find regions that exceed ``max_load``. ``shrinks`` is null for regions with no home sets."""
    load = F.sum(_estimated_load())
    is_shrinking = F.when(
        F.bool_or("is_home"), load <= USEFUL_SHRINK * F.first("load_before")
    )
    regions = members.groupBy("region").agg(
        load.alias("load"), is_shrinking.alias("shrinks")
    )
    oversized = regions.where(F.col("load") > max_load)
    metrics = {
        "n_shrinking": F.count_if("shrinks"),
        "n_dense": F.count_if(~F.col("shrinks")),
    }
    return Lookup(oversized, ["region"], **metrics)


def _split_regions(members: DataFrame, threshold: Fraction, max_load: int) -> DataFrame:
    """Split regions into child regions, using hash buckets that share the same candidate pivots."""
    n_buckets = F.ceil(F.col("load") / max_load)
    # The text with the most exact duplicates is likely also the source of its near-duplicates.
    order = [F.desc("weight"), F.xxhash64("node", "region")]
    candidates = top_k(
        members.where("is_home"), ["region"], order, N_CANDIDATES, "rank"
    )
    candidates = candidates.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    bucketed = members.withColumns(
        {"rank": F.lit(0), "piece": F.pmod(F.xxhash64("node"), n_buckets)}
    )
    buckets = bucketed.unionByName(candidates).withColumn(
        "piece", F.xxhash64("region", "piece")
    )

    def assign_child_regions(bucket: pa.RecordBatch) -> Iterator[Columns]:
        bucket = bucket.sort_by("rank")
        rows = np.arange(len(bucket))
        is_candidate = bucket["rank"].to_numpy() > 0
        space = SetSpace(bucket["shingles"], threshold)
        pivots = space.choose_pivots(rows[is_candidate])
        home_mask, in_window, distance = space.assign(rows[~is_candidate], pivots)
        row_indices, child_ids = np.nonzero(in_window)
        is_home = (
            home_mask[in_window]
            & bucket["is_home"].to_numpy(zero_copy_only=False)[row_indices]
        )
        passthrough = bucket.select(
            ["region", "node", "weight", "shingles", "load"]
        ).take(row_indices)
        yield [*passthrough.columns, child_ids, is_home, distance[in_window]]

    schema = (
        "region long, node long, weight long, shingles array<long>, load_before double, "
        "child long, is_home boolean, distance double"
    )
    children = map_groups(buckets, "piece", assign_child_regions, schema)
    return children.withColumn("region", F.xxhash64("region", "child")).drop("child")


def _with_cluster_stats(
    members: DataFrame, core_radius: float, max_load: int
) -> tuple[DataFrame, int]:
    """Flag core members and add the region's totals and block counts to each row.

    The block size is reduced if needed to spread tiles across all tasks. Also returns the number of
    waves, where the target wave size is the total size of the clusters, subject to a fixed minimum.
    """
    members = members.withColumn("is_core", F.col("distance") <= core_radius)
    is_core = F.col("is_core")
    core_load = F.col("core_load")
    rim_load = F.col("rim_load")
    totals = members.groupBy("region").agg(
        F.min(F.when(is_core, F.col("node"))).alias("core_root"),
        F.sum(F.when(is_core, F.col("weight"))).alias("core_weight"),
        F.sum(F.when(is_core, _estimated_load()).otherwise(0)).alias("core_load"),
        F.sum(F.when(~is_core, _estimated_load()).otherwise(0)).alias("rim_load"),
        F.count("*").alias("n_sets"),
        F.sum(F.size("shingles")).alias("n_shingles"),
    )
    join_cost = rim_load * (rim_load / 2 + core_load)
    n_shingles = F.col("n_shingles")
    replication_cost = F.sum(2 * join_cost * n_shingles / (core_load + rim_load))
    regions = Lookup(
        totals,
        ["region"],
        area=F.sum(join_cost),
        copied=replication_cost,
        size=F.sum(n_shingles),
    )
    n_tiles = _TILES_PER_TASK * get_shuffle_partitions(members.sparkSession)
    block_load = min(
        max(sqrt(regions.metrics["area"] / n_tiles), _MIN_BLOCK_LOAD), max_load
    )
    n_core, n_rim = (
        F.least(F.ceil(load / block_load), "n_sets") for load in (core_load, rim_load)
    )
    wave_size = max(regions.metrics["size"], _LOADS_PER_WAVE * max_load)
    n_waves = int(regions.metrics["copied"] / block_load / wave_size) + 1
    block_counts = {"n_core_blocks": n_core, "n_rim_blocks": n_rim}
    return regions.join(members).withColumns(block_counts), n_waves


def _replicate_to_tiles(clusters: DataFrame) -> DataFrame:
    """Replicate each member once per ``other`` block that its ``block`` must be compared with."""
    is_core = F.col("is_core")
    n_core = F.col("n_core_blocks")
    n_rim = F.col("n_rim_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_core, n_rim + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_rim)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_core, n_rim).otherwise(n_rim + n_core) - 1
    )
    clusters_with_rim = clusters.where(n_rim > 0)
    return clusters_with_rim.select(
        "region",
        *_MEMBER_COLUMNS,
        block.alias("block"),
        F.explode(other_blocks).alias("other"),
    )


def _join_tile(tile: pa.RecordBatch, threshold: Fraction) -> Iterator[Columns]:
    columns = ("node", "weight", "is_home", "block", "other")
    node, weight, is_home, block, other = (
        tile[name].to_numpy(zero_copy_only=False) for name in columns
    )
    space = SetSpace(tile["shingles"], threshold)
    matches = []
    for left_block, right_block in {(block[0], other[0]), (other[0], block[0])}:
        matches += space.links(
            np.flatnonzero(is_home & (block == left_block)),
            np.flatnonzero(block == right_block),
        )
    pairs = np.hstack(matches)
    n_links = np.bincount(pairs[0], weight[pairs[1]], len(tile)).astype(np.int64)
    root = node[label_connected_components(len(tile), pairs)]
    is_linked = (n_links > 0) | (root != node)
    yield [node[is_linked], root[is_linked], n_links[is_linked]]
