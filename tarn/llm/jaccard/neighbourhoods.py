"""Prune and group sets for the Jaccard similarity join, before pivot partitioning.

Unrelated texts are at distance 1 from each other and from every pivot, so pivots cannot separate
them. The count-based filters in this module can, and they produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray
from tarn.llm.jaccard.pivots import label_connected_components
from tarn.llm.jaccard.sketches import find_candidate_pairs, sketch_sets
from tarn.llm.tasks import Batches, Columns, map_batches, map_groups, map_texts
from tarn.llm.words import shingle_sets
from tarn.operators.graphs import connected_components
from tarn.operators.joins import lookup_join, salted_join
from tarn.operators.relational import union_all
from tarn.workspace import keeps_only_result, materialize_to_parquet

_PROBE_BITS = 16
_SETS_PER_SLICE = 256
# Larger groups skip the sketch comparison and stay connected for pivot partitioning.
_MAX_SKETCHES = 1024


def find_linkable_sets(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``n_shingles`` and the shingle set's ``fingerprint`` for each ``doc_id``.

    The fingerprint is null if the document cannot match any other: it has no shingles, or more than
    ``1 - threshold`` of them are known to be unique to it.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"])
        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]
        return [batch["doc_id"], sets.sizes, fingerprints]

    sets = map_texts(
        docs, fingerprint_batch, "doc_id long, n_shingles long, fingerprint binary"
    )
    set_stats = sets.join(
        _count_exclusive_shingles(docs, threshold).hint("merge"), "doc_id", "left"
    )
    max_overlap = F.col("n_shingles") - F.zeroifnull("n_private")
    is_candidate = (
        max_overlap * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    fingerprint = F.when(is_candidate, F.col("fingerprint")).alias("fingerprint")
    return set_stats.select("doc_id", "n_shingles", fingerprint)


@keeps_only_result
def neighbourhoods(
    nodes: DataFrame, threshold: Fraction, n_passes: int = 1
) -> DataFrame:
    """Assign each candidate ``node`` to a ``region`` that contains all of its matches.

    Uses prefix filtering: with shingles sorted by ascending frequency, two similar sets share a
    shingle in the first ``1 - threshold`` of each. Both therefore belong to the group keyed by the
    minimum node ID for that shingle. Boilerplate sorts last, so it only groups sets that are mostly
    boilerplate.

    Sets are read from the ``shingles`` column if present, and otherwise computed from ``text``.
    Shingles are shuffled in ``n_passes`` passes, with only one pass on disk at a time.
    """
    shingled = _map_sets(nodes, lambda sets: [sets.to_lists()], "shingles array<long>")
    postings = shingled.select("node", F.explode("shingles").alias("shingle"))
    pass_id = F.pmod("shingle", F.lit(n_passes))
    counts = union_all(
        [_shared_runs(postings.where(pass_id == n)) for n in range(n_passes)]
    )

    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("n_holders"), F.desc("least")
    )
    counts = counts.withColumn("n_from_here", F.sum("count").over(suffix_window))
    sketches = _compute_sketches(nodes)
    counts = counts.join(sketches.select("node", "size"), "node")
    in_prefix = (
        F.col("n_from_here") * threshold.denominator
        >= F.col("size") * threshold.numerator
    )
    groups = materialize_to_parquet(
        counts.where(in_prefix).select("node", "least").distinct(), "groups"
    )
    components = connected_components(_build_group_edges(groups, sketches, threshold))
    roots = components.select("component").distinct().select("component", "component")
    return components.select("node", "component").union(roots).toDF("node", "region")


@keeps_only_result
def _shared_runs(postings: DataFrame) -> DataFrame:
    """Count shared shingles by node, frequency (``n_holders``) and minimum node ID (``least``)."""
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("node").alias("least")
    )
    shared = materialize_to_parquet(
        shingle_stats.where(F.col("n_holders") > 1), "shared-shingles"
    )
    return (
        salted_join(postings, shared, ["shingle"])
        .groupBy("node", "n_holders", "least")
        .count()
    )


def _compute_sketches(nodes: DataFrame) -> DataFrame:
    """Compute the ``size`` and ``sketch`` of each node's shingle set."""

    def sketch_batch(sets: RaggedArray) -> Columns:
        return [sets.sizes, sketch_sets(sets).to_lists()]

    return materialize_to_parquet(
        _map_sets(nodes, sketch_batch, "size long, sketch array<long>"), "sketches"
    )


def _map_sets(
    nodes: DataFrame, func: Callable[[RaggedArray], Columns], output_schema: str
) -> DataFrame:
    """Apply ``func`` to the shingle sets, returning ``node`` and the ``output_schema`` columns.

    Texts are shingled in the same step. Chaining two Python steps would start a second worker per
    task, and executors retain all workers, along with their memory, for subsequent jobs.
    """

    def process_texts(batch: pa.RecordBatch) -> Columns:
        return [batch["node"], *func(shingle_sets(batch["text"]))]

    def process_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_PER_SLICE):
                chunk = batch.slice(start, _SETS_PER_SLICE)
                yield [chunk["node"], *func(RaggedArray.of_lists(chunk["shingles"]))]

    schema = f"node long, {output_schema}"
    if "shingles" in nodes.columns:
        return map_batches(nodes.select("node", "shingles"), process_shingles, schema)
    return map_texts(nodes.select("node", "text"), process_texts, schema)


def _build_group_edges(
    groups: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build edges ``(a, b)`` that connect the potentially similar sets within each group.

    In a large corpus, unrelated texts share rare shingles by chance. Connecting them would merge
    much of the corpus into one region that pivots cannot split, forcing an all-pairs comparison.
    """

    def connect_candidates(group: pa.RecordBatch) -> Iterator[Columns]:
        node_ids = group["node"].to_numpy()
        sizes = group["size"].to_numpy()
        pairs = find_candidate_pairs(
            RaggedArray.of_lists(group["sketch"]), sizes, threshold
        )
        yield [node_ids, node_ids[label_connected_components(len(group), pairs)]]

    group_stats = groups.groupBy("least").agg(
        F.count("*").alias("n_sets"), F.min("node").alias("root")
    )
    members = lookup_join(groups, group_stats.where(F.col("n_sets") > 1), ["least"])
    is_small = F.col("n_sets") <= _MAX_SKETCHES
    sketched = members.where(is_small).select("node", "least").join(sketches, "node")
    edges = map_groups(sketched, "least", connect_candidates, "a long, b long")
    return edges.union(members.where(~is_small).select("node", "root"))


def _count_exclusive_shingles(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute ``n_private``, a lower bound on the number of shingles unique to each ``doc_id``.

    Only shingles in a fixed part of the hash range are shuffled and counted. The range is the same
    for all documents and covers 1.5 times the fraction needed to prune one (``1 - threshold``).
    """
    hash_cutoff = int(3 * (1 - threshold) / 2 * 2**_PROBE_BITS)

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"])
        sampled = sets.where(sets.values & (2**_PROBE_BITS - 1) < hash_cutoff)
        return [batch["doc_id"].take(sampled.owners), sampled.values >> _PROBE_BITS]

    postings = map_texts(docs, sample_shingles, "doc_id long, probe long")
    shingle_stats = postings.groupBy("probe").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    exclusive_counts = (
        shingle_stats.where(F.col("n") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    return materialize_to_parquet(exclusive_counts, "private-shingles")
