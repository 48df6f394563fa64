"""Link documents with similar shingle sets and group them into connected components."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.corpus import select_texts_by_id, deduplicate_by_doc_id
from tarn.llm.jaccard.neighbourhoods import find_linkable_sets, neighbourhoods
from tarn.llm.jaccard.regions import MAX_LOAD, join_regions
from tarn.llm.tasks import Columns, map_texts
from tarn.llm.words import shingle_sets
from tarn.operators.graphs import connected_components
from tarn.operators.joins import lookup_join
from tarn.workspace import keeps_only_result, materialize_to_parquet

SIMILARITY_THRESHOLD = 0.8

# A shuffled shingle uses about three times the disk space of its word, so each pass shuffles only
# this fraction of the corpus's shingles.
_FRACTION_PER_PASS = 0.25
_MIN_SHINGLES_PER_PASS = 1 << 24


@keeps_only_result
def similarity_join(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    count_links: bool = True,
    max_load: int = MAX_LOAD,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and, optionally, ``n_links`` for each ``doc_id``.

    Each document is represented by its distinct five-word shingles, with ASCII letters lowercased.
    Two documents are linked if their Jaccard similarity is at least ``similarity``, and
    ``component_id`` is the lowest id in the connected component. Identical sets are joined only
    once, and pairs are never materialized. Setting ``count_links=False`` skips most comparisons
    within large groups of near duplicates.

    Edge cases: a text with fewer than five words forms one shingle, and a null or blank text has no
    shingles or links. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the text that
    sorts last. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator()
    docs = select_texts_by_id(docs)
    fingerprints = materialize_to_parquet(
        find_linkable_sets(docs, threshold), "fingerprints"
    )
    candidates = fingerprints.where(F.col("fingerprint").isNotNull())
    classes = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("weight"),
        F.min("n_shingles").alias("size"),
    )
    classes = materialize_to_parquet(classes, "sets")

    n_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    n_candidate_shingles = classes.agg(F.sum("size")).first()[0] or 1
    n_passes = ceil(
        n_candidate_shingles
        / max(_FRACTION_PER_PASS * n_shingles, _MIN_SHINGLES_PER_PASS)
    )
    members = _with_shingles(_members(docs, classes, threshold, n_passes))
    links = materialize_to_parquet(
        join_regions(members, threshold, count_links, max_load), "links"
    )

    components = lookup_join(
        candidates, _summarize_classes(classes, links), ["fingerprint"]
    )
    singletons = fingerprints.where(F.col("fingerprint").isNull())
    result = components.select("doc_id", "n_shingles", "component_id", "n_links").union(
        singletons.select("doc_id", "n_shingles", "doc_id", F.lit(0))
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    components = similarity_join(docs, similarity, count_links=False)
    duplicate_ids = components.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return lookup_join(docs, duplicate_ids, ["doc_id"], "left_anti")


@keeps_only_result
def _members(
    docs: DataFrame, classes: DataFrame, threshold: Fraction, n_passes: int
) -> DataFrame:
    """Return the ``text``, ``weight`` and ``region`` of each ``node`` that may have a link."""
    texts = docs.withColumnRenamed("doc_id", "node")
    nodes = materialize_to_parquet(
        lookup_join(texts, classes.select("node", "weight"), ["node"]), "nodes"
    )
    return lookup_join(nodes, neighbourhoods(nodes, threshold, n_passes), ["node"])


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, recomputed because storing them would double disk use."""
    long_columns = [name for name in df.columns if name != "text"]

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.select(long_columns).columns,
            shingle_sets(batch["text"]).to_lists(),
        ]

    schema = "".join(f"{name} long, " for name in long_columns) + "shingles array<long>"
    return map_texts(df, shingle_batch, schema)


def _summarize_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component id and per-document link count for each distinct shingle set."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    node_attributes = classes.unionByName(components, allowMissingColumns=True)
    node_attributes = node_attributes.unionByName(links, allowMissingColumns=True)
    results = node_attributes.groupBy("node").agg(
        F.max("fingerprint").alias("fingerprint"),
        F.coalesce(F.max("component"), "node").alias("component_id"),
        (F.zeroifnull(F.sum("n_links")) + F.sum("weight") - 1).alias("n_links"),
    )
    return results.drop("node")
