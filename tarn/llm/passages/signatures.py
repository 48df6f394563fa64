"""Find signatures shared by multiple documents in a single shuffle.

Documents produce a signature every few words, and most are unique. Shuffling one row per signature
costs more than computing it, so signatures are packed into arrays, one row per bucket, and only
shared ones are expanded into rows. Hot keys that would overflow a bucket are salted across all
buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.llm.arrays import RaggedArray, permute_uint64
from tarn.llm.passages.holders import hash_isin
from tarn.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    slice_text_batches,
)
from tarn.operators.joins import HOT_KEY_SAMPLE_FRACTION, lookup_join
from tarn.session import get_shuffle_partitions
from tarn.workspace import checkpoint_with_metrics, materialize_to_parquet

# Approximate number of signatures a task holds in memory, on either side of the shuffle.
_BUCKET_SIZE = 1 << 18
# Buckets are hash partitioned, which only balances the load if each task gets several.
_BUCKETS_PER_TASK = 8
_ALWAYS_SAMPLED_BYTES = 1 << 20

SignatureFunction = Callable[[pa.RecordBatch], Columns]
Combiner = Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]]


def shared_signatures(
    docs: DataFrame,
    signature_fn: SignatureFunction,
    schema: str,
    n_keys: int = 1,
    flags: Sequence[str] = (),
    condense: Combiner | None = None,
) -> DataFrame:
    """Return the rows produced by ``signature_fn`` whose signature occurs in multiple documents.

    ``schema`` must start with ``doc_id`` and the ``n_keys`` 64-bit columns that form the signature.
    Adds ``source_id`` (the signature's smallest ``doc_id``) and ``frequency`` (its row count). Each
    boolean column in ``flags`` is set to true if it is true in any row with the same signature.

    A document's hot-key rows stay contiguous and in order. ``condense`` receives them in batches,
    with their global aggregates, and may merge rows.
    """
    struct = StructType.fromDDL(schema)
    names = struct.names
    keys = struct.names[1 : 1 + n_keys]
    n_buckets, hot_keys = _plan_buckets(docs, signature_fn)

    def partition_signatures(batches: Batches) -> Iterator[Columns]:
        for columns in _coalesce_chunks(map(signature_fn, slice_text_batches(batches))):
            yield _partition_by_bucket(columns, n_buckets, hot_keys)

    def match_signatures(bucket: pa.RecordBatch) -> Iterator[Columns]:
        columns = {name: np.asarray(bucket[name].flatten()) for name in names}
        yield _find_shared_signatures_in_bucket(columns, keys, flags, hot_keys)

    array_fields = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in struct
    )
    buckets = map_batches(docs, partition_signatures, f"bucket long, {array_fields}")
    extra_fields = "source_id long, frequency long, is_hot boolean"
    matches = map_groups(
        buckets, "bucket", match_signatures, f"{schema}, {extra_fields}"
    )
    if len(hot_keys):
        matches = _with_hot_key_totals(
            materialize_to_parquet(matches, "signatures"), keys, flags, condense
        )
    return matches.drop("is_hot")


def _plan_buckets(
    docs: DataFrame, signature_fn: SignatureFunction
) -> tuple[int, np.ndarray]:
    """Return the bucket count and the hot keys, i.e. signatures that would each fill a bucket.

    Hot keys never outnumber buckets. Both are estimated from a sample weighted towards long texts,
    and affect only partitioning, not correctness.
    """

    def compute_weighted_signatures(batch: pa.RecordBatch) -> Columns:
        doc_ids, signatures, *_ = signature_fn(batch)
        return [signatures, batch["weight"].take(pc.index_in(doc_ids, batch["doc_id"]))]

    sample_prob = F.greatest(
        F.octet_length("text") / _ALWAYS_SAMPLED_BYTES, F.lit(HOT_KEY_SAMPLE_FRACTION)
    )
    sample = docs.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32 < sample_prob
    )
    sample = sample.withColumn("weight", F.greatest(1 / sample_prob, F.lit(1.0)))
    weights = map_texts(
        sample, compute_weighted_signatures, "signature long, weight double"
    ).groupBy("signature")
    estimated_counts, metrics = checkpoint_with_metrics(
        weights.agg(F.sum("weight").alias("n")), n=F.sum("n")
    )
    n_rows = int(metrics["n"] or 0)
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    n_buckets = max(n_rows // _BUCKET_SIZE + 1, n_tasks * _BUCKETS_PER_TASK)
    hot_rows = estimated_counts.where(F.col("n") * n_buckets > n_rows).collect()
    return n_buckets, np.array([row.signature for row in hot_rows], np.int64)


def _coalesce_chunks(chunks: Iterator[Columns]) -> Iterator[list[np.ndarray]]:
    """Concatenate small chunks so that each bucket receives fewer, longer arrays."""
    pending, size = [], 0
    for chunk in chunks:
        if len(chunk[0]):
            pending.append(chunk)
            size += len(chunk[0])
        if size >= _BUCKET_SIZE:
            yield list(map(np.concatenate, zip(*pending)))
            pending, size = [], 0
    if pending:
        yield list(map(np.concatenate, zip(*pending)))


def _partition_by_bucket(
    columns: list[np.ndarray], n_buckets: int, hot_keys: np.ndarray
) -> Columns:
    """Split the columns by bucket. Assignment depends only on the row, so it is stable on retry."""
    doc_ids, signatures, *_ = columns
    salted = (
        np.where(hash_isin(signatures, hot_keys), doc_ids, signatures)
        if len(hot_keys)
        else signatures
    )
    size = len(salted)
    buckets, order = np.divmod(
        np.sort(permute_uint64(salted) % n_buckets * size + np.arange(size)), size
    )
    bounds = _find_run_boundaries([buckets])
    return [
        buckets[bounds[:-1]],
        *(RaggedArray(column[order], bounds).to_lists() for column in columns),
    ]


def _find_shared_signatures_in_bucket(
    columns: dict[str, np.ndarray],
    keys: Sequence[str],
    flags: Sequence[str],
    hot_keys: np.ndarray,
) -> Columns:
    """Return shared-signature rows, then all hot-key rows in input order with partial aggregates."""
    key_columns = [columns[key] for key in keys]
    order = (
        np.lexsort(key_columns) if len(key_columns) > 1 else np.argsort(key_columns[0])
    )
    groups = RaggedArray(
        order, _find_run_boundaries([column[order] for column in key_columns])
    )
    is_hot = hash_isin(key_columns[0][order[groups.bounds[:-1]]], hot_keys)
    candidate_groups = np.flatnonzero(is_hot | (groups.sizes > 1))
    groups, is_hot = groups.take(candidate_groups), is_hot[candidate_groups]

    def aggregate(ufunc: np.ufunc, name: str) -> np.ndarray:
        return ufunc.reduceat(columns[name][groups.values], groups.bounds[:-1])

    source_ids = aggregate(np.minimum, "doc_id")
    shared_or_hot = groups.where(
        (is_hot | (source_ids < aggregate(np.maximum, "doc_id"))).repeat(groups.sizes)
    )
    row_indices, group_indices = shared_or_hot.values, shared_or_hot.owners
    if is_hot.any():
        hot_last_order = np.argsort(
            np.where(is_hot[group_indices], row_indices, -1), kind="stable"
        )
        row_indices, group_indices = (
            row_indices[hot_last_order],
            group_indices[hot_last_order],
        )
    output_columns = [
        (
            aggregate(np.maximum, name)[group_indices]
            if name in flags
            else column[row_indices]
        )
        for name, column in columns.items()
    ]
    return [
        *output_columns,
        source_ids[group_indices],
        groups.sizes[group_indices],
        is_hot[group_indices],
    ]


def _with_hot_key_totals(
    df: DataFrame, keys: Sequence[str], flags: Sequence[str], condense: Combiner | None
) -> DataFrame:
    """Replace the partial aggregates of salted hot keys with totals across all buckets.

    Hot keys never outnumber buckets, however many documents contain them. The totals can therefore
    be sent to every task, which can then merge a document's rows before Spark has to sort them.
    """
    names, hot_rows = df.columns, df.where("is_hot")
    totals = hot_rows.groupBy(*keys).agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("frequency"),
        *(F.max(flag).alias(flag) for flag in flags),
    )
    shared_totals = totals.where(F.col("source_id") < F.col("latest")).drop("latest")
    shared_totals = shared_totals.toArrow().combine_chunks()

    def join_totals(batches: Batches) -> Iterator[Columns]:
        lookup_keys = _pack_signatures(shared_totals, keys)
        for batch in batches:
            indices = pc.index_in(_pack_signatures(batch, keys), lookup_keys)
            join_sides = batch.filter(indices.is_valid()), shared_totals.take(
                indices.drop_null()
            )
            joined = {
                name: np.asarray(side[name])
                for side in join_sides
                for name in side.column_names
            }
            if condense:
                joined = condense(joined)
            yield [joined[name] for name in names]

    hot_rows = hot_rows.drop("source_id", "frequency", *flags)
    hot_rows = map_batches(hot_rows, join_totals, df.schema.toDDL())
    return df.where(~F.col("is_hot")).unionByName(hot_rows)


def _pack_signatures(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> pa.Array:
    """Pack each row's key columns into a single fixed-width binary value."""
    buffer = pa.py_buffer(np.stack([np.asarray(table[key]) for key in keys], axis=1))
    return pa.Array.from_buffers(pa.binary(8 * len(keys)), len(table), [None, buffer])


def _find_run_boundaries(columns: list[np.ndarray]) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)
