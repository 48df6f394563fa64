"""Count keys extracted from texts, such as words, and sum per-key values for each document.

The key table grows with the corpus and its frequencies are highly skewed. A bounded number of the
most frequent keys is therefore broadcast and summed map-side, and only occurrences of the remaining
keys go through a shuffle join. That join has no hot keys, and every occurrence is still counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray
from tarn.llm.tasks import Batches, Columns, map_batches, map_texts, slice_text_batches
from tarn.session import session_settings
from tarn.workspace import materialize_to_parquet

BROADCAST_BYTES = 16 << 20

_SLICE_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 1_500_000

# Extracts a list of keys from each text.
KeyExtractor = Callable[[pa.Array], pa.ListArray]


def count_keys(docs: DataFrame, keys_of: KeyExtractor, key_type: str) -> DataFrame:
    """Count occurrences of each ``key`` in all texts and in those marked ``is_training``."""
    schema = f"key {key_type}, n_all long, n_train long"
    count_partition = partial(_count_partition, keys_of=keys_of)
    partial_counts = map_batches(
        docs.select("text", "is_training"), count_partition, schema
    )
    totals = [F.sum(name).alias(name) for name in ("n_all", "n_train")]
    return _store_in_small_batches(
        partial_counts.groupBy("key").agg(*totals), "key-counts"
    )


def sum_over_keys(
    docs: DataFrame,
    keys_of: KeyExtractor,
    key_table: DataFrame,
    value_columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n_keys`` and the sums of ``value_columns`` over those keys for each ``doc_id``.

    ``key_table`` must have one row per ``key`` in the texts, with its frequency in ``n_all``.
    """
    key_type = key_table.schema["key"].dataType.simpleString()
    is_frequent = _frequency_bucket() >= _find_min_broadcast_bucket(
        key_table, value_columns, broadcast_bytes
    )
    frequent = (
        key_table.where(is_frequent)
        .select("key", *value_columns)
        .toArrow()
        .combine_chunks()
    )
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(frequent)

    def sum_frequent(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            *_sum_slice(keys_of(batch["text"]), frequent_broadcast.value),
        ]

    sum_fields = ", ".join(f"{name} double" for name in value_columns)
    schema = f"doc_id long, n_keys long, rare array<{key_type}>, {sum_fields}"
    partial_sums = map_texts(
        docs.select("doc_id", "text"), sum_frequent, schema, _SLICE_BYTES
    )
    partial_sums = _store_in_small_batches(partial_sums, "key-sums")
    frequent_broadcast.destroy()
    rare = partial_sums.select(
        "doc_id", F.explode("rare").alias("key"), F.lit(0).alias("n_keys")
    )
    rare = rare.join(key_table.where(~is_frequent).hint("merge"), "key")
    columns = ["n_keys", *value_columns]
    combined = partial_sums.select("doc_id", *columns).union(
        rare.select("doc_id", *columns)
    )
    return combined.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in columns]
    )


def _store_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize with small Arrow batches, as key tables use much of a Python worker's memory."""
    batch_settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * _SLICE_BYTES)
    }
    with session_settings(df.sparkSession, batch_settings):
        return materialize_to_parquet(df, label)


def _count_partition(batches: Batches, keys_of: KeyExtractor) -> Iterator[Columns]:
    """Pre-aggregate key counts, flushing the buffer when merging no longer keeps it small."""
    pending: list[pa.Table] = []
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        pending.append(_count_slice(keys_of(batch["text"]), batch["is_training"]))
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            pending = [_merge_counts(pending)]
            if 2 * len(pending[0]) > _MAX_PENDING_COUNTS:
                yield pending.pop().columns
    if pending:
        yield _merge_counts(pending).columns


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by("key", use_threads=False)
    sums = groups.aggregate([("n_all", "sum"), ("n_train", "sum")])
    return sums.select(["key", "n_all_sum", "n_train_sum"]).rename_columns(
        tables[0].schema.names
    )


def _count_slice(keys: pa.ListArray, is_training: pa.BooleanArray) -> pa.Table:
    encoded = keys.flatten().dictionary_encode()
    key_ids = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    train_mask = np.repeat(
        is_training.to_numpy(zero_copy_only=False), keys.value_lengths()
    )
    n_all = np.bincount(key_ids, minlength=n_distinct)
    n_train = n_all - np.bincount(key_ids[~train_mask], minlength=n_distinct)
    return pa.table({"key": encoded.dictionary, "n_all": n_all, "n_train": n_train})


def _sum_slice(keys: pa.ListArray, frequent: pa.Table) -> Columns:
    """Return each text's key count, its rare keys, and the sums over its ``frequent`` keys."""
    encoded = keys.flatten().dictionary_encode()
    key_ids = RaggedArray.of_sizes(
        encoded.indices.to_numpy(), keys.value_lengths().to_numpy()
    )
    n_distinct = len(encoded.dictionary)
    # Map frequent keys that are absent from this slice to a sentinel slot at the end.
    frequent_ids = (
        pc.index_in(frequent["key"], encoded.dictionary)
        .fill_null(n_distinct)
        .to_numpy()
    )

    def gather_values(values: np.ndarray) -> np.ndarray:
        values_by_key = np.zeros(n_distinct + 1, values.dtype)
        values_by_key[frequent_ids] = values
        return values_by_key[key_ids.values]

    rare = key_ids.where(~gather_values(np.ones(len(frequent_ids), bool)))
    rare_keys = pa.ListArray.from_arrays(
        rare.bounds, encoded.dictionary.take(rare.values)
    )
    columns = (gather_values(column.to_numpy()) for column in frequent.columns[1:])
    return [
        key_ids.sizes,
        rare_keys,
        *(RaggedArray(c, key_ids.bounds).sums() for c in columns),
    ]


def _frequency_bucket() -> Column:
    """Bucket keys by log frequency, with four buckets per doubling and at most 256 in total."""
    return F.floor(4 * F.log2("n_all"))


def _find_min_broadcast_bucket(
    key_table: DataFrame, value_columns: Sequence[str], budget_bytes: int
) -> int:
    """Find the lowest bucket such that all keys in or above it fit within ``budget_bytes``."""
    is_numeric = key_table.schema["key"].dataType.simpleString() == "bigint"
    row_bytes = (F.lit(8) if is_numeric else F.octet_length("key") + 4) + 8 * len(
        value_columns
    )
    bucket_sizes = (
        key_table.groupBy(_frequency_bucket()).agg(F.sum(row_bytes)).collect()
    )
    for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
        budget_bytes -= n_bytes
        if budget_bytes < 0:
            return bucket + 1
    return 0
