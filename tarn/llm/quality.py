"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Features are the unigrams and bigrams of a text's words and word shapes. Shapes let the model
recognise all-caps text or strings of symbols in out-of-vocabulary words. A score depends only on
the text.

Edge cases: a null text is treated as empty and scored on the bias alone. Labels that are null or
not 0 or 1, or whose id is null or unknown, are ignored, and multiple labels for a document are
averaged. Every row is scored, even with a null or duplicate ``doc_id``, and other columns are
ignored. With no labelled documents, all scores are 0.5.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray, permute_uint64
from tarn.llm.corpus import deduplicate_by_doc_id
from tarn.llm.tasks import (
    Batches,
    Columns,
    group_sorted_batches,
    map_batches,
    make_text_udf,
    slice_text_batches,
)
from tarn.llm.words import Words, split_words
from tarn.operators.joins import Lookup
from tarn.workspace import checkpoint, shuffle_cleanup

THRESHOLD = 0.7
FEATURE_BITS = 18
EPOCHS = 3
EXAMPLES_PER_SHARD = 2048

_BIAS = 0
# Word shapes map uppercase letters, other letters and digits to one character class each.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with a learning rate per feature (McMahan et al., 2013).

    The state has two rows: the adjusted gradient sums and the sums of squared gradients.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_sums = state
        soft_thresholded = grad_sums - grad_sums.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one example."""
        grad_sums, sq_sums = active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_sums = sq_sums + gradient**2
        sigma = (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha
        state[0, features], state[1, features] = (
            grad_sums + gradient - sigma * weights,
            new_sq_sums,
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    optimiser: Ftrl = Ftrl(),
    epochs: int = EPOCHS,
    shard_examples: int = EXAMPLES_PER_SHARD,
) -> np.ndarray:
    """Train ``2 ** FEATURE_BITS`` weights on every document that has a ``quality`` label.

    Examples are hash-partitioned into shards once. In each epoch, all shards start from the same
    state and update it one example at a time, and their updates are averaged.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    valid_labels = Lookup(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label")), ["doc_id"]
    )
    n_shards = max(ceil(valid_labels.n_rows / shard_examples), 1)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).alias("shard")
    examples = valid_labels.join(docs.select("doc_id", "text", shard)).repartition(
        "shard"
    )
    with shuffle_cleanup(docs.sparkSession):
        examples = checkpoint(
            examples.sortWithinPartitions("shard", F.xxhash64("doc_id"), "text")
        )
    state = np.zeros((2, 2**FEATURE_BITS))
    for _ in range(epochs):
        state = state + _sum_shard_updates(examples, state, optimiser) / n_shards
    return optimiser.weights(state)


def score(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], and ``predicted`` (1 if score >= threshold)."""
    scores = docs.select(
        "doc_id", _score_column(docs.sparkSession, weights).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate by ``doc_id`` and drop documents that score below the threshold.

    All columns are preserved and no text is shuffled. All-zero (untrained) weights skip the filter.
    """
    docs = deduplicate_by_doc_id(docs)
    if not weights.any():
        return docs
    return docs.where(_score_column(docs.sparkSession, weights) >= threshold)


def extract_hashed_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's distinct feature indices and their values, ``sqrt(count / n_words)``."""
    words = split_words(texts)
    ngram_groups = []
    for tokens in (words.hashes, _get_word_shapes(words)):
        ngram_groups += [
            tokens.values,
            tokens.values + permute_uint64(_lag_tokens(tokens)),
        ]
    indices = permute_uint64(np.stack(ngram_groups, axis=1).ravel()) & (
        2**FEATURE_BITS - 1
    )
    indices = np.maximum(indices.astype(np.int32), _BIAS + 1)
    features, counts = RaggedArray(
        indices, len(ngram_groups) * words.hashes.bounds
    ).counted()
    values = np.sqrt(counts / np.repeat(words.hashes.sizes, features.sizes))

    def prepend_bias(flat: np.ndarray, bias: int) -> RaggedArray:
        return RaggedArray.of_sizes(
            np.insert(flat, features.bounds[:-1], bias), features.sizes + 1
        )

    return prepend_bias(features.values, _BIAS), prepend_bias(values, 1)


def _score_column(spark: SparkSession, weights: np.ndarray) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> np.ndarray:
        features, values = extract_hashed_features(texts)
        terms = RaggedArray(
            broadcast_weights.value[features.values] * values.values, features.bounds
        )
        return _sigmoid(terms.sums())

    return make_text_udf(spark, score_batch, "double")("text")


def _sum_shard_updates(
    examples: DataFrame, initial_state: np.ndarray, optimiser: Ftrl
) -> np.ndarray:
    """Run one epoch on every shard and sum the resulting state deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(initial_state)

    def train_shards(batches: Batches) -> Iterator[Columns]:
        for shard in group_sorted_batches(batches, "shard"):
            state = broadcast_state.value.copy()
            for batch in slice_text_batches(shard):
                for example in zip(
                    *extract_hashed_features(batch["text"]), batch["label"].to_pylist()
                ):
                    optimiser.learn(state, *example)
            state -= broadcast_state.value
            updated_features = np.flatnonzero(state.any(axis=0))
            yield [updated_features, *state[:, updated_features]]

    deltas_df = map_batches(
        examples, train_shards, "feature int, sums double, squares double"
    )
    with shuffle_cleanup(examples.sparkSession):
        features, *totals = (
            deltas_df.groupBy("feature").sum("sums", "squares").toArrow().columns
        )
    broadcast_state.destroy()
    total_delta = np.zeros_like(initial_state)
    total_delta[:, features.to_numpy()] = totals
    return total_delta


def _get_word_shapes(words: Words) -> RaggedArray:
    """Encode each word's first, middle and last byte class, and if it repeats the previous word."""
    shapes = (words.hashes.values == _lag_tokens(words.hashes)).astype(np.int64)
    for offsets in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[words.texts.values[offsets]]
    return RaggedArray(shapes, words.hashes.bounds)


def _lag_tokens(tokens: RaggedArray) -> np.ndarray:
    """Return the previous token at each position, or zero at the start of a text."""
    shifted = np.concatenate([[0], tokens.values])
    shifted[tokens.bounds] = 0
    return shifted[:-1]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
