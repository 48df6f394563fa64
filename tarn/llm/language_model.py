"""Score documents with prediction by partial matching (PPM) or a word unigram baseline.

Both models split text into words, lowercase ASCII letters and append an end-of-text marker. They
train on the documents selected by ``is_training`` and score all documents.

Edge cases: null or blank text yields only the end marker. A null ``is_training`` counts as false.
With no training data, all symbols are equally likely. Rows with a null ``doc_id`` are dropped, and
rows sharing a ``doc_id`` are deduplicated by keeping the maximum text. Other columns are ignored,
and empty input produces an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray, sliding_uint64, concat_ranges
from tarn.llm.corpus import select_texts_by_id
from tarn.llm.key_sums import BROADCAST_BYTES, count_keys, sum_over_keys
from tarn.workspace import keeps_only_result, materialize_to_parquet

ORDER = 4
MAX_ORDER = 6
# This byte never occurs in UTF-8, so it serves as initial context padding and as the end marker.
BOUNDARY = 0xFF


@keeps_only_result
def ppm_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n_bytes``, the log10 probability ``score`` and ``code_bits`` for each ``doc_id``.

    Texts are normalized to words joined by single spaces. A pretrained model predicts each byte
    from the preceding ``order`` bytes; see ``compute_code_lengths``.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    docs = _with_training_flag(docs, is_training)
    extract_ngrams = partial(_extract_byte_ngrams, order=order)
    model = materialize_to_parquet(
        compute_code_lengths(count_keys(docs, extract_ngrams, "long"), order),
        "ppm-model",
    )
    sums = sum_over_keys(docs, extract_ngrams, model, ["code_bits"], broadcast_bytes)
    score = -F.col("code_bits") * F.log10(F.lit(2.0))
    return sums.select(
        "doc_id", F.col("n_keys").alias("n_bytes"), score.alias("score"), "code_bits"
    )


def compute_code_lengths(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute ``code_bits`` for each ``key`` (symbol in the low byte, context in the higher bytes).

    The context trie is stored as one edge table per depth. Each node has at most 256 symbols and
    256 children, so the aggregations have no hot keys, however skewed the text is.

    A symbol unseen in a context escapes to the next shorter context, with an escape count equal to
    the number of distinct symbols (method C). Symbols seen in the longer context, which include
    those of all longer ones, are excluded there. After an escape from the root, all unseen bytes
    are equally likely.
    """
    levels = [ngram_counts]
    for depth in range(order, 0, -1):
        by_suffix = levels[-1].groupBy(_last_bytes(depth).alias("key"))
        levels.append(
            by_suffix.agg(*[F.sum(name).alias(name) for name in ("n_all", "n_train")])
        )

    count = F.col("n_train")
    context_window = Window.partitionBy("context")
    context_counts = {
        "total": F.sum(count).over(context_window),
        "n_seen": F.count_if(count > 0).over(context_window),
    }
    root, *higher_orders = (
        level.withColumn("context", F.shiftright("key", 8)) for level in levels[::-1]
    )
    edges = root.withColumns(context_counts).withColumn(
        "fallback", F.log2(256 - F.col("n_seen"))
    )
    for depth, level in enumerate(higher_orders, 1):
        parent_stats = F.struct("n_train", "total", "n_seen", "fallback").alias(
            "shorter"
        )
        parents = edges.select(F.col("key").alias("suffix"), parent_stats).hint("merge")
        backoff = F.col("shorter")
        excluded = F.sum(F.when(count > 0, backoff.n_train).otherwise(0)).over(
            context_window
        )
        edges = level.join(parents, _last_bytes(depth) == F.col("suffix"))
        edges = edges.withColumns({**context_counts, "excluded": excluded})
        total = backoff.total - F.col("excluded")
        n_seen = backoff.n_seen - F.col("n_seen")
        edges = edges.withColumn(
            "fallback",
            _symbol_cost_bits(backoff.n_train, total, n_seen, backoff.fallback),
        )
    bits = _symbol_cost_bits(count, F.col("total"), F.col("n_seen"), F.col("fallback"))
    return edges.select("key", "n_all", bits.alias("code_bits"))


@keeps_only_result
def unigram_scores(
    docs: DataFrame, is_training: Column, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``score`` per ``doc_id``.

    Uses add-one (Laplace) smoothing, with a single extra entry for all out-of-vocabulary words.
    """
    docs = _with_training_flag(docs, is_training)
    counts = count_keys(docs, _tokenize, "string")
    count = F.col("n_train")
    n_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum(count)), F.count_if(count > 0)
    ).first()
    value_columns = {
        "score": F.log10((count + 1) / (n_tokens + n_distinct + 1)),
        "n_known": (count > 0).cast("double"),
    }
    sums = sum_over_keys(
        docs,
        _tokenize,
        counts.withColumns(value_columns),
        list(value_columns),
        broadcast_bytes,
    )
    return sums.select(
        "doc_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "score",
    )


def _with_training_flag(docs: DataFrame, is_training: Column) -> DataFrame:
    return select_texts_by_id(docs, is_training=is_training.eqNullSafe(True))


def _last_bytes(n: int) -> Column:
    return F.col("key").bitwiseAND(256**n - 1)


def _symbol_cost_bits(
    count: Column, total: Column, n_seen: Column, fallback: Column
) -> Column:
    """Return a symbol's code length in one context. Escaping is free if it has no symbols left."""
    return (
        F.when(count > 0, F.log2((total + n_seen) / count))
        .when(n_seen > 0, F.log2((total + n_seen) / n_seen) + fallback)
        .otherwise(fallback)
    )


def _words(texts: pa.Array) -> pa.ListArray:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    nonempty = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    return pa.ListArray.from_arrays(
        np.searchsorted(nonempty, token_lists.offsets), tokens.take(nonempty)
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as the end marker."""
    words = _words(texts)
    offsets = words.offsets.to_numpy()
    n_words = len(words.values)
    with_end_marker = pa.concat_arrays(
        [words.values, pa.array([""], words.values.type)]
    )
    tokens = with_end_marker.take(np.insert(np.arange(n_words), offsets[1:], n_words))
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), tokens)


def _extract_byte_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte of a text, including the end marker, into an int64 with its context."""
    words = _words(texts)
    text_bytes = RaggedArray.of_texts(
        pc.binary_join(words, pa.scalar(" ", words.values.type))
    )
    boundary_positions = np.concatenate(
        [np.repeat(text_bytes.bounds[:-1], order), text_bytes.bounds[1:]]
    )
    padded = np.insert(text_bytes.values, boundary_positions, BOUNDARY)
    starts = text_bytes.bounds[:-1] + (order + 1) * np.arange(len(text_bytes))
    ngrams = sliding_uint64(padded)[
        concat_ranges(starts, text_bytes.sizes + 1)
    ].byteswap(inplace=True)
    ngrams >>= np.uint64(8 * (7 - order))
    return RaggedArray.of_sizes(ngrams.view(np.int64), text_bytes.sizes + 1).to_lists()
