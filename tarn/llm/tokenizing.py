"""Shared utilities for byte-level tokenizers: definition loading and word-level caching."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tarn.llm.arrays import RaggedArray

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger slices contain more duplicate words, and each slice costs one scan of the word cache.
SLICE_BYTES = 4 << 20

_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 10_000
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def broadcast_tokenizer_definition(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition. The default file is in ``$TOKENIZER_DIR``.

    The file must define a byte-level BPE that does not normalize or otherwise modify its input.
    Truncation and padding settings are ignored.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(definition)):
        raise ValueError(f"{path} does not define a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


class TextEncoder:
    """Batch text encoder that caches token ids per word and calls ``encode_words`` on misses.

    A word starts at the last whitespace character before non-whitespace. Byte-level tokenizers
    also split there, so concatenating the words' ids gives the ids of the full text. Ambiguous
    boundaries are not split: those before multi-byte characters that might be whitespace, and
    those before a possible match for one of the ``added_tokens``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        added_tokens: Iterable[str],
    ) -> None:
        self._encode_words = encode_words
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        ] = False
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        data = RaggedArray.of_texts(texts)
        space_offsets = np.flatnonzero(
            (data.values[:-1] == ord(" ")) | (data.values[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[space_offsets] = self._begins_word[data.values[space_offsets + 1]]
        is_boundary[data.bounds - 1] = False
        is_boundary[data.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(data.values, boundaries).to_binary().dictionary_encode()
        ids = RaggedArray.of_lists(self._look_up(words.dictionary).take(words.indices))
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, data.bounds)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Frequent words tend to be cached early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        is_miss = cache_indices[:-1] < 0
        cache_indices[:-1][is_miss] = len(input_indices) + np.arange(is_miss.sum())
        self._learn(words.filter(is_miss))
        return self._ids.take(cache_indices[:-1])

    def _learn(self, words: pa.Array) -> None:
        id_chunks = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encoded = self._encode_words(
                [word.decode(errors="replace") for word in batch]
            )
            id_chunks.append(pa.array(encoded, self._ids.type))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(id_chunks)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Return an encoder backed by ``tokenizers``, cached for the Python worker's lifetime."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark allocates one core per task, but the library defaults to one thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return TextEncoder(encode_words, [token.content for token in added_tokens])


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [model.get(name) for name in model_options]
    for token in definition["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options.append(set(token["content"]) & set(string.whitespace))
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and "merges" in model and not any(unsupported_options)
