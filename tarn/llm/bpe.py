"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file.

All three jobs work row by row without a shuffle, and return ``doc_id`` and their own columns.

Odd input: a null text or list of ids is empty. Null and repeated ``doc_id`` pass through, one row
for each input row. Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tarn.llm.arrays import RaggedArray
from tarn.llm.tasks import Batches, Columns, map_batches, map_texts
from tarn.llm.tokenizing import TextEncoder, broadcast_tokenizer_definition

# How byte-level tokenizers cut a text into the pieces that no merge crosses.
PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The bytes that stand for themselves in a vocabulary. The others are numbered from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PRETOKEN_CACHE_SIZE = 1 << 14
_SLICE_BYTES = 2 << 20
_TOMBSTONE = -1

# For two neighbouring ids: the rank of their merge and the id that it gives.
Merges = Mapping[tuple[int, int], tuple[int, int]]


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The token ``ids`` of each ``text``."""
    definition = broadcast_tokenizer_definition(docs.sparkSession, tokenizer_path)

    def work(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            codec(definition.value).encode(batch["text"]).to_lists(),
        ]

    schema = "doc_id long, ids array<int>"
    return map_texts(docs.select("doc_id", "text"), work, schema, _SLICE_BYTES)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The ``text`` of each list of ``ids``.

    Null and unknown ids are skipped, and bytes that are not UTF-8 become U+FFFD.
    """
    definition = broadcast_tokenizer_definition(encoded.sparkSession, tokenizer_path)

    def work(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                batch["doc_id"],
                codec(definition.value).decode(RaggedArray.of_lists(batch["ids"])),
            ]

    ids = encoded.select("doc_id", F.array_compact("ids").alias("ids"))
    return map_batches(ids, work, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The ``ids`` of each ``text`` and the text ``decoded`` from them, in a single pass."""
    definition = broadcast_tokenizer_definition(docs.sparkSession, tokenizer_path)

    def work(batch: pa.RecordBatch) -> Columns:
        tokenizer = codec(definition.value)
        ids = tokenizer.encode(batch["text"])
        return [batch["doc_id"], ids.to_lists(), tokenizer.decode(ids)]

    schema = "doc_id long, ids array<int>, decoded string"
    return map_texts(docs.select("doc_id", "text"), work, schema, _SLICE_BYTES)


def merge_symbols(ids: list[int], merges: Merges) -> list[int]:
    """Apply merges by rank, and from the left among equals, in ``n log n`` steps.

    The symbols are a doubly linked list and the possible merges wait in a heap. A merge makes its
    neighbours' entries stale. They stay in the heap and are skipped when their turn comes.
    """
    # One dead symbol closes the list at both ends, since index -1 reaches it too.
    symbols = [*ids, _TOMBSTONE]
    before = list(range(-1, len(ids)))
    after = list(range(1, len(ids) + 2))
    queue = [
        (merges[pair], at) for at, pair in enumerate(pairwise(ids)) if pair in merges
    ]
    heapq.heapify(queue)
    while queue:
        merge, left = heapq.heappop(queue)
        right = after[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        previous, following = before[left], after[right]
        after[left], before[following] = following, left
        if found := merges.get((symbols[previous], symbols[left])):
            heapq.heappush(queue, (found, previous))
        if found := merges.get((symbols[left], symbols[following])):
            heapq.heappush(queue, (found, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BytePairCodec:
    """The tables of one tokenizer definition, for use inside a task."""

    def __init__(self, definition: dict) -> None:
        vocabulary = definition["model"]["vocab"]
        letters = _build_char_to_byte_map()
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._byte_ids = {byte: vocabulary[letter] for letter, byte in letters.items()}
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._splitter = Split(Regex(PRETOKEN_PATTERN.pattern), "isolated")

        spelled = {
            number: bytes(map(letters.get, token))
            for token, number in vocabulary.items()
        }
        spelled |= {number: token.encode() for token, number in self._added.items()}
        self._spellings = pa.array(
            [spelled.get(n, b"") for n in range(max(spelled) + 1)]
        )
        self._piece_ids = lru_cache(_PRETOKEN_CACHE_SIZE)(self._merge_piece)
        self._encoder = TextEncoder(
            lambda words: list(map(self._encode_word, words)), self._added
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._encoder.encode(texts)

    def decode(self, ids: RaggedArray) -> list[str]:
        """Concatenate the vocabulary's bytes for each list of ids."""
        known = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        tokens = RaggedArray.of_texts(self._spellings.take(known.values))
        texts = RaggedArray(tokens.values, tokens.bounds[known.bounds])
        return [text.tobytes().decode(errors="replace") for text in texts]

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for piece in self._pieces(part):
                    ids += self._piece_ids(piece)
        return ids

    def _pieces(self, text: str) -> list[str]:
        """Beyond ASCII, what is a letter depends on the Unicode version that the tokenizer uses."""
        if text.isascii():
            return PRETOKEN_PATTERN.findall(text)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _merge_piece(self, piece: str) -> tuple[int, ...]:
        return tuple(
            merge_symbols([self._byte_ids[b] for b in piece.encode()], self._merges)
        )


@lru_cache(maxsize=1)
def codec(definition: str) -> BytePairCodec:
    """The codec of a tokenizer file's text, kept for the life of the Python worker."""
    return BytePairCodec(json.loads(definition))


def _build_char_to_byte_map() -> dict[str, int]:
    others = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    letters = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    return letters | {chr(0x100 + number): byte for number, byte in enumerate(others)}
