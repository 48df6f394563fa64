"""Spark joins for passage-level deduplication.

Edge cases: null texts and texts shorter than a passage produce no repeats. Rows with a null
``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated to their maximum text
value. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray, concat_ranges, find_true_runs, permute_uint64
from tarn.llm.corpus import select_texts_by_id
from tarn.llm.passages.holders import ShingleIndex, hash_isin
from tarn.llm.passages.probes import choose_probes
from tarn.llm.passages.signatures import shared_signatures
from tarn.llm.passages.windows import (
    PassageRule,
    SourceShingleIndex,
    build_compact_windows,
    find_matched_starts,
    flag_repetitive_positions,
    subtract_intervals,
    find_candidate_ranges,
    rolling_sum,
)
from tarn.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    slice_text_batches,
)
from tarn.llm.words import SHINGLE_WORDS, karp_rabin, ngrams, split_words
from tarn.operators.joins import Lookup, lookup_join
from tarn.session import session_settings
from tarn.workspace import keeps_only_result, materialize_to_parquet

# A source's excerpts are verified in chunks of this cost. The source is replicated to each chunk.
_PIECE_LOAD = 1 << 20
_LOAD_PER_EXCERPT = 1 << 13
_LOAD_PER_TILE_ROW = 1 << 10
# Sized so that a slice's hash table fits in the CPU cache.
_CHECK_BYTES = 1 << 18
# Each round of the near-duplicate search covers this many times more documents per shingle.
_HOLDER_GROWTH = 16
# Larger than the word count of any document.
_TEXT_SPACING = 1 << 32
# Arrow batches for Python workers are allocated off-heap, and a row here can be many kilobytes.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_RUNS_TYPE = "array<array<long>>"
_RANGES_TYPE = "array<struct<source_id long, first_word long, end_word long>>"
_PROBES_TYPE = (
    "array<struct<signature long, frequency long, holder long, first long, last long>>"
)
_REPEATS_SCHEMA = (
    f"doc_id long, source_id long, first_word long, end_word long, copied {_RUNS_TYPE}"
)


@keeps_only_result
def find_repeats(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return duplicate passages as ``doc_id``, ``source_id``, ``first_word`` and ``end_word``.

    Each zero-based word range duplicates text in a source with a smaller id. Ranges may overlap.

    Each window is verified against the first document with the same MinHash, so the number of
    checks is linear in the number of copies, not quadratic. This matches a copy to its original
    unless their shared MinHashes also occur before the original, which leaves both unresolved.
    Unresolved passages are joined on 128-bit fingerprints to find exact duplicates, and the rest
    are verified against the documents that contain their rarest shingles.

    Every exact duplicate is reported with the first document that contains it. So is every near
    duplicate that shares enough MinHashes with its original, wherever else they occur. The default
    rule misses about 1 in 13,000 minimum-length passages at the similarity threshold.
    """
    docs = select_texts_by_id(docs)
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        candidates = _suspects(docs, rule)
        repeats = _verify(candidates, docs, rule)
        starts = candidates.selectExpr("doc_id", "familiar AS starts").where(
            F.size("starts") > 0
        )
        exact_candidates = lookup_join(docs, starts, ["doc_id"])
        repeats = repeats.unionByName(_exact_repeats(exact_candidates, rule))
        near_candidates = lookup_join(
            docs, _find_unresolved_passages(candidates, "agreeing", repeats), ["doc_id"]
        )
        repeats = _with_near_repeats(
            repeats, _shared_shingles(near_candidates, rule), docs, rule
        )
    return _drop_transitive_repeats(repeats).drop("copied")


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove ``repeats`` from the documents, keeping only the first occurrence of each passage.

    Returns ``doc_id``, ``has_repeat`` (as a copy or as a source), ``n_words``, ``n_removed_words``
    and the remaining ``text``. Whitespace following a removed word is also removed.
    """
    removal_range = F.struct("first_word", "end_word").alias("cut")
    sources = repeats.select("source_id").distinct().withColumn("cut", F.lit(None))
    removals = repeats.select("doc_id", removal_range).union(sources).groupBy("doc_id")
    removals = removals.agg(F.collect_list("cut").alias("cuts"))
    schema = "doc_id long, has_repeat boolean, n_words long, n_removed_words long, text string"
    return map_texts(
        lookup_join(select_texts_by_id(docs), removals, ["doc_id"], "left"),
        _remove_passages,
        schema,
    )


def _shingles(texts: pa.Array) -> RaggedArray:
    return ngrams(split_words(texts).hashes, SHINGLE_WORDS)


def _find_shared_windows(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return compact windows whose MinHash is in multiple documents, with the first as source."""

    def compute_windows(batch: pa.RecordBatch) -> Columns:
        shingles = _shingles(batch["text"])
        windows = [
            build_compact_windows(shingles, rule.width, seed)
            for seed in range(rule.n_hashes)
        ]
        doc_indices, *columns = np.hstack(windows)
        return [batch["doc_id"].take(doc_indices), *columns]

    return shared_signatures(
        docs, compute_windows, "doc_id long, signature long, first int, last int"
    )


def _filter_earlier_matches(shared: DataFrame) -> DataFrame:
    """Keep rows whose signature also occurs in an earlier document."""
    return shared.where(F.col("source_id") < F.col("doc_id"))


def _tables(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of numeric structs to a 2D array with one row per field."""
    flat = np.stack(lists.flatten().flatten(), axis=1)
    return [
        records.T
        for records in RaggedArray.of_sizes(flat, lists.value_lengths().to_numpy())
    ]


@keeps_only_result
def _suspects(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the word ``ranges`` to verify per ``doc_id``, each against a single source.

    ``familiar`` holds the start positions of passages whose signatures all occur in earlier
    documents. ``agreeing`` holds those where at least ``rule.n_agreeing`` signatures do.
    """

    def merge_intervals(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            yield [batch["doc_id"], *_join_windows(batch["windows"], rule)]

    window_list = F.collect_list(F.struct("source_id", "first", "last")).alias(
        "windows"
    )
    schema = f"doc_id long, ranges {_RANGES_TYPE}, familiar {_RUNS_TYPE}, agreeing {_RUNS_TYPE}"
    windows = _filter_earlier_matches(_find_shared_windows(docs, rule))
    candidates = map_batches(
        windows.groupBy("doc_id").agg(window_list), merge_intervals, schema
    )
    return candidates.where(F.size("ranges") > 0)


def _join_windows(
    window_lists: pa.ListArray, rule: PassageRule
) -> Iterator[pa.ListArray]:
    """Yield the ``ranges``, ``familiar`` and ``agreeing`` columns from the matched windows.

    Documents are offset into disjoint ranges of one axis so they can be processed in a single pass.
    """
    doc_bounds = np.arange(len(window_lists) + 1) * _TEXT_SPACING
    doc_offsets = doc_bounds[:-1] + rule.n_words
    windows = np.stack(window_lists.flatten().flatten())
    windows[1:] += doc_offsets.repeat(window_lists.value_lengths().to_numpy())

    def to_doc_positions(positions: np.ndarray) -> np.ndarray:
        return np.maximum(positions - doc_offsets[positions // _TEXT_SPACING], 0)

    ranges = np.array(find_candidate_ranges(windows, rule), np.int64).reshape(-1, 3)
    source_ids, first, end = ranges[np.argsort(ranges[:, 1], kind="stable")].T
    names = ["source_id", "first_word", "end_word"]
    candidates = pa.StructArray.from_arrays(
        [source_ids, to_doc_positions(first), to_doc_positions(end)], names
    )
    yield pa.ListArray.from_arrays(np.searchsorted(first, doc_bounds), candidates)
    for min_matches in (rule.n_hashes, rule.n_agreeing):
        runs = find_matched_starts(windows, min_matches).T
        pairs = RaggedArray.of_sizes(
            to_doc_positions(runs.ravel()), np.full(len(runs), 2)
        ).to_lists()
        yield pa.ListArray.from_arrays(np.searchsorted(runs[:, 0], doc_bounds), pairs)


def _excerpts(suspects: DataFrame) -> DataFrame:
    """Extract the text of each candidate range to avoid shuffling whole documents."""

    def extract_excerpts(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        doc_indices = np.repeat(np.arange(len(batch)), batch["ranges"].value_lengths())
        source_ids, first, end = map(np.asarray, batch["ranges"].flatten().flatten())
        offsets = words.hashes.bounds[doc_indices]
        last = np.minimum(end, words.hashes.sizes[doc_indices]) - 1
        byte_ranges = zip(words.starts[offsets + first], words.ends[offsets + last])
        excerpts = [
            words.texts.values[start:stop].tobytes() for start, stop in byte_ranges
        ]
        return [source_ids, batch["doc_id"].take(doc_indices), first, excerpts]

    return map_texts(
        suspects,
        extract_excerpts,
        "source_id long, doc_id long, offset long, text binary",
    )


@keeps_only_result
def _verify(suspects: DataFrame, docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the repeats in the candidate ranges, with exact-match start positions in ``copied``."""
    candidate_docs = lookup_join(docs, suspects.select("doc_id", "ranges"), ["doc_id"])
    excerpts = materialize_to_parquet(_excerpts(candidate_docs), "excerpts")
    n_pieces = F.ceil(F.sum(F.octet_length("text") + _LOAD_PER_EXCERPT) / _PIECE_LOAD)
    piece_counts = Lookup(
        excerpts.groupBy("source_id").agg(n_pieces.alias("n_pieces")), ["source_id"]
    )
    sources = docs.selectExpr(
        "doc_id AS source_id", "doc_id", "0L AS offset", "binary(text) AS text"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    excerpt_salt = F.pmod(F.xxhash64("doc_id", "offset"), "n_pieces")
    salted = piece_counts.join(sources).withColumn("piece", all_salts)
    salted = salted.union(piece_counts.join(excerpts).withColumn("piece", excerpt_salt))

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for pieces in _slice_on_piece_boundaries(batches):
            if rows := list(_check_pieces(pieces, rule)):
                yield list(zip(*rows))

    pieces = salted.withColumn("piece", F.xxhash64("source_id", "piece")).drop(
        "n_pieces"
    )
    return map_batches(
        pieces.repartition("piece").sortWithinPartitions("piece"),
        verify_batches,
        _REPEATS_SCHEMA,
    )


def _slice_on_piece_boundaries(batches: Batches) -> Batches:
    """Re-slice batches sorted by ``piece`` so that no piece spans two slices."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_text_batches(batches, _CHECK_BYTES):
        piece_ids = batch["piece"].to_numpy()
        if split_index := int(np.searchsorted(piece_ids, piece_ids[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, split_index)])
            pending = []
        pending.append(batch.slice(split_index))
    if pending:
        yield pa.concat_batches(pending)


def _check_pieces(batch: pa.RecordBatch, rule: PassageRule) -> Iterator[tuple]:
    """Prefilter excerpts by shingle overlap, then verify them against their piece's source."""
    names = ("piece", "doc_id", "source_id", "offset")
    piece_ids, doc_ids, source_ids, offsets = (batch[name].to_numpy() for name in names)
    shingles = _shingles(batch["text"])
    is_source = doc_ids == source_ids
    keys = RaggedArray(
        shingles.values + piece_ids.repeat(shingles.sizes), shingles.bounds
    )
    in_source = is_source.repeat(shingles.sizes)
    excerpts = keys.where(~in_source)
    n_matched = rolling_sum(
        hash_isin(excerpts.values, keys.values[in_source]), rule.width
    )
    starts = np.flatnonzero(n_matched >= rule.width - rule.max_lacking)
    row_indices = excerpts.owners
    starts = starts[row_indices[starts] == row_indices[starts + rule.width - 1]]
    source_rows = dict(zip(piece_ids[is_source], np.flatnonzero(is_source)))
    for piece_id, rows in groupby(
        np.flatnonzero(np.bincount(row_indices[starts])), piece_ids.__getitem__
    ):
        source_index = SourceShingleIndex(shingles[source_rows[piece_id]], rule)
        for row in rows:
            for match in source_index.check(shingles[row]):
                yield _build_repeat_row(
                    doc_ids[row], offsets[row], source_ids[row], *match
                )


def _build_repeat_row(
    doc_id: int,
    offset: int,
    source_id: int,
    first: int,
    end: int,
    runs: list[list[int]],
) -> tuple:
    copied = [(offset + low, offset + high) for low, high in runs]
    return doc_id, source_id, offset + first, offset + end, copied


def _find_unresolved_passages(
    suspects: DataFrame, kind: str, repeats: DataFrame
) -> DataFrame:
    """Return, per ``doc_id``, the passage ``starts`` in column ``kind`` with no exact match."""

    def subtract_exact_matches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            runs = zip(batch[kind].to_pylist(), batch["copied"].to_pylist())
            yield [
                batch["doc_id"],
                [subtract_intervals(starts, copied or []) for starts, copied in runs],
            ]

    exact_matches = repeats.groupBy("doc_id").agg(
        F.flatten(F.collect_set("copied")).alias("copied")
    )
    passages = suspects.select("doc_id", kind).where(F.size(kind) > 0)
    joined = passages.join(exact_matches.hint("merge"), "doc_id", "left")
    unresolved = map_batches(
        joined, subtract_exact_matches, f"doc_id long, starts {_RUNS_TYPE}"
    )
    return unresolved.where(F.size("starts") > 0)


@keeps_only_result
def _exact_repeats(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Find exact duplicates among passages that begin in each document's ``starts`` intervals."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        low, high = batch["starts"].flatten().flatten().to_numpy().reshape(-1, 2).T
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["starts"].value_lengths()
        ).repeat(high - low)
        words = split_words(batch["text"]).hashes
        starts = concat_ranges(low, high - low)
        positions = words.bounds[doc_indices] + starts
        halves = [
            karp_rabin(permute_uint64(words.values, seed), rule.n_words)[positions]
            for seed in (0, 1)
        ]
        return [batch["doc_id"].take(doc_indices), *halves, starts, starts]

    schema = "doc_id long, low_half long, high_half long, first int, last int"
    exact_matches = _filter_earlier_matches(
        shared_signatures(
            docs,
            compute_fingerprints,
            schema,
            n_keys=2,
            condense=_merge_consecutive_passages,
        )
    )
    # Gaps and islands: adjacent runs are preceded by the same number of uncovered start positions.
    ordered_window = Window.partitionBy("doc_id", "source_id").orderBy("first")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_starts = F.sum(F.col("last") - F.col("first") + 1).over(cumulative_window)
    runs = exact_matches.withColumn("run", F.col("last") - n_starts).groupBy(
        "doc_id", "source_id", "run"
    )
    first = F.min("first").cast("long")
    last = F.max("last").cast("long")
    end_word = (last + rule.n_words).alias("end_word")
    copied = F.array(F.array(first, last + 1)).alias("copied")
    return runs.agg(first.alias("first_word"), end_word, copied).drop("run")


def _merge_consecutive_passages(
    passages: dict[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Merge consecutive passages with the same document and source into a single row."""
    doc_ids, source_ids, first, last = map(
        passages.get, ("doc_id", "source_id", "first", "last")
    )
    is_boundary = np.ones(len(doc_ids) + 1, bool)
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (
        source_ids[1:] != source_ids[:-1]
    )
    is_boundary[1:-1] |= first[1:] != last[:-1] + 1
    runs = {name: column[is_boundary[:-1]] for name, column in passages.items()}
    return runs | {"last": last[is_boundary[1:]]}


@keeps_only_result
def _shared_shingles(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each occurrence of a shingle shared across documents by the passages at ``starts``."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        shingles = _shingles(batch["text"])
        in_passage = np.zeros(len(shingles.values), bool)
        for offset, runs in zip(shingles.bounds, batch["starts"].to_pylist()):
            for low, high in runs:
                in_passage[offset + low : offset + high + rule.width - 1] = True
        selected = shingles.where(in_passage)
        positions = np.flatnonzero(in_passage) - shingles.bounds[selected.owners]
        is_repetitive = flag_repetitive_positions(selected.values, rule.width)
        return [
            batch["doc_id"].take(selected.owners),
            selected.values,
            positions,
            is_repetitive,
        ]

    schema = "doc_id long, signature long, place long, repetitive boolean"
    shingles = shared_signatures(docs, extract_shingles, schema, flags=["repetitive"])
    return shingles.withColumn("repetitive", F.col("repetitive").cast("long"))


def _with_near_repeats(
    repeats: DataFrame, shingles: DataFrame, docs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Add near duplicates, widening the search until passages are resolved or sources run out."""
    has_earlier_source = F.col("source_id") < F.col("doc_id")
    shingle_list = F.collect_list(
        F.struct("place", "signature", "frequency", "source_id", "repetitive")
    )
    doc_shingles = (
        shingles.where(has_earlier_source)
        .groupBy("doc_id")
        .agg(shingle_list.alias("known"))
    )
    pending = _build_initial_probes(doc_shingles, repeats, rule)
    # Rank all but the first document by hash, so no task has to sort a frequent shingle's rows.
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
    rank = F.when(has_earlier_source, hash_fraction * F.col("frequency")).otherwise(0)
    low, high = 0, _HOLDER_GROWTH
    while not pending.isEmpty():
        candidate_sources = shingles.where((rank >= low) & (rank < high))
        new_repeats = _near_repeats(pending, candidate_sources, docs, rule)
        repeats = repeats.unionByName(new_repeats)
        pending = _advance_probes(pending, new_repeats, high, rule)
        low, high = high, high * _HOLDER_GROWTH
    return repeats


def _build_initial_probes(
    doc_shingles: DataFrame, repeats: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the unresolved word ranges (``open``) and their ``probes`` for each ``doc_id``."""

    def select_probes(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
        for shared_shingles, matched_ranges in zip(
            _tables(batch["known"]), batch["found"].to_pylist()
        ):
            yield choose_probes(shared_shingles, matched_ranges or [], rule)

    return _store_probes(doc_shingles, repeats, select_probes)


def _advance_probes(
    waiting: DataFrame, repeats: DataFrame, next_rank: int, rule: PassageRule
) -> DataFrame:
    """Keep probes that have unchecked sources and overlap words not covered by ``repeats``."""

    def select_probes(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
        for row in batch.to_pylist():
            unresolved = subtract_intervals(row["open"], row["found"] or [])
            probes = [
                probe
                for probe in row["probes"]
                if any(
                    probe["first"] < end and start < probe["last"] + rule.n_words
                    for start, end in unresolved
                )
            ]
            yield unresolved, probes

    remaining_probes = F.filter("probes", lambda probe: probe["frequency"] > next_rank)
    waiting = waiting.withColumn("probes", remaining_probes).where(F.size("probes") > 0)
    return _store_probes(waiting, repeats, select_probes)


def _store_probes(
    docs: DataFrame,
    repeats: DataFrame,
    select_probes: Callable[[pa.RecordBatch], Iterator[tuple[list, list]]],
) -> DataFrame:
    def build_probe_columns(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            yield [batch["doc_id"], *map(list, zip(*select_probes(batch)))]

    matched_ranges = F.collect_set(F.array("first_word", "end_word")).alias("found")
    joined = docs.join(
        repeats.groupBy("doc_id").agg(matched_ranges).hint("merge"), "doc_id", "left"
    )
    schema = f"doc_id long, open {_RUNS_TYPE}, probes {_PROBES_TYPE}"
    return materialize_to_parquet(
        map_batches(joined, build_probe_columns, schema).where(F.size("probes") > 0),
        "probes",
    )


@keeps_only_result
def _near_repeats(
    waiting: DataFrame, holders: DataFrame, docs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Match unresolved word ranges against the documents in ``holders`` that contain their probes.

    Excerpts and candidate sources are grouped by the first document containing a probe, then
    compared in tiles that pair one bounded block from each side. Each text is shuffled once per
    block on the other side, and candidate pairs are never materialized.
    """
    single_probe_rule = replace(rule, n_agreeing=1)

    def merge_intervals(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            probes_by_doc = _tables(batch["probes"])
            yield [
                batch["doc_id"],
                [
                    find_candidate_ranges(probes[2:], single_probe_rule)
                    for probes in probes_by_doc
                ],
            ]

    candidate_ranges = map_batches(
        waiting, merge_intervals, f"doc_id long, ranges {_RANGES_TYPE}"
    )
    excerpts = _excerpts(lookup_join(docs, candidate_ranges, ["doc_id"]))
    excerpts = excerpts.join(waiting.select("doc_id", "open"), "doc_id")
    probe_signatures = waiting.select(
        F.explode("probes.signature").alias("signature")
    ).distinct()
    holders = lookup_join(holders, probe_signatures, ["signature"]).groupBy("doc_id")
    sources = lookup_join(
        docs, holders.agg(F.collect_set("source_id").alias("groups")), ["doc_id"]
    )
    excerpts = excerpts.withColumn("groups", F.array("source_id")).drop("source_id")
    combined = materialize_to_parquet(
        excerpts.unionByName(sources, allowMissingColumns=True), "partners"
    )
    combined = combined.withColumn("group", F.explode("groups")).drop("groups")
    return map_groups(
        _replicate_to_tiles(combined),
        "tile",
        partial(_check_tile, rule=rule),
        _REPEATS_SCHEMA,
    )


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each excerpt to every block of sources in its ``group``, and vice versa."""
    is_source = F.col("offset").isNull()
    load = F.least(
        (F.octet_length("text") + _LOAD_PER_TILE_ROW) / _PIECE_LOAD, F.lit(1.0)
    )
    block_counts = df.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_source, load))).alias("n_holder_blocks"),
        F.ceil(F.sum(F.when(~is_source, load))).alias("n_excerpt_blocks"),
    )
    n_source_blocks = F.col("n_holder_blocks")
    n_excerpt_blocks = F.col("n_excerpt_blocks")
    block_id = F.pmod(
        F.xxhash64("doc_id", "offset"),
        F.when(is_source, n_source_blocks).otherwise(n_excerpt_blocks),
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_source, n_excerpt_blocks).otherwise(n_source_blocks) - 1
    )
    tiled = lookup_join(df, block_counts.dropna(), ["group"]).withColumn(
        "other", F.explode(other_block_ids)
    )
    tile_id = F.when(is_source, F.xxhash64("group", block_id, "other"))
    tile_id = tile_id.otherwise(F.xxhash64("group", "other", block_id))
    return tiled.select(tile_id.alias("tile"), "doc_id", "offset", "open", "text")


def _check_tile(tile: pa.RecordBatch, rule: PassageRule) -> Iterator[Columns]:
    tile = tile.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
    shingles = _shingles(tile["text"])
    doc_ids = tile["doc_id"].to_numpy()
    is_source = tile["offset"].is_null().to_numpy(zero_copy_only=False)
    sources, excerpts = (
        shingles.take(np.flatnonzero(mask)) for mask in (is_source, ~is_source)
    )
    source_index = ShingleIndex(doc_ids[is_source], sources, excerpts.values, rule)
    rows = []
    excerpt_columns = (
        tile.select(["doc_id", "offset", "open"])
        .filter(~is_source)
        .to_pydict()
        .values()
    )
    for doc_id, offset, runs, excerpt in zip(*excerpt_columns, excerpts):
        is_unresolved = np.zeros(len(excerpt) + SHINGLE_WORDS - 1, bool)
        for first, end in runs:
            is_unresolved[max(first - offset, 0) : max(end - offset, 0)] = True
        for match in source_index.check(doc_id, excerpt, is_unresolved):
            rows.append(_build_repeat_row(doc_id, offset, *match))
    if rows:
        yield list(zip(*rows))


def _drop_transitive_repeats(repeats: DataFrame) -> DataFrame:
    """Drop repeats whose source copied from an earlier source that covers the whole repeat.

    The removed ranges are unaffected, and the intermediate source is still reported as a copy.
    """
    is_covered = F.expr("""
        own.doc_id = other.doc_id AND other.source_id < own.source_id
        AND other.first_word <= own.first_word AND own.end_word <= other.end_word
        AND size(own.copied) > 0
        AND forall(own.copied, a -> exists(other.copied, b -> b[0] <= a[0] AND a[1] <= b[1]))
        """)
    other_repeats = repeats.alias("other").hint("merge")
    return repeats.alias("own").join(other_repeats, is_covered, "left_anti")


def _remove_passages(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    n_removed = np.zeros(len(batch), np.int64)
    for row, removals in enumerate(batch["cuts"].to_pylist()):
        if not removals:
            continue
        starts = (
            RaggedArray(words.starts, words.hashes.bounds)[row]
            - words.texts.bounds[row]
        )
        starts, keep_mask = np.append(starts, len(texts[row])), np.ones(
            len(starts), bool
        )
        for removal in removals:
            keep_mask[removal["first_word"] : removal["end_word"]] = False
        segments = [
            texts[row][starts[low] : starts[high]]
            for low, high in find_true_runs(keep_mask)
        ]
        texts[row], n_removed[row] = (
            b"".join([texts[row][: starts[0]], *segments]),
            (~keep_mask).sum(),
        )
    remaining = pa.array(texts, pa.binary()).view(pa.string())
    return [
        batch["doc_id"],
        batch["cuts"].is_valid(),
        words.hashes.sizes,
        n_removed,
        remaining,
    ]
