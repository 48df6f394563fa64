"""Tests for byte-pair encoding and token files, with the ``tokenizers`` library as reference."""

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarn.llm import bpe, token_files, tokenizing
from tarn.sources.files import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words

PARTS = [*" \n\t\r\x1c\x85\u00a0\u2003\u3000\u180e'<é7٣中\U0001f600"]
PARTS += ["\n\n", "'ll", "aa", "<|endoftext|>"]
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a\n\n<|endoftext|> b",
            *(" ".join(random_words(n, 300)) for n in range(20)),
        ]
    ),
    (None, "no id"),
    (4, "same id"),
    (4, "same id"),
]


@pytest.fixture(scope="module", autouse=True)
def library_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=4))
def test_both_encoders_match_library_on_whitespace(definition, library_ids, texts):
    for encoder in (bpe.codec(definition), tokenizing.library_encoder(definition)):
        ids = encoder.encode(pa.array(texts, pa.string()))
        assert ids.to_lists().to_pylist() == [library_ids(text) for text in texts]
        assert bpe.codec(definition).decode(ids) == texts


def test_pretokenization_matches_library_across_unicode_versions(
    definition, library_ids
):
    # The suffix is a single token after a letter or digit, and is split after any other character.
    code_points = [*range(0x80, 0xD800, 7), *range(0xE000, 0x34000, 7)]
    texts = [f"{chr(code_point)}'ll" for code_point in code_points]
    ids = bpe.codec(definition).encode(pa.array(texts))
    assert (
        sum(
            token_ids.tolist() != library_ids(text)
            for token_ids, text in zip(ids, texts)
        )
        == 0
    )


def test_encoder_is_correct_after_cache_eviction(library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 500)
    encoder = tokenizing.TextEncoder(lambda words: [*map(library_ids, words)], [])
    for text in (" ".join(random_words(seed % 3, 100)) for seed in range(7)):
        assert encoder.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_equal_rank_merges_apply_left_to_right_and_stale_merges_are_skipped():
    merges = {(1, 1): (0, 2), (2, 1): (1, 3), (1, 4): (2, 5)}
    assert bpe.merge_symbols([1, 1, 1, 1, 1, 4], merges) == [2, 3, 4]
    assert bpe.merge_symbols([], merges) == []


def test_encode_decode_round_trips_every_row(spark, library_ids):
    docs_df = make_documents_df(spark, ROWS)
    expected = sorted(((i, library_ids(text), text or "") for i, text in ROWS), key=str)
    assert sorted(map(tuple, bpe.round_trip(docs_df).collect()), key=str) == expected
    decoded_rows = bpe.decode(bpe.encode(docs_df)).collect()
    assert sorted(row.text for row in decoded_rows) == sorted(
        text or "" for _, text in ROWS
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library_ids):
    truncated_ids = library_ids("\U0001f600")[:1]
    rows = [(1, None), (2, [64, None, -1, 10**6, 65]), (3, truncated_ids)]
    decoded_df = bpe.decode(
        create_dataframe(spark, rows, "doc_id long, ids array<int>")
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "ab", 3: "\ufffd"}


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, {}),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**31 - 1), max_size=50), st.sampled_from([1, 8]), st.data()
)
def test_frame_round_trips_any_range(ids, plane_bits, data):
    frame = token_files.Frame.pack(np.array(ids, np.int32), 7, plane_bits)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, 60))
    assert (
        frame.unpack().tolist() == ids
        and frame.unpack(start, stop).tolist() == ids[start:stop]
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_contain_all_rows_in_order(
    spark, library_ids, tmp_path, as_if_large, plane_bits
):
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        make_documents_df(spark, ROWS), output_dir, block_ids=100, plane_bits=plane_bits
    )
    sorted_rows = sorted(
        ROWS, key=lambda row: (-1 if row[0] is None else row[0], row[1] or "")
    )
    ids = [[*library_ids(text), 0] for _, text in sorted_rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(sorted_rows, starts, ids)
    ]
    assert (
        token_files.read_documents(spark, output_dir).orderBy("start").collect()
        == expected
    )

    token_stream = sum(ids, [])
    start = len(token_stream) - 9050
    stop = len(token_stream) - 130
    chunks = (
        token_files.read_id_range(spark, output_dir, start, stop)
        .orderBy("start")
        .collect()
    )
    assert (
        len(chunks) > 1
        and sum((chunk.ids for chunk in chunks), []) == token_stream[start:stop]
    )


def test_empty_table_produces_empty_token_files(spark, tmp_path):
    token_files.write_token_files(make_documents_df(spark, {}), str(tmp_path))
    assert token_files.read_documents(spark, str(tmp_path)).isEmpty()
    assert bpe.round_trip(make_documents_df(spark, {})).isEmpty()
