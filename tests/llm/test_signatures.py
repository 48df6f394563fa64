"""Tests for bucketed signature matching against a reference group-by on synthetic rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tarn.llm.passages import signatures
from tests.llm.corpora import make_documents_df

SCHEMA = "doc_id long, low long, high long, place long, marked boolean"


@pytest.fixture
def sign():
    """Return a function that parses each word, e.g. ``7,0,1``, as two signature halves and a flag."""

    def parse_signatures(batch):
        rows = [
            (doc_id, pos, *map(int, word.split(",")))
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            )
            for pos, word in enumerate((text or "").split())
        ]
        doc_ids, positions, low, high, flags = np.array(rows, np.int64).reshape(-1, 5).T
        return [doc_ids, low, high, positions, flags > 0]

    return parse_signatures


def reference_shared_signatures(texts, n_keys):
    groups, shared_rows = defaultdict(list), []
    for doc_id, text in texts.items():
        for pos, word in enumerate((text or "").split()):
            *halves, flag = map(int, word.split(","))
            groups[tuple(halves[:n_keys])].append((doc_id, *halves, pos, flag))
    for rows in groups.values():
        if len(doc_ids := {row[0] for row in rows}) > 1:
            is_marked = any(row[-1] for row in rows)
            shared_rows += [
                (*row[:-1], is_marked, min(doc_ids), len(rows)) for row in rows
            ]
    return sorted(shared_rows)


@pytest.mark.parametrize("n_keys", [1, 2])
@pytest.mark.parametrize("hot", [[], [0, 500, 501, 502]])
def test_aggregates_are_exact_regardless_of_hot_key_salting(
    spark, as_if_large, monkeypatch, sign, n_keys, hot
):
    monkeypatch.setattr(
        signatures, "_plan_buckets", lambda *_: (50, np.array(hot, np.int64))
    )
    rng = random.Random(0)
    texts = {
        n: f"0,{n % 2},{int(n == 8)} {rng.randint(-99, 99)},{n % 3},{int(n % 9 == 0)}"
        for n in (-(2**63), *range(200), 2**63 - 1)
    }
    texts |= {
        200: None,
        201: "",
        202: "500,0,0 500,0,1 501,0,0 600,0,0 600,0,0 0,0,0 0,0,0",
    }
    shared_df = signatures.shared_signatures(
        make_documents_df(spark, texts), sign, SCHEMA, n_keys, ["marked"]
    )
    assert sorted(map(tuple, shared_df.collect())) == reference_shared_signatures(
        texts, n_keys
    )


def test_hot_signature_is_distributed_across_buckets(spark, sign):
    texts = {
        n: " ".join(f"{n * 100 + k if k else 7},0,0" for k in range(20))
        for n in range(3000)
    }
    docs_df = make_documents_df(spark, texts)
    n_buckets, hot_keys = signatures._plan_buckets(docs_df, sign)
    _, doc_ids, *_ = signatures._partition_by_bucket(
        sign(docs_df.toArrow()), n_buckets, hot_keys
    )
    bucket_sizes = doc_ids.value_lengths().to_numpy()
    assert hot_keys.tolist() == [7]
    assert (
        bucket_sizes.sum() == 60_000 and bucket_sizes.max() < 1.5 * 60_000 / n_buckets
    )


def test_coalescing_preserves_all_rows_in_bounded_chunks():
    values = np.arange(5 * signatures._BUCKET_SIZE // 2)
    chunks = [[chunk] for chunk in (*np.array_split(values, 10), values[:0])]
    coalesced = [column for (column,) in signatures._coalesce_chunks(iter(chunks))]
    assert len(coalesced) == 3 and np.array_equal(np.concatenate(coalesced), values)
