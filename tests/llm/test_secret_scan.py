"""Tests for secret detection and classification. All credentials here are synthetic."""

import hashlib
import random
import re

from tarn.llm import queries
from tarn.llm.secret_scan import find_secrets
from tarn.sources.files import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_documents_df

BASE_RULES = {
    "assign": (
        "(?i:(password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def base_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    parts = ["token", "API_key", "to\u212aen", "=", " : ", '"', "0123abcd"]
    parts += ["AKIA", "Q7Q7Q7Q", "é\U0001f600", " "]
    rng = random.Random(0)
    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=60)) for _ in range(300)]
        )
    )
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = index_by_id(queries.secret_ownership(spark, str(tmp_path)))
    for doc_id, text in texts.items():
        spans, row = base_spans(text), rows_by_id[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in BASE_RULES
        )
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    example_key = "AKIA" + "Q7W8E9R1T2Y3U4I5"
    live_token = "ghp_" + "a1B2c3D4e5" * 3
    forked_secret = "9f8e7d6c5b4a3210"
    shared_token = "ghp_" + "z9Y8x7W6v5" * 3
    credential_url = "db://admin:" + "k3j4H5g6f7@host"
    rows = [
        (n, f"{example_key} {shared_token}", f"owner{n % 3}", "repo") for n in range(9)
    ]
    rows += [
        (10 + n, f"use {live_token} or {live_token}", None, f"repo{n % 5}")
        for n in range(8)
    ]
    rows += [(20 + n, forked_secret, f"owner{n % 2}", f"repo{n}") for n in range(4)]
    rows += [
        (30, "password=xxxxxxxxxxxxxxxx", "a", None),
        (31, credential_url, "a", None),
    ] * 2
    rows += [(None, live_token, "stranger", "repo")]
    docs_df = create_dataframe(
        spark, rows, "doc_id long, text string, source string, kind string"
    )
    secrets_df = find_secrets(docs_df, repository="kind", example_repositories=4)
    counts_df = secrets_df.groupBy(
        "kind", "n_owners", "n_repositories", "verdict"
    ).count()
    assert set(counts_df.collect()) == {
        ("access", 3, 3, "example", 9),
        ("service", 1, 5, "live", 16),
        ("hex", 2, 4, "example", 4),
        ("assign", 1, 1, "placeholder", 1),
        ("url", 1, 1, "live", 1),
    }
    assert find_secrets(docs_df.limit(0)).isEmpty()
