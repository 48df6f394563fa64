"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tarn.llm import pii, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_documents_df

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(pii.starter_examples(spark))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    parts = [*"@.+- (1é\U0001f600\n", "a.b", "@x.y"]
    parts += ["0255.", "256.", "0.", "19.7", "+49", "5550", CARD_NUMBER]
    rng = random.Random(0)
    texts = dict(
        enumerate([None, "", *("".join(rng.choices(parts, k=60)) for _ in range(300))])
    )
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.personal_data(spark, str(tmp_path))
    rows_by_id = index_by_id(result_df)
    for doc_id, text in texts.items():
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in BASE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        row = rows_by_id[doc_id]
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in BASE_RULES
        )
    assert all(
        sum(row[col_idx] for row in rows_by_id.values()) > 10 for col_idx in range(1, 5)
    )


def test_high_precision_and_recall_on_unseen_examples(spark, detector):
    rows = detector.find(pii.starter_examples(spark, 1000, seed=1)).collect()
    expected = {(row.doc.text, *span) for row in rows for span in row.doc.spans}
    predicted = {(row.doc.text, *span[:3]) for row in rows for span in row.spans}
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_redaction_uses_format_and_context(spark, detector, capsys):
    redactions = {
        "\ufeffé\U0001f600 a@b.test, \ufeff10.0.0.1": "\ufeffé\U0001f600 <EMAIL>, \ufeff<IP>",
        f"pay with {CARD_NUMBER} now": "pay with <CARD> now",
        "write to ann [at] host [dot] org soon": "write to <EMAIL> soon",
        "we are on (212) 555-0147 today": "we are on <PHONE> today",
        "please call 2125550147 today": "please call <PHONE> today",
        "overlap +1 212 555 0147@host.example end": "overlap <PHONE> end",
        "a@b.cd " * 3000: "<EMAIL> " * 3000,
    }
    non_pii_texts = [
        "your order 2125550147 is late",
        "on 2021-03-14 at 10:20:30",
        "7 " * 30_000,
        "a." * 30_000 + "@",
    ]
    expected = redactions | {text: text for text in non_pii_texts + EDGE_CASE_TEXTS}
    docs_df = make_documents_df(spark, [(None, text) for text in expected] * 2)
    docs_df = docs_df.withColumn("a.b", F.col("text"))
    redacted_df = detector.redact(docs_df)
    rows = redacted_df.collect()
    assert redacted_df.columns == docs_df.columns and len(rows) == 2 * len(expected)
    assert {row["a.b"]: row.text for row in rows} == expected
    assert detector.redact(docs_df.limit(0)).isEmpty()
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_fit_detector_rejects_too_few_annotations(spark):
    with pytest.raises(ValueError, match="too few"):
        pii.fit_detector(pii.starter_examples(spark, 0))
