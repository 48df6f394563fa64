"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.sources.files import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  one  ",
    "ÉCOLE école Straße a\u00a0b \U0001f600 \x00 x\x1cy",
    "same " * 3000,
    "x" * 70_000,
    "x" * 69_999 + "y",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score count key row doc spans label shard node ids n_private cuts kind".split()
)


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeinorst", k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def replace_words(
    words: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    edited_words = list(words)
    for position in positions:
        edited_words[position] = f"edit{tag}x{position}"
    return edited_words


def words_of(text: str | None) -> list[str]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_table))


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable
) -> DataFrame:
    """Build a DataFrame from an ID-to-text mapping or (ID, text) pairs.

    The result has three partitions and extra columns named after the operators' internal columns.
    """
    rows = texts.items() if isinstance(texts, Mapping) else texts
    docs_df = create_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def with_null_and_duplicate_ids(
    texts: Mapping[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Add rows operators must ignore: a null ID, a duplicate row, a duplicate ID with null text."""
    max_id = max(texts)
    return [
        *texts.items(),
        (None, texts[max_id]),
        (max_id, texts[max_id]),
        (max_id, None),
    ]


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
