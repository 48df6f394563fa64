"""Detect credentials and use ownership counts to distinguish examples from live secrets.

A value published by many unrelated owners comes from documentation or a template. A high-entropy
value with a single owner is probably live. Raw values never leave the scanning task; only their
hashes do.

Edge cases: null text is treated as empty. A null owner or repository counts as a distinct value.
Rows with a null ``doc_id`` are dropped, and duplicate ids are merged into one document using the
maximum text. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.corpus import select_texts_by_id
from tarn.llm.tasks import Batches, Columns, map_batches, slice_text_batches
from tarn.operators.joins import lookup_join
from tarn.workspace import keeps_only_result, materialize_to_parquet

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 50

_MIN_BITS_PER_CHARACTER = 2.5
_SLICE_BYTES = 16 << 20
# Keywords that commonly indicate a placeholder value.
_PLACEHOLDER = re.compile(
    r"example|sample|changeme|placeholder|dummy|your|xxxx", re.IGNORECASE
)


@dataclass(frozen=True)
class Rule:
    """A regex detection rule for secret values of at least ``min_length`` characters.

    The value is the last capture group of ``pattern``, or the whole match if it has no groups.
    Only texts matching ``hint`` are searched; this prefilter runs over whole batches in linear
    time. Base rule matches are always reported; other matches only if classified as live.
    """

    kind: str
    pattern: str
    hint: str
    min_length: int
    is_base: bool = False


_SECRET_NAMES = "(?i:password|passwd|secret|token|api_?key)"
# Documented access token prefixes for common services.
_SERVICE_PREFIXES = (
    "(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)"
)
_LONG_BASE64 = "[A-Za-z0-9+/_-]{32,}"

RULES = (
    Rule(
        "assign",
        _SECRET_NAMES + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _SECRET_NAMES,
        12,
        is_base=True,
    ),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA", 18, is_base=True),
    Rule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16}", 16, is_base=True),
    Rule("service", rf"\b{_SERVICE_PREFIXES}[\w-]+", _SERVICE_PREFIXES, 24),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]+", r"\.eyJ", 40),
    Rule("url", r"://[^\s:/@]++:([^\s/@]++)@", "://", 8),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([\w+/=]++(?:\s++[\w+/=]++)*+)",
        "PRIVATE KEY",
        40,
    ),
    Rule("random", _LONG_BASE64 + "=*", _LONG_BASE64, 32),
)
KINDS = [rule.kind for rule in RULES]
BASE_KINDS = [rule.kind for rule in RULES if rule.is_base]


@keeps_only_result
def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Scan documents for secrets and return one row per finding.

    Each row has ``doc_id``, ``kind``, and ``start`` and ``end`` offsets in code points.
    ``value_hash`` identifies the value. ``n_owners`` and ``n_repositories`` are its corpus-wide
    distinct counts, based on the ``owner`` and ``repository`` columns.

    The ``verdict`` is ``example`` if the value has at least ``example_owners`` owners, or appears
    in at least ``example_repositories`` repositories across multiple owners. Otherwise it is
    ``live`` if the value looks random and ``placeholder`` if not.
    """
    docs = select_texts_by_id(
        docs,
        owner=F.col(owner).cast("string"),
        repository=F.col(repository).cast("string"),
    )
    schema = (
        "doc_id long, owner string, repository string, "
        "kind string, start long, end long, value_hash string, looks_random boolean"
    )
    candidates = materialize_to_parquet(
        map_batches(docs, _scan_batches, schema), "candidates"
    )

    # Each step is partially aggregated before its shuffle, so hot keys do not cause skew.
    occurrences = candidates.select("value_hash", "owner", "repository").distinct()
    counts_by_owner = occurrences.groupBy("value_hash", "owner").count()
    ownership_counts = counts_by_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    is_widely_forked = (F.col("n_owners") > 1) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when((F.col("n_owners") >= example_owners) | is_widely_forked, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    classified = lookup_join(candidates, ownership_counts, ["value_hash"]).withColumn(
        "verdict", verdict
    )
    findings = classified.where(
        F.col("kind").isin(BASE_KINDS) | (F.col("verdict") == "live")
    )
    return findings.drop("owner", "repository", "looks_random")


def _scan_batches(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        hint_mask = np.stack(
            [pc.match_substring_regex(texts, rule.hint) for rule in RULES], axis=1
        )
        candidates = []
        for row_idx in np.flatnonzero(hint_mask.any(axis=1)).tolist():
            text = texts[row_idx].as_py().decode(errors="replace")
            rules = [RULES[rule_idx] for rule_idx in np.flatnonzero(hint_mask[row_idx])]
            candidates += [
                (row_idx, *candidate) for candidate in _find_candidates(text, rules)
            ]
        if candidates:
            row_indices, *columns = zip(*candidates)
            doc_metadata = batch.select(["doc_id", "owner", "repository"]).take(
                list(row_indices)
            )
            yield [*doc_metadata.columns, *columns]


def _find_candidates(
    text: str, rules: list[Rule]
) -> Iterator[tuple[str, int, int, str, bool]]:
    """Yield rule matches in a text, skipping non-base matches fully covered by earlier ones."""
    is_covered = np.zeros(len(text), bool)
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value, (start, end) = match[match.re.groups], match.span()
            if len(value) >= rule.min_length and (
                rule.is_base or not is_covered[start:end].all()
            ):
                is_covered[start:end] = True
                digest = hashlib.sha256(value.encode()).hexdigest()
                yield rule.kind, start, end, digest, _looks_random(value)


def _looks_random(value: str) -> bool:
    probabilities = (count / len(value) for count in Counter(value).values())
    has_high_entropy = (
        -sum(p * log2(p) for p in probabilities) >= _MIN_BITS_PER_CHARACTER
    )
    has_digits_and_letters = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return (
        has_high_entropy and has_digits_and_letters and not _PLACEHOLDER.search(value)
    )
