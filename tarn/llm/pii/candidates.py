"""Candidate generation and feature extraction for PII spans.

Strict generators have a validator, and a match that passes it is a *base* span, which is always
redacted. Loose ones favour recall: their spans overlap, and most are dates, versions or order
numbers.

No pattern backtracks over a long run or recurses, so no text can hang the regex engine or overflow
its stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarn.llm.pii.expressions import extract_digits, find_matches, passes_luhn

KINDS = ["email", "ip", "card", "phone", "id"]

# Context words that indicate PII, and words and units that indicate a false positive.
PERSONAL_CUES = (
    "call phone tel mobile cell fax contact telefon téléphone teléfono mail email card visa amex "
    "karte carte tarjeta ssn social passport ip host address"
).split()
TECHNICAL_CUES = (
    "order invoice ref isbn sku serial tracking version build release date since total price "
    "population page part ticket checksum bestellung commande pedido"
).split()
UNITS = "eur usd km kg bytes ms items people".split()


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates matching ``pattern``, with the cheaper ``hint`` regex as a prefilter."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(False)


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
    )


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & passes_luhn(
        extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


_NUMBER = "[0-9][ ().:-]*+[0-9]"
_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"(?: ?[\[(]at[\])] ?| at (?=[\w-]++ dot ))"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

GENERATORS = (
    CandidateGenerator(
        "email", "@", rf"{_MAILBOX}@{_LABEL}(?:\.{_LABEL})++", lambda value: F.lit(True)
    ),
    CandidateGenerator(
        "ip", _NUMBER, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    CandidateGenerator("card", _NUMBER, "[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    CandidateGenerator("phone", _NUMBER, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "card", _NUMBER, r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4,6}){2,3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", _NUMBER, r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "id", _NUMBER, r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", _NUMBER, r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "email",
        r"[\[(]at[\])]| dot ",
        f"{_MAILBOX}{_OBFUSCATED_AT}{_LABEL}(?:{_OBFUSCATED_DOT}{_LABEL})++",
    ),
)


def candidates(text: Column) -> Column:
    """Return the matches of all generators, each with its ``end``, ``kind`` and ``is_base``."""

    def run_generator(generator: CandidateGenerator) -> Column:
        def to_candidate(match: Column) -> Column:
            return (
                match.withField("end", match.start + F.length(match.value))
                .withField("kind", F.lit(generator.kind))
                .withField("is_base", generator.is_valid(match.value))
            )

        return F.transform(find_matches(text, generator.pattern), to_candidate)

    def concat_non_null(arrays: list[Column]) -> Column:
        return F.flatten(F.filter(F.array(arrays), F.isnotnull))

    by_hint = groupby(GENERATORS, lambda generator: generator.hint)
    return concat_non_null(
        [
            F.when(text.rlike(hint), concat_non_null([*map(run_generator, group)]))
            for hint, group in by_hint
        ]
    )


def extract_features(candidate: Column) -> Column:
    """Return an integer array of a candidate's format and context features."""
    value = candidate.value
    before = candidate.before
    after = candidate.after

    def get_match_length(pattern: str) -> Column:
        return F.length(F.regexp_extract(value, pattern, 0))

    def has_cue(cues: list[str]) -> Column:
        return before.rlike(rf"(?iU)\b(?:{'|'.join(cues)})\b")

    format_features = [
        *[candidate.kind == kind for kind in KINDS],
        *[
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[0-9]+", "[a-zA-Z]")
        ],
        *[F.regexp_count(value, F.lit(f"[{char}]")) for char in " (./:+-"],
        F.length(value),
        F.ascii(value),
        get_match_length("[0-9]+"),
        get_match_length("(?<![0-9])[0-9]++$"),
        passes_luhn(extract_digits(value)),
        value.contains("::"),
        value.rlike(
            r"^(?:(?:19|20)\d\d[./-][01]\d[./-]|[0-3]\d[./-][0-3]\d[./-](?:19|20)\d\d)"
        ),
    ]
    context_features = [
        has_cue(PERSONAL_CUES),
        has_cue(TECHNICAL_CUES),
        before.rlike(r"(?:[\w#$€£+]|\w[./-]|\d[ ()]+)\z"),
        after.rlike(r"^(?:\w|[ .,:/-]\d)"),
        after.rlike(rf"(?i)^ ?(?:[%€]|(?:{'|'.join(UNITS)})\b)"),
    ]
    return F.array(
        [feature.cast("int") for feature in (*format_features, *context_features)]
    )
