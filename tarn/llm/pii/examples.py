"""Synthetic annotated sentences for fitting a detector when no labelled data is available."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.pii.candidates import PERSONAL_CUES, TECHNICAL_CUES, UNITS
from tarn.llm.pii.expressions import extract_digits, passes_luhn

N_EXAMPLES = 4000

# Format placeholders for a random digit, letter and hex digit. "!" is a Luhn check digit.
_PLACEHOLDERS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "%": "0123456789abcdef",
}
# Formats that are PII regardless of context.
PII_FORMATS = {
    "email": [
        "????.??@?????.???",
        "????? [at] ???? [dot] ???",
        "????(at)?????.??",
        "???? at ????? dot ???",
    ],
    "ip": ["1##.##.#.1##", "20##:%%%%:%%%%:%%%:%%%%:%%%%:%%:%%%%", "20##:%%%::%%%%:%%"],
    "card": [
        "4##############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "37## ###### ####!",
        "37############!",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ],
    "id": ["###-##-####"],
}
# Formats that are PII only when preceded by a personal cue word.
AMBIGUOUS_FORMATS = {
    "phone": ["##########", "0## #######", "###-####", "### ### ###", "0###/######"],
    "id": ["#########", "### ## ####"],
}
# Dates, times, amounts, versions, codes and ranges.
NON_PII_FORMATS = [
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "20##-0#-2# 1#:3#:0#",
    "1#:2#:3#",
    "19##-20##",
    "# ### ###",
    "#.###.###",
    "#####.##",
    "#.########",
    "1#.#.3####.###",
    "978-#-###-#####-#",
    "978##########",
    "16###########",
    "9###############",
    "??-#######",
    "## ## ## ## ## ## ## ##",
]


def starter_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` containing one value, annotated in ``spans`` if it is PII."""
    formats = [("", "never", fmt) for fmt in NON_PII_FORMATS]
    for pii_rule, by_kind in (
        ("always", PII_FORMATS),
        ("announced", AMBIGUOUS_FORMATS),
    ):
        formats += [
            (kind, pii_rule, fmt) for kind, fmts in by_kind.items() for fmt in fmts
        ]
    kind, pii_rule, fmt = (
        _seeded_choice(list(column), "format") for column in zip(*formats)
    )
    context = _seeded_choice(["personal", "technical", "plain"], "setting")
    cue = (
        F.when(context == "personal", _seeded_choice(PERSONAL_CUES, "cue"))
        .when(context == "technical", _seeded_choice(TECHNICAL_CUES, "cue"))
        .otherwise("?????")
    )
    has_unit = (
        (context == "technical")
        & (pii_rule != "always")
        & (_seeded_randint(2, "has unit") == 0)
    )
    unit = F.when(has_unit, _seeded_choice(UNITS, "unit")).otherwise("????")
    templates = {
        "before": F.concat(
            F.lit("???? "), cue, _seeded_choice([" ", ": ", " ?? ", ". "], "link")
        ),
        "value": fmt,
        "after": F.concat(_seeded_choice([" ", ", ", ". "], "end"), unit),
    }
    ids_df = spark.range(n_examples).select(F.xxhash64("id", F.lit(seed)).alias("id"))
    generated_df = ids_df.select(
        kind.alias("kind"),
        (
            (pii_rule == "always") | (pii_rule == "announced") & (context == "personal")
        ).alias("is_personal"),
        *[
            _fill_placeholders(template, name).alias(name)
            for name, template in templates.items()
        ],
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return generated_df.select(
        F.concat("before", _with_check_digit(F.col("value")), "after").alias("text"),
        F.filter(F.array(span), lambda _: F.col("is_personal")).alias("spans"),
    )


def _seeded_randint(n: int, *salts: Column | str) -> Column:
    """Return an integer in ``[0, n)`` determined only by the row's ``id`` and ``salts``."""
    return F.pmod(F.xxhash64("id", *map(F.lit, salts)), F.lit(n)).cast("int")


def _seeded_choice(options: list[str], salt: str) -> Column:
    return F.lit(options)[_seeded_randint(len(options), salt)]


def _fill_placeholders(template: Column, salt: str) -> Column:
    def fill_char(char: Column, position: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return F.substring(
                F.lit(alphabet), _seeded_randint(len(alphabet), salt, position) + 1, 1
            )

        cases = [
            F.when(char == symbol, sample_char(alphabet))
            for symbol, alphabet in _PLACEHOLDERS.items()
        ]
        return F.coalesce(*cases, char)

    return F.array_join(F.transform(F.split(template, ""), fill_char), "")


def _with_check_digit(value: Column) -> Column:
    options = F.array([F.translate(value, "!", digit) for digit in string.digits])
    valid = F.filter(options, lambda option: passes_luhn(extract_digits(option)))
    return F.when(value.contains("!"), valid[0]).otherwise(value)
