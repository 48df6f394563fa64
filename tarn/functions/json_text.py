"""Strict JSON validation on top of Spark's lenient parser.

``from_json`` ignores trailing content after the first value, reformats numbers read as strings,
and does not distinguish the string ``"{}"`` from the object ``{}``. These expressions work
around those limitations.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarn.functions.evaluation import let

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON grammar tokens (RFC 8259). Possessive quantifiers keep matching linear on long inputs.
_SPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"

_SCALAR = f'"({_STRING_BODY})"|({_NUMBER}|true|false)'
_MARKER = "|"
# From the end of the previous match, consume strings and punctuation up to the next numeric value.
_UP_TO_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)((?>{_NUMBER}))(?!{_SPACE}:)'
# Random, so it cannot collide with input data and only marks strings converted from numbers.
_NUMBER_MARKER = uuid.uuid4().hex


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether ``bracket`` is the first non-whitespace character of ``text``."""
    return text.rlike(rf"\A{_SPACE}\{bracket}")


def end_marker(text: Column) -> Column:
    """Return a sentinel to parse directly after ``text`` to detect trailing content.

    The sentinel is a hash of the text, so the input cannot spoof it.
    """
    return F.xxhash64(text).cast("string")


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value. Return false for null."""
    wrapped = F.concat(F.lit("["), text, F.lit(","), end_marker(text), F.lit("]"))
    return F.coalesce(
        F.get(F.from_json(wrapped, "array<string>", STRICT_OPTIONS), 1)
        == end_marker(text),
        F.lit(False),
    )


def member_tokens(text: Column, names: Sequence[str]) -> Column:
    """Extract the named members of a well-formed JSON object as a struct of tokens.

    Each scalar is converted to a marked string before parsing: strings get the marker as a
    suffix, numbers and booleans as a prefix. Nested values end in a bracket and have neither.
    Decode tokens with ``token_string`` and ``token_literal``.
    """
    marked = F.regexp_replace(text, _SCALAR, f'"$1{_MARKER}$2"')
    parsed = F.from_json(
        marked, string_schema([name + _MARKER for name in names]), STRICT_OPTIONS
    )
    return parsed.cast(string_schema(names))


def member_tokens_in_any_case(text: Column, names: Sequence[str]) -> Column:
    """Like ``member_tokens``, but match keys case-insensitively (ASCII) and use the last match."""
    marked = F.regexp_replace(text, _SCALAR, f'"$1{_MARKER}$2"')

    def extract_tokens(members: Column) -> Column:
        def get_last_match(name: str) -> Column:
            matches = F.filter(
                members,
                lambda m: ascii_lower(m.key) == ascii_lower(F.lit(name + _MARKER)),
            )
            return F.try_element_at(matches, F.lit(-1))["value"].alias(name)

        return F.struct(*map(get_last_match, names))

    return let(
        F.map_entries(F.from_json(marked, "map<string,string>", STRICT_OPTIONS)),
        extract_tokens,
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def protect_numbers(text: Column) -> Column:
    """Convert JSON numbers to marked strings so that the parser cannot reformat them."""
    return F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(value: Column) -> Column:
    """Undo ``protect_numbers`` on a value parsed as a string, restoring the original literals."""
    restored = F.regexp_replace(
        value, rf'"{_NUMBER_MARKER}([^"]*+)"|\A{_NUMBER_MARKER}', "$1"
    )
    return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def token_string(token: Column) -> Column:
    """Return the value of a JSON string token, or null for other tokens."""
    return F.when(token.endswith(_MARKER), F.left(token, F.length(token) - 1))


def token_literal(token: Column) -> Column:
    """Return a JSON number or boolean token verbatim, or null for other tokens."""
    return F.when(
        token.startswith(_MARKER) & ~token.endswith(_MARKER), F.substr(token, F.lit(2))
    )


def string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a nullable string field for each name."""
    return StructType([StructField(name, StringType()) for name in names])
