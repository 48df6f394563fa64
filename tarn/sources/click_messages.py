"""Click message serialization: one UTF-8 JSON object per message, keyed by user.

A valid payload has no keys other than the seven click fields. Missing keys and JSON nulls decode to
null, and duplicate keys use the last value. Text fields accept strings, or numbers and booleans as
written. Integer fields accept numbers (truncated toward zero) or digit strings that fit in 32 bits.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.functions import json_text
from tarn.functions.evaluation import prevent_inlining, let
from tarn.functions.json_text import token_literal, token_string
from tarn.functions.numbers import clamp
from tarn.sources.schemas import CLICK, INT, MESSAGE, TEXT

# Fast path for the plain messages that producers normally send: known keys with unescaped printable
# ASCII strings, short integers or nulls. Schema order is tried first because it matches fastest.
_PLAIN_VALUE_PATTERNS = {TEXT: r'"[ !#-\[\]-~]*"', INT: "-?[1-9][0-9]{0,8}|0"}
_FIELD_PATTERNS = [
    f'"{field.name}": *({_PLAIN_VALUE_PATTERNS[field.dataType]}|null)'
    for field in CLICK
]
_ORDERED_FIELDS_PATTERN = ", *".join(_FIELD_PATTERNS)
_UNORDERED_FIELDS_PATTERN = (
    rf'(?:(?:{"|".join(_FIELD_PATTERNS)})(?:, *(?=")|(?=\}}))){{1,{len(CLICK)}}}'
)
_PLAIN_MESSAGE_PATTERN = rf"(?s)\A(?:\{{(?:{_ORDERED_FIELDS_PATTERN}|{_UNORDERED_FIELDS_PATTERN})(?<end>\}})\z|.*)"

# Emit the fields from whichever alternative matched, then the closing brace, separated by tabs.
# All capture groups are empty for messages that are not plain.
_GROUP_REPLACEMENT = (
    "".join(f"${n}${n + len(CLICK)}\t" for n in range(1, len(CLICK) + 1)) + "${end}"
)


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Serialize each click to a binary ``msg_key`` and ``msg_value``, including null fields."""
    payload = F.to_json(F.struct(*CLICK.names), {"ignoreNullFields": "false"})
    return clicks.select(
        F.col("user_id").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Add the seven click fields to each message, and a ``reason`` that is null if it is valid.

    Rejection reasons are checked in this order: ``empty``, ``not_json``, ``not_object``,
    ``unknown_key``, ``bad_value``. Plain messages are validated and parsed with a single regex
    match; all others fall back to the JSON parser.
    """
    matched = F.regexp_replace(
        F.col("msg_value").cast("string"), _PLAIN_MESSAGE_PATTERN, _GROUP_REPLACEMENT
    )
    return (
        messages.withColumn("_groups", F.split(matched, "\t"))
        .withColumn("_click", _get_decode_expression())
        .withColumn("_click", prevent_inlining(F.col("_click")))
        .select(*messages.columns, "_click.*")
    )


def decode_leniently(payload: Column, schema: StructType) -> Column:
    """Decode to a struct of text and integer fields plus ``reason``, ignoring ASCII case in keys."""
    return _decode_any(payload, schema, any_case=True)


def get_valid_clicks(decoded: DataFrame, *message_columns: str) -> DataFrame:
    """Return the click fields of valid messages in schema order, then ``message_columns``."""
    return decoded.where(F.col("reason").isNull()).select(
        *CLICK.names, *message_columns
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw invalid messages with their rejection reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*MESSAGE.names, "reason")


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out valid messages' raw bytes before persisting, as only the quarantine needs them."""
    is_invalid = F.col("reason").isNotNull()
    return decoded.withColumns(
        {c: F.when(is_invalid, F.col(c)) for c in ("msg_key", "msg_value")}
    )


@cache
def _get_decode_expression() -> Column:
    """Build the decode expression. It is cached because it is large and never changes."""
    groups = F.col("_groups")
    is_plain = F.get(groups, len(CLICK)) == "}"
    return F.when(is_plain, _decode_plain(groups)).otherwise(
        _decode_any(F.col("msg_value"))
    )


def _decode_plain(groups: Column) -> Column:
    def parse_token(token: Column, is_text: bool) -> Column:
        value = F.when((token != "") & (token != "null"), token)
        return F.btrim(value, F.lit('"')) if is_text else value.try_cast("int")

    fields = [
        parse_token(F.get(groups, i), field.dataType == TEXT)
        for i, field in enumerate(CLICK)
    ]
    return _build_decode_result(CLICK, fields, F.lit(None))


def _decode_any(
    payload: Column, schema: StructType = CLICK, any_case: bool = False
) -> Column:
    text = F.try_validate_utf8(payload.cast("string"))
    keys, allowed_keys, tokenize = (
        F.json_object_keys(text),
        F.lit(schema.names),
        json_text.member_tokens,
    )
    if any_case:
        keys, allowed_keys = (
            F.transform(names, json_text.ascii_lower) for names in (keys, allowed_keys)
        )
        tokenize = json_text.member_tokens_in_any_case
    rejection_reason = (
        F.when(F.zeroifnull(F.length(payload)) == 0, "empty")
        .when(~json_text.is_single_json_value(text), "not_json")
        .when(~json_text.starts_with_bracket(text, "{"), "not_object")
        .when(F.size(F.array_except(keys, allowed_keys)) > 0, "unknown_key")
    )
    coerced = let(tokenize(text, schema.names), lambda tokens: _coerce(tokens, schema))
    nulls = [F.lit(None)] * len(schema)
    return let(
        rejection_reason,
        lambda reason: F.when(reason.isNull(), coerced).otherwise(
            _build_decode_result(schema, nulls, reason)
        ),
    )


def _coerce(tokens: Column, schema: StructType) -> Column:
    converters = {TEXT: _token_to_text, INT: _token_to_integer}
    fields = {
        field.name: converters[field.dataType](tokens[field.name]) for field in schema
    }
    cast_failures = [
        tokens[name].isNotNull() & value.isNull() for name, value in fields.items()
    ]
    return _build_decode_result(
        schema,
        fields.values(),
        F.when(reduce(operator.or_, cast_failures), "bad_value"),
    )


def _build_decode_result(
    schema: StructType, fields: Iterable[Column], reason: Column
) -> Column:
    aliased_fields = [value.alias(name) for name, value in zip(schema.names, fields)]
    return F.struct(*aliased_fields, reason.alias("reason"))


def _token_to_text(token: Column) -> Column:
    return F.coalesce(token_string(token), token_literal(token))


def _token_to_integer(token: Column) -> Column:
    digits = token_string(token)
    number = token_literal(token)
    return (
        F.when(digits.rlike(r"\A-?[0-9]++\z"), digits.try_cast("int"))
        .when(number.rlike("[0-9][eE]"), let(number, _truncate_scientific_notation))
        .otherwise(F.substring_index(number, ".", 1).try_cast("int"))
    )


def _truncate_scientific_notation(number: Column) -> Column:
    """Truncate scientific notation toward zero, shifting the decimal point to avoid rounding."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract(number, r"(-?)([0-9]+)\.?([0-9]*)[eE](.*)", group)

    digits = F.regexp_replace(F.concat(extract_group(2), extract_group(3)), r"\A0+", "")
    n_integer_digits = (
        F.length(digits)
        - F.length(extract_group(3))
        + extract_group(4).try_cast("double")
    )
    # Cap the length at 11 digits, which is already enough to overflow a 32-bit integer.
    integer_part = F.rpad(
        digits, clamp(n_integer_digits, 0, 11).cast("int"), F.lit("0")
    )
    return F.concat(extract_group(1), F.lit("0"), integer_part).try_cast("int")
