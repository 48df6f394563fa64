"""Mine templates from log messages.

Numbers and hexadecimal IDs are masked first, leaving far fewer distinct normalized messages
(*shapes*) than log lines. The remaining variable tokens are detected by frequency: a token is
variable if many distinct tokens occur between the same two neighbours, or if it is rare at its
position among messages with the same first token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import lookup_join
from tarn.operators.relational import count_by, filter_not_null
from tarn.workspace import checkpoint

WILDCARD = "<*>"
# A token is rare below this line count, if at least 10x as many lines share the first token.
MIN_SUPPORT = 3
# A position with more distinct tokens than this is a variable rather than a template variant.
MAX_VARIANTS = 8

_HEX = "[0-9a-fA-F]"
_ID = rf"{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}|0x{_HEX}++|(?=[a-fA-F]*+[0-9]){_HEX}{{8,}}+"
_NUMBER = r"[0-9]++(?:\.[0-9]++)*+"
# The lookaheads reject most positions after one character, before the more expensive patterns run.
_VALUE = rf"(?={_HEX})(?:(?=0x|{_HEX}{{8}})\b(?:{_ID})\b|{_NUMBER})"
_WILDCARD_RUN = r"(?<!\S)<\*>(?: <\*>(?!\S))++"


def learn_templates(logs: DataFrame, column: str) -> DataFrame:
    """Return ``shape_id``, ``n_lines``, ``template`` and ``template_id`` for each message shape."""
    shapes = checkpoint(
        count_by(
            filter_not_null(logs, column),
            _normalize_message(column).alias("shape"),
            name="n_lines",
        )
    ).select(
        F.md5("shape").alias("shape_id"),
        "n_lines",
        F.split("shape", " ").alias("words"),
    )
    variable_positions = (
        _find_variable_tokens(shapes)
        .groupBy("shape_id")
        .agg(F.collect_set("place").alias("open"))
    )

    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("open", position), WILDCARD).otherwise(token)

    masked = F.array_join(F.transform("words", mask_token), " ")
    template = F.regexp_replace(masked, _WILDCARD_RUN, WILDCARD)
    return (
        shapes.join(variable_positions, "shape_id", "left")
        .select("shape_id", "n_lines", template.alias("template"))
        .withColumn("template_id", F.xxhash64("template"))
    )


def assign_templates(
    logs: DataFrame, column: str, learned_templates: DataFrame
) -> DataFrame:
    """Add ``template_id`` and ``template`` to each line. Both are null for an unknown shape."""
    keyed_logs = logs.withColumn("shape_id", F.md5(_normalize_message(column)))
    templates = learned_templates.select("shape_id", "template_id", "template")
    return lookup_join(keyed_logs, templates, ["shape_id"], "left").drop("shape_id")


def _normalize_message(column: str) -> Column:
    masked = F.regexp_replace(column, _VALUE, WILDCARD)
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def _find_variable_tokens(shapes: DataFrame) -> DataFrame:
    """Return the ``shape_id`` and position (``place``) of each variable token."""
    tokens = shapes.select("*", F.posexplode("words").alias("place", "word"))
    position = F.col("place")
    neighbours = F.struct(F.get("words", position - 1), F.get("words", position + 1))
    context = {
        "start": F.get("words", 0),
        "around": neighbours,
        "is_alone": F.size("words") == 1,
    }
    tokens = checkpoint(tokens.withColumns(context).drop("words"))
    prefix_counts = shapes.groupBy(F.get("words", 0).alias("start")).agg(
        F.sum("n_lines").alias("n_alike")
    )
    support_keys = ["start", "place", "word"]
    support_counts = tokens.groupBy(support_keys).agg(F.sum("n_lines").alias("support"))
    variant_counts = tokens.groupBy("around").agg(
        F.count_distinct("word").alias("n_wordings")
    )
    for counts, keys in (
        (prefix_counts, ["start"]),
        (support_counts, support_keys),
        (variant_counts, ["around"]),
    ):
        tokens = lookup_join(tokens, counts, keys)
    is_rare = (F.col("support") < MIN_SUPPORT) & (
        F.col("n_alike") >= 10 * F.col("support")
    )
    is_high_cardinality = (F.col("n_wordings") > MAX_VARIANTS) & ~F.col("is_alone")
    return tokens.where(is_rare | is_high_cardinality).select("shape_id", "place")
