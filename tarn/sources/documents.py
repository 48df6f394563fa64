"""Parse downloaded JSON documents, whose ``body`` should be a single JSON array of objects.

A document that is truncated, has trailing text or contains non-object elements is rejected as
malformed. Values in valid documents are read as text: strings unchanged, and numbers as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from tarn.errors import SchemaMismatchError
from tarn.functions.evaluation import prevent_inlining, let
from tarn.functions.json_text import (
    STRICT_OPTIONS,
    end_marker,
    protect_numbers,
    restore_numbers,
    string_schema,
)
from tarn.sources.schemas import TEXT

# A feed with more distinct keys than this is assumed to store data in its keys and is rejected.
MAX_COLUMNS = 2000

# The record separator never appears in valid JSON, so it can delimit documents (RFC 7464).
_SEPARATOR = "\x1e"


def parse_documents(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``records`` array used by ``explode_records``, or null for a malformed document."""
    records = _parse_json_objects(
        protect_numbers(F.col("body")), string_schema(columns), columns[0]
    )
    return feed.withColumn("records", prevent_inlining(records))


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode valid documents to one row per record, with document metadata and index ``place``."""
    exploded = parsed.select(
        "document_id", "fetched_at", F.posexplode("records").alias("place", "record")
    )
    return exploded.select(
        "document_id", "fetched_at", "place", *_record_columns(exploded)
    )


def get_malformed_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents that could not be parsed as an array of objects."""
    return parsed.where(F.col("records").isNull()).drop("records")


def with_keys(feed: DataFrame) -> DataFrame:
    """Add the distinct ``keys`` of each document's records, or null for a malformed document."""
    records = _parse_json_objects(F.col("body"), MapType(TEXT, TEXT), "end")
    keys = F.array_distinct(F.flatten(F.transform(records, F.map_keys)))
    return feed.withColumn("keys", prevent_inlining(keys))


def infer_columns(
    documents: DataFrame, expected_keys: Sequence[str] = ()
) -> dict[str, str]:
    """Map the documents' ``keys`` and ``expected_keys`` to column names, sorted by column name.

    Keys starting with ``_`` are prefixed with ``key`` to avoid clashing with Spark's internal
    columns. Case-insensitive name collisions are resolved by appending ``_``.
    """
    key_rows = documents.select(F.explode("keys")).distinct().take(MAX_COLUMNS + 1)
    if len(key_rows) > MAX_COLUMNS:
        raise SchemaMismatchError(f"the records have over {MAX_COLUMNS} different keys")
    column_mapping, used_names = {}, set()
    for key in dict.fromkeys(
        [*expected_keys, *sorted((key for (key,) in key_rows), reverse=True)]
    ):
        name = f"key{key}" if key.startswith("_") else key
        while name.lower() in used_names:
            name += "_"
        column_mapping[key] = name
        used_names.add(name.lower())
    return dict(sorted(column_mapping.items(), key=lambda item: item[1]))


def write_json_files(documents: DataFrame, output_dir: str) -> None:
    """Append the raw document bodies to ``output_dir``, one file per task, without a shuffle."""
    documents.select("body").write.mode("append").text(output_dir, lineSep=_SEPARATOR)


def read_json_files(
    spark: SparkSession, path: str, column_mapping: dict[str, str]
) -> DataFrame:
    """Read records from files of one or more multi-line JSON arrays, mapping keys to columns."""
    source_schema = string_schema(list(column_mapping))
    target_schema = string_schema(list(column_mapping.values()))
    records = F.from_json(
        protect_numbers(F.col("value")), ArrayType(source_schema), STRICT_OPTIONS
    )
    documents = spark.read.text(path, lineSep=_SEPARATOR)
    exploded = documents.select(
        F.explode(records.cast(ArrayType(target_schema))).alias("record")
    )
    return exploded.select(_record_columns(exploded))


def _parse_json_objects(
    text: Column, record_type: DataType, sentinel_key: str
) -> Column:
    """Parse an array of objects, or return null. An appended sentinel verifies where it ends."""
    sentinel = end_marker(F.col("body"))

    def extract_valid_records(parsed: Column) -> Column:
        records = F.get(parsed, 0)
        trailer = F.get(parsed, 1)
        return F.when(
            (F.get(trailer, 0)[sentinel_key] == sentinel)
            & F.forall(records, F.isnotnull),
            records,
        )

    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',[{{"{sentinel_key}":"'), sentinel, F.lit('"}]]')
    )
    return let(
        F.from_json(wrapped_json, ArrayType(ArrayType(record_type)), STRICT_OPTIONS),
        extract_valid_records,
    )


def _record_columns(df: DataFrame) -> list[Column]:
    names = df.schema["record"].dataType.names
    return [restore_numbers(F.col("record")[name]).alias(name) for name in names]
