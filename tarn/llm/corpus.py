"""Corpus table schemas and the ``doc_id`` handling shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.joins import Lookup
from tarn.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(folder, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id.

    Keeps the row whose text sorts last. Only the ids and the duplicate rows are shuffled.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    counts = docs.groupBy("doc_id").count()
    duplicate_ids = Lookup(
        counts.where(F.col("count") > 1).select("doc_id"), ["doc_id"]
    )
    if not duplicate_ids.n_rows:
        return docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        duplicate_ids.join(docs, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return duplicate_ids.join(docs, "left_anti").union(deduplicated)


def select_texts_by_id(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, deduplicated by ``doc_id``."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), "text", *aliased)
    )
