"""Create DataFrames from self-describing files and in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files using their embedded schema."""
    return spark.read.parquet(*paths)


def estimate_parquet_row_bytes(df: DataFrame) -> float | None:
    """Estimate bytes per row across the Parquet input files of ``df``, if any, from metadata only."""
    paths = [unquote(path) for path in df.inputFiles() if path.endswith(".parquet")]
    scan = df.sparkSession.read.schema("unread int").parquet(*paths)
    metadata = F.col("_metadata")
    return scan.agg(
        F.avg(F.when(metadata.row_index == 0, metadata.file_size).otherwise(0))
    ).first()[0]


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read multi-line JSON files with schema inference, one row per record."""
    return spark.read.json(path, multiLine=True)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from positional rows. Naive timestamps are treated as UTC.

    The rows are sent to the JVM as a single Arrow table to avoid starting a Python worker.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
