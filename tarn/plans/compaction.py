"""Small-file compaction planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target size of a compacted file: 50 MiB.
TARGET_FILE_BYTES = 52_428_800


def plan_compaction(
    files: DataFrame,
    partition_columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Find partitions where compacting files below the target size would reduce the file count.

    Returns the partition columns with ``small_files``, ``small_bytes`` and ``files_after``.
    """
    files_after = F.expr(
        f"greatest((small_bytes - 1) div {target_file_bytes:d} + 1, 1)"
    )
    return (
        files.where(F.col("file_bytes") < target_file_bytes)
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("small_files"), F.sum("file_bytes").alias("small_bytes")
        )
        .withColumn("files_after", files_after)
        .where(F.col("files_after") < F.col("small_files"))
    )
