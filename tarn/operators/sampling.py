"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.operators.joins import lookup_join

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(size / downsample_factor)`` rows per stratum and add their ``weight``.

    Selects the rows with the lowest ID hashes, so the result is independent of row order. Row
    counts per hash bucket identify the buckets that contribute, and only those are ranked.
    """
    keys = [*strata, "_bucket"]
    bucketed = df.withColumn("_lot", F.xxhash64(id_col, F.lit(seed))).withColumn(
        "_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.ceil(stratum_size / downsample_factor)
    n_preceding = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    selected_buckets = (
        bucketed.groupBy(keys)
        .count()
        .select(
            *keys,
            (sample_size - n_preceding).alias("_places"),
            (stratum_size / sample_size).alias("weight"),
        )
        .where(F.col("_places") > 0)
    )
    rank = F.row_number().over(Window.partitionBy(keys).orderBy("_lot", id_col))
    return (
        lookup_join(bucketed, selected_buckets, keys)
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= F.col("_places"))
        .select(*df.columns, "weight")
    )
