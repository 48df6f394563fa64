"""Approximate aggregations using bounded-size sketches that are built per task and merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# 2**14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A single task merges all partial sketches of a group, so cap the number of input partitions.
MAX_SUMMARIES = 8192


def build_hll_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each group's non-null values."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(column), DISTINCT_SKETCH_BITS)
    return _group_for_sketch(df, keys, column).agg(sketch.alias("sketch"))


def rolling_distinct_counts(
    sketches: DataFrame, key: str, date_column: str, n_days: int
) -> DataFrame:
    """Estimate ``on_day`` and ``trailing`` (last ``n_days``) distinct counts from daily sketches."""
    is_current_day = F.col("_age") == 0
    return (
        sketches.withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
        .groupBy(key, F.date_add(date_column, "_age").alias(date_column))
        .agg(
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "on_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing"),
        )
        .where(F.col("on_day").isNotNull())
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return a quantile ``estimate`` and the exact ``n_values`` per group and ``percent``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = _group_for_sketch(df, keys, column).agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return summaries.select(
        "*", F.explode(by_percentile).alias("percent", "estimate")
    ).select(*keys, "percent", "n_values", "estimate")


def find_frequent_values(
    df: DataFrame, key: str, column: str, min_support: float
) -> DataFrame:
    """Find values that make up at least ``min_support`` of a group's non-null rows, in one pass.

    Returns the key, the value, its count ``estimate`` and the group's exact ``n_rows``. The
    frequency error is below ``min_support / 4``, so there are no false negatives, and no value
    with a frequency below ``min_support / 2`` is reported.
    """
    max_tracked = math.ceil(16 / min_support)
    k = math.ceil(2 / min_support)
    top_k = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(max_tracked))
    return (
        _group_for_sketch(df, [key], column)
        .agg(top_k.alias("listed"), F.count("*").alias("n_rows"))
        .select(key, F.inline("listed").alias(column, "estimate"), "n_rows")
        .where(F.col("estimate") >= 0.75 * min_support * F.col("n_rows"))
    )


def _group_for_sketch(df: DataFrame, keys: Sequence[str], column: str) -> GroupedData:
    return df.where(F.col(column).isNotNull()).coalesce(MAX_SUMMARIES).groupBy(*keys)
