"""Exact order statistics from cumulative counts of distinct values, without collecting groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import HOUR
from tarn.operators.joins import lookup_join
from tarn.operators.ordering import running_totals
from tarn.workspace import checkpoint


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from distinct values and their frequencies in ``count_col``.

    For an even count, the median is the mean of the two middle values.
    """
    sizes = counts.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    ranked = running_totals(counts, keys, [value_col], {"_rank": F.col(count_col)})
    doubled_rank = F.col("_rank") * 2
    size = F.col("_size")
    lower = F.min(F.when(doubled_rank >= size, F.col(value_col)))
    upper = F.min(F.when(doubled_rank > size, F.col(value_col)))
    median = (lower / 2 + upper / 2).alias("median")
    return lookup_join(ranked, sizes, keys).groupBy(*keys).agg(median)


def ks_distance(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col_a: str,
    count_col_b: str,
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov ``distance`` per group, null if a sample is empty.

    ``counts`` has one row per distinct value, with its frequency in each sample in ``count_col_a``
    and ``count_col_b``. The result holds the sample sizes under the same column names.
    """
    sizes = counts.groupBy(*keys).agg(
        F.sum(count_col_a).alias("_n1"), F.sum(count_col_b).alias("_n2")
    )
    ranked = running_totals(
        counts,
        keys,
        [value_col],
        {"_r1": F.col(count_col_a), "_r2": F.col(count_col_b)},
    )
    cdf_diff = F.abs(F.try_divide("_r1", "_n1") - F.try_divide("_r2", "_n2"))
    return (
        lookup_join(ranked, sizes, keys)
        .groupBy(
            *keys, F.col("_n1").alias(count_col_a), F.col("_n2").alias(count_col_b)
        )
        .agg(F.max(cdf_diff).alias("distance"))
    )


def count_in_periods(
    periods: DataFrame,
    events: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    time_col: str,
    name: str,
) -> DataFrame:
    """Count the events with a matching key in each distinct period ``[start_col, end_col)``.

    Subtracts the cumulative counts at the period's two boundaries instead of using a range join,
    so the cost is linear however much the periods overlap. Boundaries must be whole milliseconds,
    which limits each hourly block to 3.6 million rows.
    """
    boundaries = checkpoint(periods).select(
        "*",
        F.stack(
            F.lit(2),
            F.unix_millis(start_col),
            F.lit(-1),
            F.unix_millis(end_col),
            F.lit(1),
        ).alias("_millis", "_sign"),
    )
    timeline = checkpoint(
        events.select(
            key,
            F.unix_millis(time_col).alias("_millis"),
            F.lit(True).alias("_is_event"),
        )
        .union(boundaries.select(key, "_millis", F.lit(False)))
        .groupBy(key, "_millis")
        .agg(
            F.count_if("_is_event").alias("_n"),
            (~F.every("_is_event")).alias("_is_end"),
        )
    )
    hour = F.floor(F.col("_millis") / (HOUR * 1000))
    boundary_counts = (
        running_totals(
            timeline, [key], ["_millis"], {"_so_far": F.col("_n")}, block=hour
        )
        .where("_is_end")
        .select(key, "_millis", (F.col("_so_far") - F.col("_n")).alias("_before"))
    )
    return (
        lookup_join(boundaries, boundary_counts, [key, "_millis"])
        .groupBy(periods.columns)
        .agg(F.sum(F.col("_sign") * F.col("_before")).alias(name))
    )
