"""Histograms, z-scores, outlier filters and column profiles.

Table-level statistics are collected in one aggregation and passed to the next query as literals.
This avoids a join in the second pass and allows its filters to be pushed down to the scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tarn.functions.numbers import finite_or_null, is_finite, is_true
from tarn.workspace import checkpoint

OUTLIER_DEVIATIONS = 3.0

# Relative tolerance, so rounding error cannot turn a value exactly on the threshold into an inlier.
_EPSILON = 1e-13


class Summary(NamedTuple):
    """Statistics of a column's finite values. If there are none, only ``n_values`` is set."""

    n_values: int
    mean: float | None
    stddev: float | None
    low: float | None
    high: float | None


class TrimPass(NamedTuple):
    """Statistics at the start of an outlier trimming pass, and the number of values removed."""

    n_values: int
    mean: float
    stddev: float
    n_removed: int


def summarize(df: DataFrame, column: str) -> Summary:
    """Compute the count, mean, population standard deviation, min and max of the finite values."""
    aggregates = [
        agg_func(column) for agg_func in (F.count, F.avg, F.stddev_pop, F.min, F.max)
    ]
    summary = Summary(*df.where(is_finite(column)).agg(*aggregates).first())
    is_constant = summary.n_values > 0 and summary.low == summary.high
    return summary._replace(stddev=0.0) if is_constant else summary


def zscore(column: str, summary: Summary) -> Column:
    """Return the z-score, or null if the value is not finite or the column is constant."""
    if not summary.stddev:
        return F.lit(None).cast("double")
    return (finite_or_null(column) - summary.mean) / summary.stddev


def is_positive_inlier(
    column: str, summary: Summary, k: float = OUTLIER_DEVIATIONS
) -> Column:
    """Check whether a value is positive and less than ``k`` standard deviations from the mean."""
    return is_true((F.abs(zscore(column, summary)) < k) & (F.col(column) > 0))


def trim_outliers(
    df: DataFrame,
    column: str,
    summary: Summary | None = None,
    k: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Keep only positive inliers. The statistics still include zero and negative values."""
    return df.where(is_positive_inlier(column, summary or summarize(df, column), k))


def filter_below_deviations(
    df: DataFrame,
    column: str,
    summary: Summary | None = None,
    k: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Keep rows where ``0 < value < k * stddev``. The limit is relative to zero, not the mean."""
    stddev = (summary or summarize(df, column)).stddev or 0.0
    return df.where((F.col(column) > 0) & (F.col(column) < k * stddev))


def histogram(
    df: DataFrame, column: str, bins: int = 10, summary: Summary | None = None
) -> DataFrame:
    """Count the finite values in equal-width bins between the minimum and maximum.

    Returns ``bin``, ``bin_lo``, ``bin_hi`` and ``n``, including empty bins. The last bin includes
    its upper edge. A constant column falls in bin 0, and one without finite values gives no rows.
    """
    summary = summary or summarize(df, column)
    low = summary.low or 0.0
    value_range = (summary.high or 0.0) - low
    bin_index = (
        F.floor((F.col(column) - low) / value_range * bins) if value_range else F.lit(0)
    )
    binned = df.where(is_finite(column)).select(
        F.least(bin_index, F.lit(bins - 1)), F.lit(1)
    )
    empty_bins = df.sparkSession.range(
        0, bins if summary.n_values else 0, numPartitions=1
    )
    counts = (
        empty_bins.select(F.col("id").alias("bin"), F.lit(0).alias("n"))
        .union(binned)
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
    )
    bin_col = F.col("bin")
    return counts.select(
        bin_col.cast("int"),
        (low + value_range * bin_col / bins).alias("bin_lo"),
        (low + value_range * (bin_col + 1) / bins).alias("bin_hi"),
        "n",
    )


def trim_iteratively(
    df: DataFrame, column: str, k: float = OUTLIER_DEVIATIONS
) -> Iterator[TrimPass]:
    """Remove values ``k`` or more standard deviations from the mean until a pass removes none.

    The table is scanned once to count each distinct value. Each sigma-clipping pass keeps a
    contiguous range of values, so only its bounds are tracked and no data is rewritten.
    """
    value, frequency = F.col(column), F.col("count")
    counts = checkpoint(df.where(is_finite(column)).groupBy(column).count())
    aggregates = [
        F.sum(frequency),
        F.sum(value * frequency),
        F.min(value),
        F.max(value),
    ]
    n_values, total, low, high = counts.agg(*aggregates).first()
    while n_values:
        if low == high:
            yield TrimPass(n_values, low, 0.0, 0)
            return
        current = counts.where(value.between(low, high))
        mean = total / n_values
        sum_of_squares = current.agg(
            F.sum((value - mean) * (value - mean) * frequency)
        ).first()[0]
        stddev = math.sqrt(sum_of_squares / n_values)
        inliers = current.where(F.abs(value - mean) < k * stddev * (1 - _EPSILON))
        n_inliers, total, low, high = inliers.agg(*aggregates).first()
        yield TrimPass(n_values, mean, stddev, n_values - (n_inliers or 0))
        if n_inliers == n_values:
            return
        n_values = n_inliers


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and comment, with row, non-null and NaN counts."""
    profiles = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment")).cast("string").alias("comment"),
            F.count("*").alias("n_rows"),
            F.count(field.name).alias("n_filled"),
            count_nan(field).alias("n_nan"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def count_nan(field: StructField) -> Column:
    """Return an aggregate expression that counts a column's NaN values."""
    return (
        F.count_if(F.isnan(field.name)) if is_floating(field) else F.lit(0).cast("long")
    )
