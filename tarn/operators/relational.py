"""Common projection, filtering, aggregation and reshaping operations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import TimeSpec, timestamp_literal


def project(
    df: DataFrame, *columns: Column | str, **aliased: Column | str
) -> DataFrame:
    """Select ``columns``, followed by the ``aliased`` columns under their keyword names."""
    aliased_cols = [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in aliased.items()
    ]
    return df.select(*columns, *aliased_cols)


def filter_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows where ``column`` equals ``value``. ``None`` matches nulls."""
    return df.where(F.col(column).isNull() if value is None else F.col(column) == value)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with no nulls in ``columns``. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(
        DataFrame.where, [F.col(column).isNotNull() for column in columns], df
    )


def filter_since(df: DataFrame, column: str, start: TimeSpec) -> DataFrame:
    """Return rows where ``column`` is at or after ``start``."""
    return df.where(F.col(column) >= timestamp_literal(start))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows where ``column`` fully matches a SQL ``LIKE`` pattern. Null never matches."""
    if "\\" not in pattern:
        # Substring filters are pushed down to the scan and avoid backtracking on most long strings.
        for literal in re.findall("[^%_]+", pattern):
            df = df.where(F.col(column).contains(literal))
    return df.where(F.col(column).like(pattern))


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` without triggering a job."""
    df.createOrReplaceTempView(name)
    return df


def count_by(df: DataFrame, *keys: Column | str, name: str = "n_rows") -> DataFrame:
    """Count rows per key, or overall if no keys are given."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null."""
    return df.select(column).distinct()


def preview(
    df: DataFrame, n: int = 100, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` without a full sort, or any ``n`` if unordered."""
    return (df.orderBy(*order) if order else df).limit(n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates."""
    return reduce(DataFrame.union, dfs)


def union_with_labels(name: str, /, **dfs: DataFrame) -> DataFrame:
    """Union ``dfs``, prepending a column ``name`` that holds each DataFrame's keyword."""
    return union_all(
        df.select(F.lit(label).alias(name), "*") for label, df in dfs.items()
    )


def unpivot_rows(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into ``column_name`` and ``column_value`` strings."""
    values = [
        F.col(name).cast("string").alias(name)
        for name in df.columns
        if name not in id_cols
    ]
    return df.unpivot(list(id_cols), values, "column_name", "column_value")


def with_uuid(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with random UUIDs. Write the result to keep them stable."""
    return df.withColumn(column, F.coalesce(column, F.uuid()))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), plus the group's ``aggregates``.

    Partial aggregation reduces a large group to one row per task before the shuffle.
    """
    return _deduplicate_by_key(
        df, keys, F.min(_build_sort_struct(df, keys, order)), aggregates
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``. See ``first_per_key``."""
    return _deduplicate_by_key(
        df, keys, F.max(_build_sort_struct(df, keys, order)), aggregates
    )


def bag_difference(
    left: DataFrame, right: DataFrame, count_cols: tuple[str, str]
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ, with the count on each side."""
    combined = union_with_labels("_side", left=left, right=right.select(left.columns))
    counts = combined.groupBy(left.columns).agg(
        F.count_if(F.col("_side") == "left").alias(count_cols[0]),
        F.count_if(F.col("_side") == "right").alias(count_cols[1]),
    )
    return counts.where(F.col(count_cols[0]) != F.col(count_cols[1]))


def _build_sort_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    return F.struct(
        *order, *[name for name in df.columns if name not in (*keys, *order)]
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_cols = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = df.groupBy(*keys).agg(row_selector.alias("_row"), *agg_cols)
    return deduplicated.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )
