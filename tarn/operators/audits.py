"""Data quality checks that must pass before a change is published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true


def audit_value_set(
    df: DataFrame, column: str, expected: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the values of ``column`` with the ``expected`` set, overall or per group.

    Returns one row per expected or observed value, with its ``n_rows`` and a ``status`` of
    ``ok``, ``missing`` or ``unexpected``. Null is an unexpected value.
    """
    observed_df = df.groupBy(*by, column).agg(F.count("*").alias("n_rows"))
    groups = (
        observed_df.select(*by).distinct() if by else df.sparkSession.range(0, 1, 1, 1)
    )
    expected_df = groups.select(*by, F.explode(F.lit(list(expected))), F.lit(0))
    counts = (
        observed_df.union(expected_df)
        .groupBy(*by, column)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    status = (
        F.when(F.col("n_rows") == 0, "missing")
        .when(F.col(column).isin(*expected), "ok")
        .otherwise("unexpected")
    )
    return counts.select(*by, column, status.alias("status"), "n_rows")


def has_exact_value_set(df: DataFrame, column: str, expected: Sequence) -> bool:
    """Return whether the distinct values of ``column`` exactly match ``expected``.

    Uses a single scan, and each task shuffles only one flag per expected value.
    """
    value = F.col(column)
    flags = [F.bool_or(value == expected_value) for expected_value in expected]
    return all(df.agg(F.count_if(~is_true(value.isin(*expected))) == 0, *flags).first())
