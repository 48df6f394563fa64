"""Sessionize each key's events using an inactivity gap.

Events are first pre-aggregated into fragments, one per time bucket the width of the gap, because
events in the same bucket always share a session. The number of rows per key in the merge window is
therefore bounded by the time range, even for hot keys such as shared accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.times import period_index

SESSION_GAP_SECONDS = 1800


def build_session_fragments(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``session_start``, ``session_end`` and ``aggregates`` per key and time bucket."""
    return (
        events.groupBy(*keys, period_index(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .drop("_slot")
    )


def merge_fragments(
    fragments: DataFrame, key: str, gap_seconds: int, **aggregates: Column
) -> DataFrame:
    """Merge fragments or existing sessions that are at most ``gap_seconds`` apart.

    Returns the key, a 1-based ``session_number``, the session's start and end, and ``aggregates``.
    """
    key_window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_seconds("session_start") - F.unix_seconds(max_previous_end)
        <= gap_seconds
    )
    return (
        fragments.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("_opens").over(key_window).cast("int"))
        .groupBy(key, "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )
