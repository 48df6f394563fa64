"""As-of join with a bounded lookback window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.times import period_index
from tarn.operators.joins import lookup_join


def asof_join(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    event_time: str,
    candidate_time: str,
    lookback_seconds: int,
) -> DataFrame:
    """Join each event to the latest candidate with the same key, 0 to ``lookback_seconds`` earlier.

    Ties go to the candidate whose other columns sort last, and unmatched events get nulls.
    Timestamps must be whole seconds. Both sides are reduced to one row per key and second and
    bucketed by time, so each event joins at most one candidate and each window partition spans
    at most two buckets' worth of seconds.
    """
    value_cols = [
        name for name in candidates.columns if name not in (*keys, candidate_time)
    ]
    bucketed_events = events.select(
        *keys, period_index(event_time, lookback_seconds).alias("_slot"), event_time
    )
    bucketed_candidates = explode_time_buckets(
        candidates, candidate_time, lookback_seconds
    ).select(
        *keys,
        "_slot",
        F.col(candidate_time).alias(event_time),
        F.struct(candidate_time, *value_cols).alias("_match"),
    )
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(event_time)
    gap = F.unix_seconds(event_time) - F.unix_seconds(F.col("_match")[candidate_time])
    matches = (
        bucketed_candidates.unionByName(bucketed_events, allowMissingColumns=True)
        .groupBy(*keys, "_slot", event_time)
        .agg(
            F.max("_match").alias("_match"),
            F.bool_or(F.isnull("_match")).alias("_is_asked"),
        )
        .withColumn("_match", F.last("_match", ignorenulls=True).over(bucket_window))
        .where(F.col("_is_asked") & (gap <= lookback_seconds))
        .select(*keys, event_time, "_match.*")
    )
    return lookup_join(events, matches, [*keys, event_time], "left")


def explode_time_buckets(
    candidates: DataFrame, time_col: str, lookback_seconds: int
) -> DataFrame:
    """Emit each candidate for both time buckets (``_slot``) it can match: its own and the next."""
    bucket = period_index(time_col, lookback_seconds)
    return candidates.withColumn("_slot", F.explode(F.array(bucket, bucket + 1)))
