"""Incremental sessionization in which late clicks can extend and merge sessions.

Spark's session windows either require a watermark or rewrite all sessions in every batch. Here the
table serves as the state, and each batch is merged with only the sessions it could affect. To avoid
a full scan, sessions are partitioned by ``shelf``, the time bucket containing the session start.
The bucket size is the smallest of 1, 4, 16, ... days that is at least four times the session's
duration. A click can then affect only one or two partitions per bucket size, regardless of how much
history the table holds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.times import DAY, collect_epoch_days
from tarn.operators.joins import Lookup, lookup_join
from tarn.operators.relational import distinct_values
from tarn.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_fragments,
    build_session_fragments,
)
from tarn.sources.clicks import get_timestamped_clicks
from tarn.sources.schemas import LONG, TEXT, TIME, nullable_schema
from tarn.streaming.runner import start_idempotent_stream
from tarn.tables import OneOf, Table, Warehouse, by_value
from tarn.tables.changes import replace_keys
from tarn.workspace import checkpoint_with_metrics

SESSION_SCHEMA = nullable_schema(
    user_id=TEXT, session_start=TIME, session_end=TIME, n_clicks=LONG, shelf=TEXT
)

# The largest bucket covers four times the 10,000-year range of a click timestamp.
_PERIOD_DAYS = [4**power for power in range(13)]


def keep_sessions(
    clicks: DataFrame,
    warehouse: Warehouse,
    name: str,
    interval_ms: int | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain one row per user session, including open sessions."""
    table = warehouse.ensure_table(name, SESSION_SCHEMA, [by_value("shelf")])
    click_times = get_timestamped_clicks(clicks, "user_id").select(
        "user_id", "click_time"
    )
    write_batch = partial(merge_into_sessions, gap_seconds=gap_seconds)
    return start_idempotent_stream(click_times, table, write_batch, interval_ms)


def merge_into_sessions(table: Table, clicks: DataFrame, gap_seconds: int) -> None:
    """Merge ``clicks`` with the existing sessions they may affect and replace those sessions."""
    fragments, metrics = checkpoint_with_metrics(
        build_session_fragments(
            clicks, ["user_id"], "click_time", gap_seconds, n_clicks=F.count("*")
        ),
        days=collect_epoch_days("session_start", 2 * gap_seconds),
    )
    partition_filter = OneOf("shelf", _partitions_overlapping(metrics["days"]))
    users = distinct_values(fragments, "user_id")
    existing = lookup_join(
        table.read(partition_filter).drop("shelf"), users, ["user_id"], "left_semi"
    )
    superseded = Lookup(existing, ["user_id", "session_start"])
    merged = merge_fragments(
        superseded.rows.unionByName(fragments),
        "user_id",
        gap_seconds,
        n_clicks=F.sum("n_clicks"),
    )
    replace_keys(
        table,
        superseded,
        _with_partition_key(merged.drop("session_number")),
        partition_filter,
    )


def _with_partition_key(sessions: DataFrame) -> DataFrame:
    start = F.unix_seconds("session_start")
    end = F.unix_seconds("session_end")
    bucket_days = F.coalesce(
        *[F.when(4 * (end - start) <= n * DAY, n) for n in _PERIOD_DAYS]
    )
    return sessions.withColumn(
        "shelf", F.concat_ws("_", bucket_days, F.floor(start / DAY / bucket_days))
    )


def _partitions_overlapping(days: list[int]) -> list[str]:
    """Return the partitions that may contain sessions overlapping any of ``days``."""
    starts = (
        (n, day - lookback)
        for n in _PERIOD_DAYS
        for day in days
        for lookback in (0, max(n // 4, 1))
    )
    return sorted({f"{n}_{day // n}" for n, day in starts})
