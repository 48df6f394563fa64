"""Streaming aggregations for deduplicated clicks, site counts and user profiles.

Spark partially aggregates rows before shuffling them to the state stores, so a hot key contributes
only one row per task. Each batch emits only the updated keys, which are merged into the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.times import collect_epoch_days
from tarn.operators.joins import Lookup
from tarn.operators.relational import first_per_key
from tarn.sources.clicks import (
    CLICK_KEY_COLUMNS,
    PURCHASE,
    is_event,
    get_timestamped_clicks,
)
from tarn.sources.schemas import CLICK, LONG
from tarn.streaming.runner import start_idempotent_stream
from tarn.tables import OnDays, Table, Warehouse, by_day
from tarn.tables.changes import (
    REVISION_COLUMN,
    append_revisions,
    read_latest,
    replace_keys,
)
from tarn.tables.loading import append

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def keep_distinct_clicks(
    clicks: DataFrame, warehouse: Warehouse, name: str, interval_ms: int | None = None
) -> StreamingQuery:
    """Append deduplicated clicks to a table, regardless of how far apart duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a click to one task. This uses a stateful
    aggregation instead and emits a click only in the batch where it first appears. Batch timestamps
    are only compared for equality, so it is safe for the clock to move backwards.
    """
    with_batch_time = clicks.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated = first_per_key(
        with_batch_time, CLICK_KEY_COLUMNS, ["msg_offset"], is_new=is_new
    )
    new_clicks = deduplicated.where("is_new").select(CLICK.names)
    return start_idempotent_stream(
        new_clicks, warehouse.ensure_table(name, CLICK), append, interval_ms, "update"
    )


def keep_site_windows(
    clicks: DataFrame, warehouse: Warehouse, name: str, interval_ms: int | None = None
) -> StreamingQuery:
    """Maintain click and purchase counts per site and sliding event-time window."""
    counts = (
        get_timestamped_clicks(clicks)
        .groupBy(F.window("click_time", WINDOW_LENGTH, WINDOW_SLIDE), "site_id")
        .agg(
            F.count("*").alias("n_clicks"),
            F.count_if(is_event(PURCHASE)).alias("n_purchases"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "site_id",
            "n_clicks",
            "n_purchases",
        )
    )
    table = warehouse.ensure_table(
        name, counts.schema.toNullable(), [by_day("window_start")]
    )
    return start_idempotent_stream(
        counts, table, _upsert_windows, interval_ms, "update"
    )


def keep_user_profiles(
    clicks: DataFrame, warehouse: Warehouse, name: str, interval_ms: int | None = None
) -> StreamingQuery:
    """Maintain each user's totals and latest click. Late clicks never overwrite newer ones.

    Users are spread across all files, so each batch only appends the updated profiles with a higher
    ``revision``. Use ``current_profiles`` to read the table.
    """
    profiles = (
        get_timestamped_clicks(clicks, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_clicks"),
            F.count_if(is_event(PURCHASE)).alias("n_purchases"),
            F.min("click_time").alias("first_seen"),
            F.max(F.struct("click_time", "msg_offset", "event", "url")).alias("last"),
        )
        .withColumns(
            {
                "last_seen": F.col("last.click_time"),
                "last_event": F.col("last.event"),
                "last_url": F.col("last.url"),
            }
        )
        .drop("last")
    )
    table = warehouse.ensure_table(
        name, profiles.schema.toNullable().add(REVISION_COLUMN, LONG)
    )
    return start_idempotent_stream(
        profiles, table, _upsert_profiles, interval_ms, "update"
    )


def current_profiles(table: Table) -> DataFrame:
    """Return the latest profile per user from a table written by ``keep_user_profiles``."""
    return read_latest(table, ["user_id"])


def _upsert_windows(table: Table, changed: DataFrame) -> None:
    windows = Lookup(
        changed, ["window_start", "site_id"], days=collect_epoch_days("window_start")
    )
    replace_keys(
        table, windows, windows.rows, OnDays("window_start", windows.metrics["days"])
    )


def _upsert_profiles(table: Table, changed: DataFrame) -> None:
    append_revisions(table, changed, ["user_id"])
