"""Attribute purchases to preceding item views, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.times import collect_epoch_days, period_index
from tarn.operators.asof import explode_time_buckets, asof_join
from tarn.operators.joins import lookup_join
from tarn.operators.relational import filter_not_null
from tarn.sources.clicks import PURCHASE, VIEW_ITEM, is_event, get_timestamped_clicks
from tarn.sources.schemas import LONG, TEXT, TIME, nullable_schema
from tarn.streaming.runner import Batch, start_stream
from tarn.tables import OnDays, Table, Warehouse, by_day
from tarn.tables.changes import upsert
from tarn.tables.loading import append
from tarn.workspace import checkpoint, checkpoint_with_metrics

LOOKBACK_SECONDS = 1800

_JOIN_KEYS = ["user_id", "site_id", "url"]
_PURCHASE_COLUMNS = [*_JOIN_KEYS, "purchase_time", "purchase_offset"]

VIEW_SCHEMA = nullable_schema(
    **dict.fromkeys(_JOIN_KEYS, TEXT), view_time=TIME, view_offset=LONG
)
ATTRIBUTION_SCHEMA = nullable_schema(
    **dict.fromkeys(_JOIN_KEYS, TEXT),
    purchase_time=TIME,
    purchase_offset=LONG,
    view_offset=LONG,
    seconds_since_view=LONG,
)


def keep_attributions(
    clicks: DataFrame, warehouse: Warehouse, name: str, interval_ms: int | None = None
) -> StreamingQuery:
    """Maintain a row per purchase with the user's latest view of the item in the lookback window.

    Views are stored in ``<name>_views``. Both tables are partitioned by day, and each batch reads
    and rewrites only the partitions near its event times.
    """
    attribution_table = warehouse.ensure_table(
        name, ATTRIBUTION_SCHEMA, [by_day("purchase_time")]
    )
    init_table = (
        warehouse.replace_table
        if attribution_table.head is None
        else warehouse.ensure_table
    )
    views_table = init_table(f"{name}_views", VIEW_SCHEMA, [by_day("view_time")])
    events = get_timestamped_clicks(clicks.where(is_event(VIEW_ITEM, PURCHASE))).select(
        *_JOIN_KEYS, "event", "click_time", "msg_offset"
    )
    return start_stream(
        events,
        attribution_table,
        lambda batch: _attribute_purchases(batch, attribution_table, views_table),
        interval_ms,
    )


def _attribute_purchases(
    batch: Batch, attribution_table: Table, views_table: Table
) -> None:
    attribution_target = batch.once(attribution_table)
    if attribution_target is None:
        return
    # A view triggers reattribution of purchases up to two lookback windows away, and their
    # candidate views must be read again too.
    affected_days = collect_epoch_days("click_time", 2 * LOOKBACK_SECONDS)
    clicks, metrics = checkpoint_with_metrics(batch.rows, days=affected_days)
    days = metrics["days"]
    new_views = filter_not_null(clicks.where(is_event(VIEW_ITEM)), *_JOIN_KEYS)
    new_views = new_views.drop("event").toDF(*VIEW_SCHEMA.names)
    if views_target := batch.once(views_table):
        append(views_target, new_views)

    pending = clicks.where(is_event(PURCHASE)).drop("event").toDF(*_PURCHASE_COLUMNS)
    if attribution_table.head is not None:
        existing = attribution_table.read(OnDays("purchase_time", days))
        pending = checkpoint(
            pending.union(_find_purchases_to_reattribute(existing, new_views))
        )
    candidate_views = lookup_join(
        views_table.read(OnDays("view_time", days)),
        pending.select(_JOIN_KEYS).distinct(),
        _JOIN_KEYS,
        "left_semi",
    )
    matched = asof_join(
        pending,
        candidate_views,
        _JOIN_KEYS,
        "purchase_time",
        "view_time",
        LOOKBACK_SECONDS,
    )
    gap_seconds = F.unix_seconds("purchase_time") - F.unix_seconds("view_time")
    attributions = matched.withColumn("seconds_since_view", gap_seconds).drop(
        "view_time"
    )
    upsert(
        attribution_target,
        attributions,
        ["purchase_offset"],
        OnDays("purchase_time", days),
    )


def _find_purchases_to_reattribute(
    purchases: DataFrame, new_views: DataFrame
) -> DataFrame:
    """Return the existing purchases for which a new view may be a better match."""
    join_keys = [*_JOIN_KEYS, "_slot"]
    view_buckets = (
        explode_time_buckets(new_views, "view_time", LOOKBACK_SECONDS)
        .select(join_keys)
        .distinct()
    )
    bucketed = purchases.withColumn(
        "_slot", period_index("purchase_time", LOOKBACK_SECONDS)
    )
    return lookup_join(bucketed, view_buckets, join_keys, "left_semi").select(
        _PURCHASE_COLUMNS
    )
