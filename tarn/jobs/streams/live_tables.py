"""Tables derived from the click stream.

Each job streams the topic in place and stops once the backlog is processed. A rerun against the
same warehouse resumes from its checkpoint and reads only new message files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarn.sources.datasets import Inputs, materialize_dataset
from tarn.sources.topics import FileTopic
from tarn.streaming.aggregates import (
    current_profiles,
    keep_distinct_clicks,
    keep_site_windows,
    keep_user_profiles,
)
from tarn.streaming.attribution import keep_attributions
from tarn.streaming.ingest import read_click_stream
from tarn.streaming.runner import await_termination
from tarn.streaming.sessions import keep_sessions
from tarn.tables import Table, Warehouse

LiveTableWriter = Callable[[DataFrame, Warehouse, str], StreamingQuery]


def stream_click_dedupe(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the click stream, deduplicating on event, user and timestamp."""
    return _catch_up(
        spark, inputs, warehouse, keep_distinct_clicks, "web.distinct_clicks"
    ).read()


def stream_site_windows(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count each site's clicks and purchases in one-hour windows that slide every 15 minutes."""
    return _catch_up(
        spark, inputs, warehouse, keep_site_windows, "web.site_windows"
    ).read()


def stream_click_sessions(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize clicks by user, merging two sessions when a late click closes their gap."""
    return (
        _catch_up(spark, inputs, warehouse, keep_sessions, "web.sessions")
        .read()
        .drop("shelf")
    )


def stream_user_profile_upsert(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert one profile per user: clicks, purchases, first and last seen, last event and URL."""
    table = _catch_up(spark, inputs, warehouse, keep_user_profiles, "web.user_profiles")
    return current_profiles(table)


def stream_purchase_attribution(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Attribute each purchase to the user's latest view of the item in the previous 30 minutes."""
    attributions = _catch_up(
        spark, inputs, warehouse, keep_attributions, "web.attributions"
    )
    return attributions.read().select(
        "purchase_offset",
        "user_id",
        "purchase_time",
        "view_offset",
        "seconds_since_view",
    )


def _catch_up(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None,
    writer: LiveTableWriter,
    table_name: str,
) -> Table:
    warehouse = warehouse or Warehouse(spark)
    topic = FileTopic(materialize_dataset(spark, inputs, "click_messages"))
    await_termination(writer(read_click_stream(spark, topic), warehouse, table_name))
    return warehouse.table(table_name)
