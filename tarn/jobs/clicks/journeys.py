"""User journey reports. No job requires all of a user's clicks to be processed in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.times import DAY, period_index
from tarn.operators.graphs import page_rank
from tarn.operators.joins import Lookup, lookup_join
from tarn.operators.ordering import with_previous
from tarn.operators.relational import count_by
from tarn.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_fragments,
    build_session_fragments,
)
from tarn.sources.clicks import (
    ADD_TO_CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW_ITEM,
    is_event,
    get_timestamped_clicks,
)
from tarn.sources.datasets import Inputs, read_dataset
from tarn.workspace import checkpoint


def click_sessions(
    spark: SparkSession, inputs: Inputs, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's clicks at gaps longer than ``gap_seconds`` and summarize each session.

    ``entry_url`` is the lexicographically smallest URL clicked in the session's first second.
    """
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "user_id"
    )
    fragments = build_session_fragments(
        clicks,
        ["user_id", "site_id"],
        "click_time",
        gap_seconds,
        n_clicks=F.count("*"),
        n_purchases=F.count_if(is_event(PURCHASE)),
        entry=F.min(F.struct("click_time", F.isnull("url").alias("is_missing"), "url")),
    )
    return merge_fragments(
        fragments,
        "user_id",
        gap_seconds,
        n_clicks=F.sum("n_clicks"),
        n_purchases=F.sum("n_purchases"),
        n_sites=F.count_distinct("site_id"),
        entry_url=F.min("entry")["url"],
    )


def click_funnel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count users per site at each stage of the ordered view, add-to-cart, purchase funnel."""
    keys = ["user_id", "site_id"]
    click_time = F.col("click_time")
    clicks = get_timestamped_clicks(read_dataset(spark, inputs, "click_history"), *keys)
    viewers = Lookup(
        clicks.where(is_event(VIEW_ITEM, PURCHASE))
        .groupBy(keys)
        .agg(
            F.min(F.when(is_event(VIEW_ITEM), click_time)).alias("first_view"),
            F.max(F.when(is_event(PURCHASE), click_time)).alias("last_purchase"),
        )
        .where(F.col("first_view").isNotNull()),
        keys,
    )
    cart_users = (
        viewers.join(clicks.where(is_event(ADD_TO_CART)))
        .where(click_time >= F.col("first_view"))
        .groupBy(keys)
        .agg((F.count_if(click_time <= F.col("last_purchase")) > 0).alias("bought"))
    )
    return (
        viewers.rows.unionByName(cart_users, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            F.count("first_view").alias("n_viewed"),
            F.count("bought").alias("n_added"),
            F.count_if("bought").alias("n_purchased"),
        )
        .withColumn("conversion", F.col("n_purchased") / F.col("n_viewed"))
    )


def click_abandoned_carts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the items that a user added to a cart and has not since purchased or removed."""
    keys = ["user_id", "site_id", "url"]
    click_time = F.col("click_time")
    closed_at = F.col("closed_at")
    clicks = get_timestamped_clicks(read_dataset(spark, inputs, "click_history"), *keys)
    cart_adds = clicks.where(is_event(ADD_TO_CART)).select(*keys, click_time)
    latest_close_times = (
        clicks.where(is_event(REMOVE_FROM_CART, PURCHASE))
        .groupBy(keys)
        .agg(F.max(click_time).alias("closed_at"))
    )
    return (
        lookup_join(cart_adds, latest_close_times, keys, "left")
        .where(closed_at.isNull() | (click_time > closed_at))
        .groupBy(keys)
        .agg(
            F.min(click_time).alias("first_added"),
            F.max(click_time).alias("last_added"),
            F.count_distinct(click_time).alias("n_adds"),
        )
    )


def click_event_transitions(
    spark: SparkSession, inputs: Inputs, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the count, share and mean time gap of each event transition within sessions."""
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "user_id", "event"
    )
    order_cols = ["click_time", "event"]
    # Deduplication bounds each user-day partition to one row per second and event type.
    deduped = clicks.select("user_id", *order_cols).distinct()
    lagged = with_previous(
        deduped, ["user_id"], order_cols, order_cols, period_index("click_time", DAY)
    )
    transitions = (
        lagged.where(_seconds_since_previous_click() <= gap_seconds)
        .groupBy(
            F.col("previous.event").alias("from_event"),
            F.col("event").alias("to_event"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.avg(_seconds_since_previous_click()).alias("avg_gap_seconds"),
        )
    )
    share = F.col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_event")
    )
    return transitions.select(
        "from_event",
        "to_event",
        "n_transitions",
        share.alias("share"),
        "avg_gap_seconds",
    )


def item_navigation_rank(
    spark: SparkSession, inputs: Inputs, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Score item pages by PageRank over the graph of page-to-page transitions."""
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "user_id", "url"
    )
    order_cols = ["click_time", "url"]
    views = checkpoint(
        clicks.where(is_event(VIEW_ITEM)).select("user_id", *order_cols).distinct()
    )
    transitions = (
        with_previous(views, ["user_id"], order_cols, order_cols)
        .where(
            (_seconds_since_previous_click() <= gap_seconds)
            & (F.col("previous.url") != F.col("url"))
        )
        .select(F.col("previous.url").alias("source"), F.col("url").alias("target"))
    )
    nodes = views.select(F.col("url").alias("node")).distinct()
    edges = count_by(transitions, "source", "target", name="weight")
    return page_rank(nodes, edges).withColumnRenamed("node", "url")


def _seconds_since_previous_click() -> Column:
    """Return the number of seconds since the previous click."""
    return F.unix_seconds("click_time") - F.unix_seconds("previous.click_time")
