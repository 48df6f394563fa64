"""Site traffic, engagement and retention reports.

Distinct users are counted by grouping on the user first. Partial aggregation then reduces a hot
key, such as a shared account, to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import in_range_or_null
from tarn.functions.times import parse_seconds, utc_day, utc_week
from tarn.operators.ordering import top_k
from tarn.operators.relational import count_by, filter_not_null
from tarn.operators.sketches import build_hll_sketches, rolling_distinct_counts
from tarn.session import session_settings
from tarn.sources.clicks import PURCHASE, VIEW_ITEM, is_event, get_timestamped_clicks
from tarn.sources.datasets import Inputs, read_dataset
from tarn.tables import Warehouse

ITEM_PREFIX = "/item/"

_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def click_site_engagement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report clicks, users, buyers, time on site and percent viewed per site and day.

    Clicks without a parseable timestamp are grouped under a null day. Averages exclude values
    outside [0, 100].
    """
    seconds = in_range_or_null("on_site_seconds", 0, 100)
    percent = in_range_or_null("viewed_percent", 0, 100)
    per_user = (
        read_dataset(spark, inputs, "click_history")
        .groupBy(
            "site_id", utc_day(parse_seconds("timestamp")).alias("click_day"), "user_id"
        )
        .agg(
            F.count("*").alias("n_clicks"),
            F.bool_or(is_event(PURCHASE)).alias("bought"),
            F.sum(seconds).alias("seconds"),
            F.count(seconds).alias("n_seconds"),
            F.sum(percent).alias("percent"),
            F.count(percent).alias("n_percent"),
        )
    )
    return per_user.groupBy("site_id", "click_day").agg(
        F.sum("n_clicks").alias("n_clicks"),
        F.count("user_id").alias("n_users"),
        F.count(F.when(F.col("bought"), F.col("user_id"))).alias("n_buyers"),
        F.try_divide(F.sum("seconds"), F.sum("n_seconds")).alias("avg_seconds"),
        F.try_divide(F.sum("percent"), F.sum("n_percent")).alias("avg_viewed_percent"),
    )


def click_top_items(spark: SparkSession, inputs: Inputs, k: int = 10) -> DataFrame:
    """Return each site's top ``k`` items by views, with distinct viewer and purchase counts."""
    clicks = filter_not_null(read_dataset(spark, inputs, "click_history"), "site_id")
    item_id = F.regexp_extract("url", rf"\A{ITEM_PREFIX}([0-9]+)", 1)
    item_stats = (
        clicks.where(
            is_event(VIEW_ITEM, PURCHASE) & F.col("url").startswith(ITEM_PREFIX)
        )
        .groupBy("site_id", item_id.alias("item"), "user_id")
        .agg(
            F.count_if(is_event(VIEW_ITEM)).alias("views"),
            F.count_if(is_event(PURCHASE)).alias("purchases"),
        )
        .groupBy("site_id", "item")
        .agg(
            F.sum("views").alias("n_views"),
            F.count(F.when(F.col("views") > 0, F.col("user_id"))).alias("n_viewers"),
            F.sum("purchases").alias("n_purchases"),
        )
        .where((F.col("n_views") > 0) & (F.col("item") != ""))
    )
    ranked = top_k(item_stats, ["site_id"], [F.desc("n_views"), "item"], k)
    return ranked.select(
        "site_id", "position", "item", "n_views", "n_viewers", "n_purchases"
    )


def click_retention_cohorts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute weekly retention for user cohorts defined by their first active week."""
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "user_id"
    )
    user_weeks = (
        clicks.select("user_id", utc_week("click_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
    )
    cohorts = count_by(user_weeks, "cohort_week", "weeks_later", name="n_users")
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("n_users") / cohort_size)


def approx_active_users(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each site's daily and seven-day active users from stored daily HLL sketches."""
    warehouse = warehouse or Warehouse(spark)
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "site_id"
    )
    clicks_with_day = clicks.withColumn("click_day", utc_day("click_time"))
    sketches = build_hll_sketches(clicks_with_day, ["site_id", "click_day"], "user_id")
    # By default, Spark falls back to sort-based aggregation beyond 128 groups per task, although
    # a few thousand sketches easily fit in memory.
    with session_settings(spark, {_AGG_FALLBACK_THRESHOLD_KEY: "4096"}):
        stored_sketches = warehouse.save_table(
            "web.daily_user_sketches", sketches
        ).read()
    estimates = rolling_distinct_counts(
        stored_sketches, "site_id", "click_day", n_days=7
    )
    return estimates.withColumnsRenamed(
        {"on_day": "users_day", "trailing": "users_week"}
    )
