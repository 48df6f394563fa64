"""Detect bots and shared accounts with heuristics or a model trained on challenge outcomes."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import clamp, in_range_or_null
from tarn.functions.times import MINUTE, hour_of_day, time_bucket, utc_day
from tarn.models.linear import Features, fit_logistic
from tarn.models.metrics import area_under_curve
from tarn.operators.joins import lookup_join
from tarn.operators.ordering import with_previous
from tarn.operators.sessions import SESSION_GAP_SECONDS
from tarn.sources.clicks import PURCHASE, VIEW_ITEM, is_event, get_timestamped_clicks
from tarn.sources.datasets import Inputs, read_dataset
from tarn.tables import Warehouse
from tarn.workspace import checkpoint

# (low, high) per bot or shared-account signal: its score rises linearly from 0 at low to 1 at high.
BOT_SIGNAL_THRESHOLDS = {
    "peak_hours_per_day": (8, 22),
    "peak_clicks_per_day": (150, 1500),
    "peak_clicks_per_minute": (8, 40),
    "multi_site_share": (0.05, 0.5),
}
# Minimum denominator for shares of active minutes, since a few minutes is too small a sample.
MIN_OBSERVED_MINUTES = 30
# One in this many users is held out of training for model evaluation.
HOLDOUT_MODULUS = 4


def click_robot_scores(
    spark: SparkSession, inputs: Inputs, threshold: float = 0.5
) -> DataFrame:
    """Score each user from 0 to 1 for bot or shared-account activity.

    The signals are many active hours per day, high click counts per day or minute, and activity on
    multiple sites within a minute. One saturated signal gives a score of 1, and weaker signals
    combine by noisy-OR. Clicks in the same second count once, so duplicates do not affect the
    score. Reports can filter out users flagged ``is_suspect``.
    """
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "user_id"
    )
    user_signals = _compute_bot_signals(clicks)
    score_complements = [
        1 - clamp((F.col(signal) - low) / (high - low), 0.0, 1.0)
        for signal, (low, high) in BOT_SIGNAL_THRESHOLDS.items()
    ]
    scored = user_signals.withColumn(
        "robot_score", 1 - reduce(operator.mul, score_complements)
    )
    return scored.withColumn("is_suspect", F.col("robot_score") >= threshold)


def gateway_robot_model(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each gateway user's probability of failing a challenge.

    Trains on a subset of users with challenge outcomes, using only behavioral features. The model
    and its AUC on the challenges of ``held_out`` users are saved as tables.
    """
    warehouse = warehouse or Warehouse(spark)
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "gateway_clicks"), "user_id"
    )
    users = checkpoint(_compute_behavior_metrics(clicks))
    features = _deviation_features(users.drop("user_id"))
    users = users.withColumn("held_out", F.xxhash64("user_id") % HOLDOUT_MODULUS == 0)

    challenges = read_dataset(spark, inputs, "user_challenges")
    outcome = F.col("outcome")
    completed = challenges.where(outcome.isin("passed", "failed"))
    examples = lookup_join(
        completed.withColumn("failed", outcome == "failed"), users, ["user_id"]
    )
    model = fit_logistic(examples.where(~F.col("held_out")), features, F.col("failed"))
    model.save(warehouse, "web.robot_model")
    probability = model.probability(features).alias("probability")
    holdout_predictions = checkpoint(
        examples.where("held_out").select(probability, "failed")
    )
    auc = area_under_curve(holdout_predictions, "probability", "failed")
    warehouse.save_table("web.robot_model_quality", auc)
    return users.select("user_id", "held_out", probability)


def _compute_behavior_metrics(clicks: DataFrame) -> DataFrame:
    """Compute per-user metrics for click timing, engagement and click-to-click transitions."""
    events = clicks.select(
        "user_id",
        "click_time",
        "event",
        "site_id",
        F.substring_index("url", "/", -1).try_cast("int").cast("long").alias("item"),
        in_range_or_null("on_site_seconds", 0, 100).alias("seconds"),
        in_range_or_null("viewed_percent", 0, 100).alias("percent"),
    ).distinct()
    order_cols = events.columns[1:]
    events = with_previous(events, ["user_id"], order_cols, order_cols)
    previous = F.col("previous")
    elapsed_seconds = F.unix_seconds("click_time") - F.unix_seconds(previous.click_time)
    is_same_session = elapsed_seconds <= SESSION_GAP_SECONDS
    measures = {
        "pause": F.when(is_same_session, F.log1p(elapsed_seconds)),
        "seconds": "seconds",
        "percent": "percent",
    }
    indicators = {
        "views": is_event(VIEW_ITEM),
        "purchases": is_event(PURCHASE),
        "same_event": F.col("event") == previous.event,
        "same_item": F.col("item") == previous.item,
        "next_item": F.col("item") == previous.item + 1,
        "other_site": F.when(is_same_session, F.col("site_id") != previous.site_id),
        "while_reading": elapsed_seconds < previous.seconds,
    }
    return events.groupBy("user_id").agg(
        F.log(F.count("*")).alias("log_clicks"),
        *[F.avg(measure).alias(f"mean_{name}") for name, measure in measures.items()],
        *[
            F.stddev_pop(measure).alias(f"spread_{name}")
            for name, measure in measures.items()
        ],
        *[
            F.avg(indicator.cast("int")).alias(name)
            for name, indicator in indicators.items()
        ],
    )


def _deviation_features(metrics: DataFrame) -> Features:
    """Build above-mean and below-mean features per metric, since bots can deviate either way."""
    features = {}
    means = metrics.agg(
        *[F.zeroifnull(F.avg(name)) for name in metrics.columns]
    ).first()
    for name, mean in zip(metrics.columns, means):
        features[f"{name} above {mean:.6g}"] = F.greatest(F.col(name) - mean, F.lit(0))
        features[f"{name} below {mean:.6g}"] = F.greatest(mean - F.col(name), F.lit(0))
    return features


def _compute_bot_signals(clicks: DataFrame) -> DataFrame:
    """Compute bot signals by aggregating clicks by minute, then by day, then by user."""
    site_hash = F.when(F.isnotnull("site_id"), F.xxhash64("site_id"))
    per_minute = clicks.groupBy(
        "user_id", time_bucket("click_time", MINUTE).alias("minute")
    ).agg(
        _bitmap_count_distinct(
            F.pmod(F.unix_seconds("click_time"), F.lit(MINUTE))
        ).alias("clicks"),
        (F.min(site_hash) < F.max(site_hash)).alias("is_multi_site"),
    )
    per_day = per_minute.groupBy("user_id", utc_day("minute")).agg(
        F.sum("clicks").alias("clicks"),
        F.max("clicks").alias("peak"),
        F.count("*").alias("minutes"),
        F.count_if("is_multi_site").alias("multi_site_minutes"),
        _bitmap_count_distinct(hour_of_day("minute")).alias("hours"),
    )
    observed_minutes = F.greatest(F.sum("minutes"), F.lit(MIN_OBSERVED_MINUTES))
    return per_day.groupBy("user_id").agg(
        F.sum("clicks").alias("n_clicks"),
        F.count("*").alias("active_days"),
        F.max("hours").alias("peak_hours_per_day"),
        F.max("clicks").alias("peak_clicks_per_day"),
        F.max("peak").alias("peak_clicks_per_minute"),
        (F.sum("multi_site_minutes") / observed_minutes).alias("multi_site_share"),
    )


def _bitmap_count_distinct(column: Column) -> Column:
    """Count distinct integers in [0, 64) with a bitmap, avoiding a distinct aggregate's shuffle."""
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), column.cast("int"))
    return F.bit_count(F.bit_or(bitmask))
