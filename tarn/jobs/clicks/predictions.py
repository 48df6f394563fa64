"""Jobs that train purchase prediction and item recommendation models on click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true, in_range_or_null
from tarn.functions.times import TimeSpec, timestamp_literal, utc_day
from tarn.models.linear import Features, LinearModel, fit_logistic
from tarn.models.metrics import area_under_curve, count_hits
from tarn.models.recommender import Recommender
from tarn.sources.clicks import (
    ADD_TO_CART,
    PURCHASE,
    VIEW_CART,
    VIEW_ITEM,
    is_event,
    get_timestamped_clicks,
)
from tarn.sources.datasets import Inputs, read_dataset
from tarn.tables import Warehouse
from tarn.workspace import checkpoint

TRAIN_CUTOFF_DATE = "2022-03-07"


def click_purchase_model(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    train_cutoff: TimeSpec = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict a same-day purchase from a user's first click of the day and their prior activity.

    Trains on the days before ``train_cutoff`` and returns a probability for each remaining
    user-day. The model and its AUC on those holdout days are saved as tables.
    """
    warehouse = warehouse or Warehouse(spark)
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "user_id"
    )
    examples = checkpoint(_aggregate_user_days(clicks))
    features = _purchase_features()
    is_train = F.col("click_day") < utc_day(timestamp_literal(train_cutoff))
    starts_with_purchase = F.col("opens_buying")
    fitted_model = fit_logistic(
        examples.where(is_train & ~starts_with_purchase), features, F.col("bought")
    )
    model = LinearModel.load(fitted_model.save(warehouse, "web.purchase_model"))
    probability = F.when(starts_with_purchase, 1.0).otherwise(
        model.probability(features)
    )
    predictions = examples.where(~is_train).withColumn("probability", probability)
    auc = area_under_curve(predictions, "probability", "bought")
    warehouse.save_table("web.purchase_model_quality", auc)
    return predictions.select("user_id", "click_day", "probability")


def item_recommendations(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    train_cutoff: TimeSpec = TRAIN_CUTOFF_DATE,
    k: int = 10,
) -> DataFrame:
    """Save and return the top ``k`` unseen items per user, based on views before ``train_cutoff``.

    Also saves the number of users who later viewed a recommended item, along with the same hit
    count for a popularity baseline.
    """
    warehouse = warehouse or Warehouse(spark)
    clicks = get_timestamped_clicks(
        read_dataset(spark, inputs, "click_history"), "user_id", "url"
    )
    views = clicks.where(is_event(VIEW_ITEM)).select("user_id", "url", "click_time")
    is_train = F.col("click_time") < timestamp_literal(train_cutoff)
    recommender = Recommender(views.where(is_train), k)
    recommendations = warehouse.save_table(
        "web.recommendations", recommender.recommend()
    ).read()
    hits = count_hits(
        views.where(~is_train),
        hits=recommendations,
        baseline_hits=recommender.most_popular(),
    )
    warehouse.save_table("web.recommendations_quality", hits)
    return recommendations


def _aggregate_user_days(clicks: DataFrame) -> DataFrame:
    """Return the ``bought`` label, first-click attributes and prior activity for each user-day."""
    seconds = in_range_or_null("on_site_seconds", 0, 100)
    percent = in_range_or_null("viewed_percent", 0, 100)
    first_click_struct = F.struct(
        (-F.unix_seconds("click_time")).alias("earliness"),
        is_true(is_event(PURCHASE)).alias("opens_buying"),
        is_true(is_event(ADD_TO_CART, VIEW_CART)).alias("opens_in_cart"),
        percent.alias("opening_percent"),
        seconds.alias("opening_seconds"),
    )
    user_days = clicks.groupBy("user_id", utc_day("click_time").alias("click_day")).agg(
        F.max(first_click_struct).alias("opening"),
        is_true(F.bool_or(is_event(PURCHASE))).alias("bought"),
        F.avg(seconds).alias("seconds"),
        F.avg(percent).alias("percent"),
    )
    user_window = Window.partitionBy("user_id").orderBy("click_day")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    return user_days.select(
        "user_id",
        "click_day",
        "bought",
        "opening.*",
        F.count("*").over(prior_days_window).alias("past_days"),
        F.count_if("bought").over(prior_days_window).alias("past_purchases"),
        F.avg("seconds").over(prior_days_window).alias("past_seconds"),
        F.avg("percent").over(prior_days_window).alias("past_percent"),
    )


def _purchase_features() -> Features:
    # Smooth the purchase rate with a prior of one purchase day in six, so new users start at 1/6.
    features = {
        "opens_in_cart": F.col("opens_in_cart"),
        "past_rate": (F.col("past_purchases") + 1) / (F.col("past_days") + 6),
    }
    for name in ("opening_seconds", "opening_percent", "past_seconds", "past_percent"):
        features[name] = F.zeroifnull(name) / 100
        features[f"no_{name}"] = F.isnull(name)
    return features
