"""Trip modeling jobs: fare regression, duration prediction and zone demand clustering."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import clamp, is_true, in_range_or_null
from tarn.functions.times import hour_of_day, minutes_between
from tarn.models.clusters import cluster_points
from tarn.models.linear import Features, LinearModel, fit_least_squares
from tarn.operators.joins import lookup_join
from tarn.operators.ordering import top_k
from tarn.operators.relational import count_by, filter_not_null
from tarn.operators.sketches import QUANTILE_ACCURACY
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.trips import DROPOFF, PICKUP
from tarn.tables import Warehouse
from tarn.workspace import checkpoint

METERED_RATE = 1
AIRPORT_RATE = 2
# Upper bounds on a plausible trip's fare, distance and duration.
MAX_FARE, MAX_MILES, MAX_MINUTES = 200, 100, 180
MIN_MINUTES = 1
# Miles and minutes are treated as collinear when 1 - r^2 does not exceed this tolerance.
MIN_INDEPENDENCE = 1e-12
HOURS = range(24)


def fare_tariff_fit(
    spark: SparkSession, inputs: Inputs, min_trips: int = 30
) -> DataFrame:
    """Fit a base fare, per-mile rate and per-minute rate to metered fares per ``file_month``.

    One pass computes the least squares solution from covariances, and a second computes the RMSE.
    The coefficients are null if miles and minutes are collinear or either is constant.
    """
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    minutes = F.col("minutes")
    trips = (
        read_dataset(spark, inputs, "taxi_trips")
        .where(F.col("ratecodeid") == METERED_RATE)
        .select(
            "file_month", fare, miles, minutes_between(PICKUP, DROPOFF).alias("minutes")
        )
    )
    for column, limit in ((fare, MAX_FARE), (miles, MAX_MILES), (minutes, MAX_MINUTES)):
        trips = trips.where((column > 0) & (column <= limit))

    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_fare_miles = F.covar_pop(fare, miles)
    cov_fare_minutes = F.covar_pop(fare, minutes)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_full_rank = (
        (F.min(miles) < F.max(miles))
        & (F.min(minutes) < F.max(minutes))
        & (determinant > MIN_INDEPENDENCE * var_miles * var_minutes)
    )
    per_mile = F.when(
        is_full_rank,
        (cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes)
        / determinant,
    )
    per_minute = F.when(
        is_full_rank,
        (cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes)
        / determinant,
    )
    tariffs = trips.groupBy("file_month").agg(
        F.count("*").alias("n_trips"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
    )
    residual = (
        fare
        - F.col("base_fare")
        - F.col("per_mile") * miles
        - F.col("per_minute") * minutes
    )
    return (
        lookup_join(trips, tariffs.where(F.col("n_trips") >= min_trips), ["file_month"])
        .groupBy(tariffs.columns)
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    )


def trip_duration_model(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    learn_before: str = "2022-03",
) -> DataFrame:
    """Train a duration model on file months before ``learn_before`` and score the rest.

    Uses only features known at pickup. The model and its mean absolute error, alongside that of
    a median baseline, are saved as tables.
    """
    warehouse = warehouse or Warehouse(spark)
    trips = _with_pickup_features(read_dataset(spark, inputs, "taxi_trips"))
    minutes = in_range_or_null(
        minutes_between(PICKUP, DROPOFF), MIN_MINUTES, MAX_MINUTES
    )
    is_train = F.col("file_month") < learn_before
    features = _duration_features()
    training = trips.where(is_train & minutes.isNotNull())
    # Fit in log space: delays are multiplicative, and the geometric mean is near the median, which
    # minimizes MAE. Trips with equal features become one weighted row, giving the same solution.
    weighted_samples = training.groupBy("miles", "hour", "same_zone", "airport").agg(
        F.avg(F.log(minutes)).alias("log_minutes"), F.count("*").alias("n_trips")
    )
    fitted_model = fit_least_squares(
        checkpoint(weighted_samples), features, F.col("log_minutes"), F.col("n_trips")
    )
    model = LinearModel.load(fitted_model.save(warehouse, "taxi.duration_model"))
    predicted = F.exp(
        clamp(model.score(features), math.log(MIN_MINUTES), math.log(MAX_MINUTES))
    )

    median = training.agg(F.percentile_approx(minutes, 0.5, QUANTILE_ACCURACY)).first()[
        0
    ]
    metrics = trips.where(~is_train).agg(
        F.count(minutes).alias("n_trips"),
        F.avg(F.abs(minutes - predicted)).alias("error_minutes"),
        F.avg(F.abs(minutes - median)).alias("baseline_error_minutes"),
    )
    warehouse.save_table("taxi.duration_model_quality", metrics)
    return trips.where(~is_train).select(
        "trip_id", predicted.alias("predicted_minutes")
    )


def zone_demand_clusters(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    k: int = 4,
    min_trips: int = 20,
) -> DataFrame:
    """Cluster pickup zones by their hour-of-day trip distribution and save the centroids."""
    warehouse = warehouse or Warehouse(spark)
    trips = filter_not_null(
        read_dataset(spark, inputs, "taxi_trips"), "pulocationid", PICKUP
    )
    hourly = count_by(
        trips, "pulocationid", hour_of_day(PICKUP).alias("hour"), name="n"
    )
    hour_counts = [
        F.sum(F.when(F.col("hour") == hour, F.col("n")).otherwise(0)) for hour in HOURS
    ]
    profiles = hourly.groupBy("pulocationid").agg(
        F.sum("n").alias("n_trips"),
        F.array([n / F.sum("n") for n in hour_counts]).alias("profile"),
    )
    zones = cluster_points(
        checkpoint(profiles.where(F.col("n_trips") >= min_trips)), "profile", k
    )
    centroids = zones.groupBy("label").agg(
        F.min("pulocationid").alias("first_zone"),
        F.count("*").alias("n_zones"),
        F.array([F.avg(F.col("profile")[hour]) for hour in HOURS]).alias(
            "mean_profile"
        ),
    )
    ranked = top_k(centroids, [], ["first_zone"], k).withColumn(
        "cluster", F.col("position") - 1
    )
    clusters = warehouse.save_table(
        "taxi.zone_clusters", ranked.drop("position")
    ).read()
    labelled = lookup_join(zones, clusters.select("label", "cluster"), ["label"])
    return labelled.select("pulocationid", "n_trips", "cluster")


def _with_pickup_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "miles": F.rint(in_range_or_null("trip_distance", 0.01, MAX_MILES) * 100)
            / 100,
            "hour": hour_of_day(PICKUP),
            "same_zone": is_true(F.col("pulocationid") == F.col("dolocationid")),
            "airport": is_true(F.col("ratecodeid") == AIRPORT_RATE),
        }
    )


def _duration_features() -> Features:
    miles_missing = F.isnull("miles")
    log_miles = F.zeroifnull(F.log("miles"))
    features = {
        "log_miles": log_miles,
        "log_miles_squared": log_miles * log_miles,
        "no_miles": miles_missing,
    }
    for flag in ("same_zone", "airport"):
        features[flag] = F.col(flag)
        features[f"{flag}_no_miles"] = F.col(flag) & miles_missing
    for hour in HOURS:
        features[f"hour_{hour}"] = F.col("hour").eqNullSafe(hour)
    return features
