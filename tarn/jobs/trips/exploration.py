"""Exploratory analysis of trips: column profiles, latest records, sampling and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import finite_or_null, is_finite
from tarn.operators.distributions import exact_median, ks_distance
from tarn.operators.joins import Lookup, join_null_safe
from tarn.operators.ordering import top_k
from tarn.operators.relational import count_by
from tarn.operators.sampling import stratified_sample
from tarn.operators.sketches import approx_quantiles
from tarn.operators.statistics import profile_columns
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.files import create_dataframe
from tarn.sources.trips import DROPOFF, PICKUP, get_delivery_months, latest_pickup_order
from tarn.workspace import checkpoint

MEASURES = ["fare_amount", "tip_amount", "trip_distance"]
PERCENTILES = (1, 25, 50, 75, 95, 99)


def trip_column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile each trip column: its data type, non-null count and NaN count."""
    return profile_columns(read_dataset(spark, inputs, "taxi_trips")).drop("comment")


def trip_latest_preview(spark: SparkSession, inputs: Inputs, n: int = 100) -> DataFrame:
    """Return the latest ``n`` trips by pickup time, without a global sort."""
    columns = ["trip_id", "vendorid", PICKUP, DROPOFF, "fare_amount", "trip_distance"]
    trips = read_dataset(spark, inputs, "taxi_trips").select(columns)
    return top_k(trips, [], latest_pickup_order(), n).select("position", *columns)


def trip_stratified_sample(
    spark: SparkSession, inputs: Inputs, sampling_interval: int = 100
) -> DataFrame:
    """Draw a deterministic, weighted sample of trips, stratified by delivery month and vendor."""
    trips = read_dataset(spark, inputs, "taxi_trips")
    fares = trips.select("trip_id", "file_month", "vendorid", "fare_amount")
    return stratified_sample(
        fares, ["file_month", "vendorid"], "trip_id", sampling_interval
    )


def approx_trip_quantiles(
    spark: SparkSession, inputs: Inputs, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of fare, tip and distance for each delivery."""
    values = _unpivot_measures(read_dataset(spark, inputs, "taxi_trips"))
    return approx_quantiles(values, ["file_month", "measure"], "value", percentiles)


def trip_delivery_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure distribution drift in fares, tips and distances between consecutive deliveries.

    Drift is the exact Kolmogorov-Smirnov distance: the largest gap between the two empirical CDFs.
    """
    trips = read_dataset(spark, inputs, "taxi_trips")
    months = get_delivery_months(trips)
    group_keys = ["file_month", "measure"]
    comparisons = create_dataframe(
        spark,
        [
            (month, measure, previous)
            for previous, month in zip(months, months[1:])
            for measure in MEASURES
        ],
        "file_month string, measure string, previous_month string",
    )
    comparison_months = comparisons.select(
        *group_keys, F.explode(F.array("file_month", "previous_month")).alias("month")
    )
    values = _unpivot_measures(trips).withColumnRenamed("file_month", "month")
    value_counts = count_by(values, "month", "measure", "value")
    is_current_month = F.col("month") == F.col("file_month")
    paired_counts = checkpoint(
        value_counts.join(comparison_months, ["month", "measure"])
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(F.when(is_current_month, F.col("n_rows")).otherwise(0)).alias(
                "n_values"
            ),
            F.sum(F.when(~is_current_month, F.col("n_rows")).otherwise(0)).alias(
                "n_previous"
            ),
        )
    )
    ks_stats = ks_distance(paired_counts, group_keys, "value", "n_values", "n_previous")
    return comparisons.join(ks_stats, group_keys, "left").fillna(
        0, ["n_values", "n_previous"]
    )


def trip_borough_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count trips per borough pair, with the median fare and tipped share of paid trips."""
    zones = read_dataset(spark, inputs, "taxi_zones")
    borough_lookup = Lookup(zones.select("locationid", "borough"), ["locationid"])
    trips = read_dataset(spark, inputs, "taxi_trips")
    for zone_column, borough_column in (
        ("pulocationid", "from_borough"),
        ("dolocationid", "to_borough"),
    ):
        enriched = borough_lookup.join(
            trips.withColumn("locationid", F.col(zone_column)), "left"
        )
        trips = enriched.withColumnRenamed("borough", borough_column)

    route_keys = ["from_borough", "to_borough"]
    paid_fare = F.when(finite_or_null("fare_amount") > 0, F.col("fare_amount"))
    fare_counts = checkpoint(
        trips.groupBy(*route_keys, paid_fare.alias("fare")).agg(
            F.count("*").alias("n_trips"),
            F.count_if(finite_or_null("tip_amount") > 0).alias("n_tipped"),
        )
    )
    is_paid = F.col("fare").isNotNull()
    n_tipped, n_paid = (
        F.sum(F.when(is_paid, F.col(name))) for name in ("n_tipped", "n_trips")
    )
    flows = fare_counts.groupBy(route_keys).agg(
        F.sum("n_trips").alias("n_trips"), (n_tipped / n_paid).alias("tipped_share")
    )
    medians = exact_median(fare_counts.where(is_paid), route_keys, "fare", "n_trips")
    return join_null_safe(flows, medians, route_keys, "left").select(
        *route_keys, "n_trips", F.col("median").alias("median_fare"), "tipped_share"
    )


def _unpivot_measures(trips: DataFrame) -> DataFrame:
    return trips.unpivot("file_month", MEASURES, "measure", "value").where(
        is_finite("value")
    )
