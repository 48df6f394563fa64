"""Jobs that analyze fare and tip distributions and detect outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import is_finite
from tarn.functions.times import TimeSpec
from tarn.operators import statistics
from tarn.operators.joins import lookup_join
from tarn.operators.relational import (
    filter_not_null,
    filter_since,
    register_temp_view,
    project,
    union_with_labels,
)
from tarn.operators.statistics import OUTLIER_DEVIATIONS, histogram, summarize
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.files import create_dataframe
from tarn.sources.schemas import TRIP
from tarn.sources.trips import DELIVERY_MONTH, PICKUP
from tarn.tables import TimeRange, Warehouse, by_day
from tarn.tables.loading import truncate_and_reload
from tarn.workspace import materialize_to_parquet

FARE_COLUMN = "fare_amount"
TIP_COLUMN = "tip_amount"


def trip_reload_fare_tip_study(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    since: TimeSpec = "2022-01-01",
) -> DataFrame:
    """Reload the trip table and return raw and trimmed histograms of recent fares and tips."""
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.ensure_table("taxi.daily_trips", TRIP, [by_day(PICKUP)])
    loads = table.write_split(read_dataset(spark, inputs, "taxi_trips"), DELIVERY_MONTH)
    truncate_and_reload(table, list(reversed(loads.values())))
    return fare_and_tip_histograms(table.read(TimeRange(PICKUP, start=since)))


def fare_and_tip_histograms(trips: DataFrame) -> DataFrame:
    """Compute fare and tip histograms before and after outlier removal.

    Tips come from the trips left after trimming fares. The unfiltered and filtered tips remain
    registered as the temp views ``tip_all`` and ``tip_filtered``.
    """
    # Materialize the amounts: each filter needs the previous step's statistics, so they are reread.
    amounts = materialize_to_parquet(trips.select(FARE_COLUMN, TIP_COLUMN), "amounts")
    fare_stats = summarize(amounts, FARE_COLUMN)
    trimmed = statistics.trim_outliers(amounts, FARE_COLUMN, fare_stats)
    all_tips = register_temp_view("tip_all", project(trimmed, TIP_COLUMN))
    tip_stats = summarize(all_tips, TIP_COLUMN)
    filtered_tips = register_temp_view(
        "tip_filtered",
        statistics.filter_below_deviations(all_tips, TIP_COLUMN, tip_stats),
    )
    return union_with_labels(
        "histogram",
        fare_all=histogram(amounts, FARE_COLUMN, 10, fare_stats),
        fare_trimmed=histogram(trimmed, FARE_COLUMN, 10),
        tip_all=histogram(all_tips, TIP_COLUMN, 22, tip_stats),
        tip_filtered=histogram(filtered_tips, TIP_COLUMN, 50),
    )


def trip_fare_histogram(
    spark: SparkSession, inputs: Inputs, since: TimeSpec = "2022-01-01", bins: int = 10
) -> DataFrame:
    """Compute a histogram of fares since a given date, directly from the source files."""
    recent_trips = filter_since(
        read_dataset(spark, inputs, "taxi_trips"), PICKUP, since
    )
    return histogram(recent_trips, FARE_COLUMN, bins)


def trip_ordinary_tips(
    spark: SparkSession, inputs: Inputs, k: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return trips whose tip is positive and below ``k`` standard deviations of all tips."""
    tips = project(read_dataset(spark, inputs, "taxi_trips"), "trip_id", TIP_COLUMN)
    return statistics.filter_below_deviations(tips, TIP_COLUMN, k=k)


def trip_fare_zscores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each fare's global z-score and flag the trips retained by outlier trimming."""
    trips = read_dataset(spark, inputs, "taxi_trips")
    fare_stats = summarize(trips, FARE_COLUMN)
    return project(
        trips,
        "trip_id",
        FARE_COLUMN,
        zscore=statistics.zscore(FARE_COLUMN, fare_stats),
        kept=statistics.is_positive_inlier(FARE_COLUMN, fare_stats),
    )


def trip_zone_fare_outliers(
    spark: SparkSession, inputs: Inputs, k: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find fares at least ``k`` standard deviations from the mean of their pickup zone."""
    trips = filter_not_null(read_dataset(spark, inputs, "taxi_trips"), "pulocationid")
    fares = trips.where(is_finite(FARE_COLUMN)).select(
        "trip_id", "pulocationid", FARE_COLUMN
    )
    zone_stats = (
        fares.groupBy("pulocationid")
        .agg(
            F.avg(FARE_COLUMN).alias("zone_mean"),
            F.when(
                F.min(FARE_COLUMN) < F.max(FARE_COLUMN), F.stddev_pop(FARE_COLUMN)
            ).alias("zone_stddev"),
        )
        .where(F.col("zone_stddev") > 0)
    )
    zscore = (F.col(FARE_COLUMN) - F.col("zone_mean")) / F.col("zone_stddev")
    scored = lookup_join(fares, zone_stats, ["pulocationid"]).withColumn(
        "zscore", zscore
    )
    # Round to resolve z-scores at the threshold; the cheap prefilter avoids rounding clear inliers.
    return scored.where(
        (F.abs("zscore") > k - 1e-3) & (F.abs(F.round("zscore", 6)) >= k)
    )


def fare_repeated_trim(
    spark: SparkSession, inputs: Inputs, k: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Trim fare outliers iteratively until none remain, as extreme outliers mask smaller ones."""
    iterations = statistics.trim_iteratively(
        read_dataset(spark, inputs, "taxi_trips"), FARE_COLUMN, k
    )
    return create_dataframe(
        spark,
        [
            (round_number, *stats)
            for round_number, stats in enumerate(iterations, start=1)
        ],
        "round_number int, n_values bigint, mean_fare double, stddev_fare double, n_removed bigint",
    )
