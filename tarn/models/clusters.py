"""K-means clustering with restarts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import lookup_join
from tarn.session import run_concurrently

RESTARTS = 16
# k-means|| runs tend to reach similar solutions, so every other run uses random initialization.
INIT_MODES = ["k-means||", "random"]


def cluster_points(
    points: DataFrame, column: str, k: int, restarts: int = RESTARTS
) -> DataFrame:
    """Add a ``label`` column that assigns the arrays in ``column`` to ``k`` non-empty clusters.

    With at most ``k`` distinct points, each gets its own cluster. Otherwise the k-means run with
    the lowest training cost is used. ``points`` is read many times, so it should be checkpointed.
    """
    distinct_points = [
        point for (point,) in points.select(column).distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        centroids = F.lit(distinct_points).cast("array<array<double>>")
        return points.withColumn("label", F.array_position(centroids, F.col(column)))
    vectors = points.withColumn("features", array_to_vector(column))

    def fit_kmeans(seed: int) -> KMeansModel:
        init_mode = INIT_MODES[seed % len(INIT_MODES)]
        return KMeans(k=k, seed=seed, initMode=init_mode, predictionCol="label").fit(
            vectors
        )

    models = run_concurrently(points.sparkSession, fit_kmeans, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return fill_empty_clusters(
        best_model.transform(vectors).drop("features"), column, k
    )


def fill_empty_clusters(df: DataFrame, column: str, k: int) -> DataFrame:
    """Assign each unused label below ``k`` to the point farthest from its cluster's minimum point.

    K-means can leave a cluster empty when most points are duplicates. With more than ``k`` distinct
    points, another cluster must then contain at least two, so one can be reassigned.
    """
    used_labels = {label for (label,) in df.select("label").distinct().collect()}
    for unused_label in sorted(set(range(k)) - used_labels):
        anchors = df.groupBy("label").agg(F.min(column).alias("_anchor"))
        abs_diffs = F.zip_with(column, "_anchor", lambda x, anchor: F.abs(x - anchor))
        farthest = F.max_by(column, F.array_max(abs_diffs))
        point = F.lit(lookup_join(df, anchors, ["label"]).agg(farthest).first()[0])
        label = F.when(F.col(column) == point, unused_label).otherwise(F.col("label"))
        df = df.withColumn("label", label)
    return df
