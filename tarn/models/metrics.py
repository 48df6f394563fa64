"""Metrics for evaluating models on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.ordering import running_totals
from tarn.operators.relational import union_with_labels


def area_under_curve(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Compute ROC AUC: the probability that a positive example scores higher than a negative one.

    Ties count as half. Returns one row with ``n_positive``, ``n_negative`` and the exact ``auc``.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = predictions.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    u_statistic = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return running_totals(counts, [], [score_col], {"negatives_so_far": negatives}).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )


def count_hits(held_out_views: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """For each named recommendation list, count users who later viewed a URL recommended to them."""
    viewed = held_out_views.select("user_id", "url").distinct()
    hits = union_with_labels("list", **recommendations).join(
        viewed, ["user_id", "url"], "left_semi"
    )
    users = hits.select("list", "user_id").distinct()
    return users.agg(
        *[F.count_if(F.col("list") == name).alias(name) for name in recommendations]
    )
