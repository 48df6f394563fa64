"""API usage metrics and account identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.graphs import connected_components
from tarn.operators.joins import lookup_join
from tarn.operators.relational import (
    count_by,
    distinct_values,
    filter_not_null,
    union_with_labels,
)
from tarn.sources.datasets import Inputs, read_dataset
from tarn.workspace import checkpoint


def api_usage_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count calls and distinct accounts by API version and command, by version, and overall.

    Identical rows with an event id are deduplicated. Rows with a null id each count as one call.
    """
    events = read_dataset(spark, inputs, "user_events")
    call_count = F.when(F.col("event_id").isNull(), F.col("n_rows")).otherwise(1)
    calls_per_account = checkpoint(
        count_by(events, *events.columns)
        .groupBy("api_version", "command", "userid")
        .agg(F.sum(call_count).alias("calls"))
    )

    def aggregate_by(*keys: str) -> DataFrame:
        totals = calls_per_account.groupBy(*keys).agg(
            F.zeroifnull(F.sum("calls")).alias("n_calls"),
            F.count_distinct("userid").alias("n_accounts"),
        )
        dimension_cols = [
            F.col(name) if name in keys else F.lit(None).cast("string").alias(name)
            for name in ("api_version", "command")
        ]
        return totals.select(*dimension_cols, "n_calls", "n_accounts")

    # Unlike rollup(), this returns a grand total row even for empty input.
    return union_with_labels(
        "scope",
        command=aggregate_by("api_version", "command"),
        version=aggregate_by("api_version"),
        all=aggregate_by(),
    )


def account_identity_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group accounts that are linked by shared usernames, directly or transitively.

    For each username, accounts are linked only to the lowest account id. This yields the same
    connected components as linking all pairs, with one edge per account even for a hot username.
    """
    events = filter_not_null(read_dataset(spark, inputs, "user_events"), "userid")
    logins = checkpoint(events.select("userid", "username").distinct())
    min_ids = (
        logins.where(F.col("username") != "")
        .groupBy("username")
        .agg(F.min("userid").alias("a"), F.count("*").alias("n_accounts"))
        .where(F.col("n_accounts") > 1)
    )
    edges = lookup_join(logins, min_ids, ["username"]).select(
        "a", F.col("userid").alias("b")
    )
    components = connected_components(edges).toDF("userid", "group_id")
    accounts = (
        distinct_values(logins, "userid")
        .join(components, "userid", "left")
        .withColumn("group_id", F.coalesce("group_id", "userid"))
    )
    non_root_counts = count_by(components, "group_id", name="n_others")
    return lookup_join(accounts, non_root_counts, ["group_id"], "left").select(
        "userid", "group_id", (F.zeroifnull("n_others") + 1).alias("group_size")
    )
