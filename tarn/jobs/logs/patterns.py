"""Log pattern analysis: message templates, error signatures and error bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.text import equals_ignore_case, mask_digits
from tarn.functions.times import HOUR, period_index
from tarn.models.templates import assign_templates, learn_templates
from tarn.operators.relational import filter_not_null
from tarn.sources.datasets import Inputs, read_dataset
from tarn.tables import Warehouse


def log_error_signatures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group errors by digit-masked message and innermost stack frame."""
    logs = filter_not_null(read_dataset(spark, inputs, "app_logs"), "message")
    return (
        logs.where(_is_error())
        .groupBy(
            mask_digits("message").alias("signature"),
            F.get("call_stack", 0).alias("top_frame"),
        )
        .agg(
            F.count("*").alias("n_logs"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max(F.zeroifnull(F.array_size("call_stack"))).alias("max_depth"),
        )
    )


def log_error_bursts(
    spark: SparkSession,
    inputs: Inputs,
    prior_hours: int = 6,
    min_errors: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Count errors per hour and flag hours that exceed ``factor`` times the trailing mean."""
    logs = filter_not_null(read_dataset(spark, inputs, "app_logs"), "event_time")
    hourly = logs.groupBy(period_index("event_time", HOUR).alias("hour")).agg(
        F.count("*").alias("logs"), F.count_if(_is_error()).alias("errors")
    )
    # Explode each hour into the lookback windows that include it to avoid a global sort.
    is_current_hour = F.col("later") == 0
    n_errors = F.col("n_errors")
    is_spike = n_errors * prior_hours > factor * F.col("prior_errors")
    return (
        hourly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(prior_hours))))
        .groupBy(
            F.timestamp_seconds((F.col("hour") + F.col("later")) * HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.sum(F.when(is_current_hour, F.col("logs"))).alias("n_logs"),
            F.sum(F.when(is_current_hour, F.col("errors"))).alias("n_errors"),
            F.sum(F.when(~is_current_hour, F.col("errors")).otherwise(0)).alias(
                "prior_errors"
            ),
        )
        .where(F.col("n_logs").isNotNull())
        .withColumn("is_burst", (n_errors >= min_errors) & is_spike)
    )


def log_message_templates(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Learn and save log message templates, then assign a template to each log line.

    A line without a message has a null template.
    """
    warehouse = warehouse or Warehouse(spark)
    logs = read_dataset(spark, inputs, "app_logs").drop("call_stack")
    template_table = warehouse.save_table(
        "ops.log_templates", learn_templates(logs, "message")
    )
    return assign_templates(logs, "message", template_table.read())


def service_log_templates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate service logs by learned template: line and error counts, first and last seen."""
    logs = filter_not_null(read_dataset(spark, inputs, "service_logs"), "message")
    return (
        assign_templates(logs, "message", learn_templates(logs, "message"))
        .groupBy("template_id", "template")
        .agg(
            F.count("*").alias("n_logs"),
            F.count_if(_is_error()).alias("n_errors"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _is_error() -> Column:
    return equals_ignore_case("level", "error")
