"""Jobs that export clicks to the message topic and validate, monitor and ingest its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.times import HOUR, parse_seconds, time_bucket
from tarn.operators.relational import first_per_key
from tarn.sources.click_messages import (
    decode_clicks,
    encode_clicks,
    get_rejected_messages,
    get_valid_clicks,
    clear_valid_payloads,
)
from tarn.sources.clicks import CLICK_KEY_COLUMNS
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.schemas import CLICK
from tarn.sources.topics import FileTopic
from tarn.tables import Table, Warehouse
from tarn.tables.changes import insert_missing
from tarn.workspace import checkpoint, new_folder


def click_message_export(
    spark: SparkSession, inputs: Inputs, topic: FileTopic | None = None
) -> DataFrame:
    """Publish the click table as JSON messages keyed by user, to populate or replay the topic.

    Returns the topic's message keys and values as strings, along with the decoded click columns.
    """
    topic = topic or FileTopic(new_folder(spark, "topic"))
    topic.publish(encode_clicks(read_dataset(spark, inputs, "click_history")))
    return decode_clicks(topic.read(spark)).select(
        F.col("msg_key").cast("string"), F.col("msg_value").cast("string"), *CLICK.names
    )


def click_message_rejects(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine messages that fail decoding and return their rejection reasons and sizes."""
    warehouse = warehouse or Warehouse(spark)
    rejects = get_rejected_messages(
        decode_clicks(read_dataset(spark, inputs, "click_messages"))
    )
    quarantine = warehouse.save_table("web.topic_rejects", rejects.hint("rebalance"))
    return quarantine.read().select(
        "msg_offset", "received_at", "reason", F.length("msg_value").alias("n_bytes")
    )


def click_arrival_lateness(
    spark: SparkSession, inputs: Inputs, prompt_seconds: int = 60
) -> DataFrame:
    """Count messages per arrival hour as invalid, missing an event time, early, on time or late."""
    is_valid = F.col("reason").isNull()
    delay = F.col("delay")
    latency_seconds = F.unix_seconds("received_at") - F.unix_seconds(
        parse_seconds("timestamp")
    )
    return (
        decode_clicks(read_dataset(spark, inputs, "click_messages"))
        .withColumn("delay", F.when(is_valid, latency_seconds))
        .groupBy(time_bucket("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(~is_valid).alias("n_invalid"),
            F.count_if(is_valid & delay.isNull()).alias("n_untimed"),
            F.count_if(delay < 0).alias("n_early"),
            F.count_if(delay.between(0, prompt_seconds)).alias("n_prompt"),
            F.count_if(delay > prompt_seconds).alias("n_late"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def click_backfill_merge(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill missing clicks from the topic and return the updated click table's rows."""
    warehouse = warehouse or Warehouse(spark)
    history = read_dataset(spark, inputs, "click_history")
    table = warehouse.save_table("web.backfilled_clicks", history)
    messages = read_dataset(spark, inputs, "click_messages")
    decoded = checkpoint(clear_valid_payloads(decode_clicks(messages)))
    warehouse.save_table(
        "web.backfill_rejects", get_rejected_messages(decoded).hint("rebalance")
    )
    backfill(table, decoded)
    return table.read()


def backfill(table: Table, decoded: DataFrame) -> int:
    """Insert valid clicks missing from the table, keeping the lowest-offset message per key."""
    deduped = first_per_key(
        get_valid_clicks(decoded, "msg_offset"), CLICK_KEY_COLUMNS, ["msg_offset"]
    )
    return insert_missing(table, deduped.drop("msg_offset"), CLICK_KEY_COLUMNS)
