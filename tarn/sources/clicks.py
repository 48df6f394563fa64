"""Click event definitions and helpers shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.evaluation import prevent_inlining
from tarn.functions.times import parse_seconds
from tarn.operators.relational import filter_not_null

# Deduplication key for clicks. Values are compared as strings, using null-safe equality.
CLICK_KEY_COLUMNS = ["timestamp", "event", "user_id"]

VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
VIEW_CART = "view_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"


def is_event(*events: str) -> Column:
    """Check whether a click's event exactly matches one of ``events``."""
    return F.col("event").isin(*events)


def get_timestamped_clicks(clicks: DataFrame, *required_columns: str) -> DataFrame:
    """Add the parsed ``click_time`` and drop rows where it or any required column is null."""
    parsed = clicks.withColumn(
        "click_time", prevent_inlining(parse_seconds("timestamp"))
    )
    return filter_not_null(parsed, *required_columns, "click_time")
