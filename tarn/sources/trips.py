"""Taxi trip columns and helpers shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.relational import distinct_values
from tarn.sources.schemas import TRIP

# Trips with the same value in this column come from the same source file.
DELIVERY_MONTH = "file_month"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns reported by the meter, excluding the trip ID and file month added at ingestion.
METER_COLUMNS = [name for name in TRIP.names if name not in ("trip_id", "file_month")]


def latest_pickup_order() -> list[Column]:
    """Return sort expressions for pickup time descending (nulls last), then trip ID."""
    return [F.desc_nulls_last(PICKUP), F.asc("trip_id")]


def get_delivery_months(trips: DataFrame) -> list[str]:
    """Return the months for which a file was delivered, in ascending order."""
    return sorted(
        month for (month,) in distinct_values(trips, DELIVERY_MONTH).collect()
    )
