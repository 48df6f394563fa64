"""Versioned Parquet tables.

Each write creates an immutable directory called a *load*. A small transaction log records which
loads make up each version and which version each branch points to. A job writes its data first
and its log entry last, so failed writes are never visible to readers. Spark does all the reading,
writing and planning; this package only manages the metadata.
"""

from tarn.tables.layout import OnDays, OneOf, TimeRange, by_day, by_hour, by_value
from tarn.tables.warehouse import Warehouse

__all__ = [
    "OnDays",
    "OneOf",
    "TimeRange",
    "Warehouse",
    "by_day",
    "by_hour",
    "by_value",
]
