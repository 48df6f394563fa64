"""Load trip files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarn.operators.joins import Lookup
from tarn.sources.schemas import TEXT, TRIP, nullable_schema
from tarn.sources.topics import read_file_stream
from tarn.streaming.runner import start_idempotent_stream
from tarn.tables import Table, Warehouse, by_day
from tarn.tables.loading import append

ENRICHED_TRIP_SCHEMA = StructType(
    [*TRIP, *nullable_schema(pickup_borough=TEXT, pickup_zone=TEXT)]
)


def load_trip_files(
    source_dir: str,
    zones: DataFrame,
    warehouse: Warehouse,
    name: str,
    interval_ms: int | None = None,
) -> StreamingQuery:
    """Append each file's trips exactly once, enriched with pickup borough and zone name.

    The table is partitioned by pickup day.
    """
    table = warehouse.ensure_table(
        name, ENRICHED_TRIP_SCHEMA, [by_day("tpep_pickup_datetime")]
    )
    zone_names = zones.select("locationid", "borough", "zone_name")
    zone_lookup = Lookup(
        zone_names.toDF("pulocationid", "pickup_borough", "pickup_zone"),
        ["pulocationid"],
    )

    def enrich_and_append(target: Table, trips: DataFrame) -> None:
        append(target, zone_lookup.join(trips, "left"))

    trips = read_file_stream(warehouse.spark, source_dir, TRIP)
    return start_idempotent_stream(trips, table, enrich_and_append, interval_ms)
