"""Jobs that update, delete and deduplicate loaded trips, and roll back changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import finite_or_null, is_true, safe_ratio
from tarn.operators.joins import Lookup, lookup_join
from tarn.operators.relational import first_per_key, last_per_key, preview, union_all
from tarn.sources.datasets import Inputs, materialize_dataset, read_dataset
from tarn.sources.files import read_parquet
from tarn.sources.trips import DROPOFF, METER_COLUMNS, PICKUP
from tarn.tables import Table, Warehouse, by_value, migration
from tarn.tables.changes import (
    delete_keys,
    delete_rows,
    rewrite_matching_files,
    update_rows,
)
from tarn.tables.publishing import roll_back
from tarn.tables.reports import diff_versions, history_report
from tarn.workspace import checkpoint

RATIO_COLUMN = "fare_per_distance_unit"
# Cleaning deletes trips that exceed this fare per mile or this distance in miles.
MAX_RATIO = 4.0
MAX_DISTANCE = 2.0

CORRECTED_AMOUNTS = ["fare_amount", "tip_amount", "total_amount"]
UPDATE = "update"
DELETE = "delete"


def trip_load_evolve_clean(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load trips, backfill fare per mile, and keep those within the distance and ratio limits."""
    table = _load_short_trips(warehouse or Warehouse(spark), inputs, "taxi.short_trips")
    return table.read().select(
        "trip_id", "vendorid", PICKUP, DROPOFF, "fare", "distance", RATIO_COLUMN
    )


def trip_rollback_to_first_load(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll back the backfill and deletes, and return metrics for each table history entry."""
    table = _load_short_trips(
        warehouse or Warehouse(spark), inputs, "taxi.restored_trips"
    )
    roll_back(table, preview(history_report(table), 1, ["entry"]).first().version)
    metrics = union_all(
        table.read(version=version.id).agg(
            F.lit(version.id).alias("version"),
            F.count("*").alias("n_trips"),
            F.count(RATIO_COLUMN).alias("n_with_ratio"),
            F.sum(finite_or_null("fare")).alias("fare_sum"),
        )
        for version in table.log.kept_versions()
    )
    history = history_report(table).drop("made_current_at")
    return history.join(metrics, "version").select(
        *history.columns, *metrics.columns[1:]
    )


def trip_corrections_merge(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge late-arriving updates and deletes into the trip table and return the trip amounts.

    Corrections with no matching trip are saved to a separate table.
    """
    table = _load_and_correct(warehouse or Warehouse(spark), inputs)
    return table.read().select("trip_id", "file_month", *CORRECTED_AMOUNTS, "corrected")


def trip_correction_feed(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the corrections and return a change feed of removed (-1) and added (+1) rows.

    The feed includes every table column, so a replica can apply it without rereading the table.
    """
    table = _load_and_correct(warehouse or Warehouse(spark), inputs)
    return diff_versions(table, table.log.version(table.head).parent, table.head)


def merge_corrections(table: Table, corrections: DataFrame) -> int:
    """Apply each trip's latest update or delete in a single commit.

    An update overwrites only the amounts it has non-null values for, and sets ``corrected``.
    """
    valid_corrections = corrections.where(F.col("kind").isin(UPDATE, DELETE))
    latest = last_per_key(
        valid_corrections, ["trip_id"], ["issued_at", "correction_id"]
    )
    changes = Lookup(
        latest.select(
            "trip_id", "kind", *[F.col(c).alias(f"new_{c}") for c in CORRECTED_AMOUNTS]
        ),
        ["trip_id"],
    )

    def apply_corrections(trips: DataFrame) -> DataFrame:
        return (
            changes.join(trips, "left")
            .where(~is_true(F.col("kind") == DELETE))
            .withColumns(
                {name: F.coalesce(f"new_{name}", name) for name in CORRECTED_AMOUNTS}
            )
            .withColumn("corrected", F.col("corrected") | F.col("kind").isNotNull())
            .select(trips.columns)
        )

    return rewrite_matching_files(table, changes, apply_corrections)


def trip_duplicate_removal(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate trips and return each deleted duplicate paired with the retained trip."""
    warehouse = warehouse or Warehouse(spark)
    trips = read_dataset(spark, inputs, "taxi_trips")
    return deduplicate_trips(warehouse.save_table("taxi.distinct_trips", trips))


def deduplicate_trips(table: Table) -> DataFrame:
    """Deduplicate on the meter columns, keeping the lowest trip ID, and return the deleted rows.

    The first pass shuffles only a hash of each trip. Full rows are compared only when they share
    a hash, so a collision adds work but never deletes a distinct trip.
    """
    trips = table.read().select(
        "trip_id", "file_month", F.struct(METER_COLUMNS).alias("meter")
    )
    trips = trips.withColumn("hash", F.xxhash64("meter"))
    duplicate_hashes = (
        trips.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    candidates = checkpoint(
        lookup_join(trips, duplicate_hashes, ["hash"], "left_semi").drop("hash")
    )
    retained = first_per_key(candidates, ["meter"], ["trip_id"])
    paired = lookup_join(
        candidates, retained.toDF("kept_trip_id", "kept_file_month", "meter"), ["meter"]
    )
    is_duplicate = F.col("trip_id") != F.col("kept_trip_id")
    duplicates = Lookup(paired.where(is_duplicate).drop("meter"), ["trip_id"])
    delete_keys(table, duplicates)
    return duplicates.rows


def _load_and_correct(warehouse: Warehouse, inputs: Inputs) -> Table:
    trips = read_dataset(warehouse.spark, inputs, "taxi_trips")
    uncorrected = trips.withColumn("corrected", F.lit(False))
    table = warehouse.save_table("taxi.corrected_trips", uncorrected)
    corrections = read_dataset(warehouse.spark, inputs, "trip_corrections")
    unmatched_ids = (
        corrections.select("trip_id")
        .distinct()
        .join(table.read(), "trip_id", "left_anti")
    )
    unmatched_corrections = lookup_join(
        corrections, unmatched_ids, ["trip_id"], "left_semi"
    )
    warehouse.save_table("taxi.unmatched_corrections", unmatched_corrections)
    merge_corrections(table, corrections)
    return table


def _load_short_trips(warehouse: Warehouse, inputs: Inputs, table_name: str) -> Table:
    raw_trips = read_parquet(
        warehouse.spark, materialize_dataset(warehouse.spark, inputs, "taxi_trips")
    )
    table = warehouse.save_table(table_name, raw_trips)
    migration.rename_column(table, "fare_amount", "fare")
    migration.rename_column(table, "trip_distance", "distance")
    migration.comment_column(table, "distance", "Miles driven, as metered.")
    migration.widen_column(table, "distance", "double")
    migration.move_column(table, "distance", after="fare")
    migration.add_column(table, RATIO_COLUMN, "float", after="distance")
    update_rows(table, {RATIO_COLUMN: safe_ratio("fare", "distance")})
    delete_rows(
        table, (F.col(RATIO_COLUMN) > MAX_RATIO) | (F.col("distance") > MAX_DISTANCE)
    )
    delete_rows(table, F.col(RATIO_COLUMN).isNull())
    migration.change_partitioning(table, add=[by_value("vendorid")])
    return table
