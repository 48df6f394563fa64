"""Jobs that manage the partitioning and file layout of trip tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import finite_or_null
from tarn.functions.times import TimeSpec, utc_day
from tarn.operators.joins import lookup_join
from tarn.operators.relational import union_with_labels
from tarn.operators.statistics import is_floating
from tarn.plans.compaction import TARGET_FILE_BYTES
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.files import create_dataframe
from tarn.sources.schemas import TRIP
from tarn.sources.trips import DELIVERY_MONTH, PICKUP, latest_pickup_order
from tarn.tables import Table, TimeRange, Warehouse, by_day, by_hour, by_value, reports
from tarn.tables.changes import delete_time_range
from tarn.tables.clustering import ROWS_PER_FILE, zorder_files, estimate_lookup_costs
from tarn.tables.data import ORIGIN_COLUMN
from tarn.tables.exports import export_sorted, read_in_file_order
from tarn.tables.loading import append, append_by_column_value, insert_by_position
from tarn.tables.migration import change_partitioning
from tarn.tables.retention import expire_versions
from tarn.tables.upkeep import compact_files, rewrite_layout
from tarn.workspace import checkpoint

# Target file size for bulk loads: 5 MiB.
LOAD_FILE_BYTES = 5_242_880
MAINTENANCE_REPORT_SCHEMA = (
    "stage string, n_trips bigint, fare_sum double, n_files bigint, n_stored_files bigint,"
    " n_versions int"
)


def trip_load_and_relayout(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load trips partitioned by day, switch to hourly, rewrite, and list each stage's partitions.

    The final version, load and file reports are saved as tables alongside the trips table.
    """
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.replace_table("taxi.hourly_trips", TRIP, [by_day(PICKUP)])
    get_partitions = cache(
        lambda version: checkpoint(reports.partitions_report(table, version))
    )
    append_by_column_value(
        table, read_dataset(spark, inputs, "taxi_trips"), DELIVERY_MONTH
    )
    loaded = get_partitions(table.head)
    change_partitioning(table, add=[by_hour(PICKUP)], drop=[by_day(PICKUP)])
    switched = get_partitions(table.head)
    rewrite_layout(table)

    warehouse.save_table(
        f"{table.name}_versions", reports.versions_report(table).coalesce(1)
    )
    files = warehouse.save_table(
        f"{table.name}_files", reports.files_report(table)
    ).read()
    warehouse.save_table(f"{table.name}_loads", reports.loads_report(table, files))
    rewritten = reports.summarize_partitions(files)
    return union_with_labels(
        "stage", loaded=loaded, switched=switched, rewritten=rewritten
    ).select(
        "stage",
        F.col("time_unit").alias("unit"),
        "partition_start",
        F.col("n_rows").alias("n_trips"),
        "n_files",
    )


def trip_mixed_layout_range_read(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    start: TimeSpec = "2022-01-24T19:00:00-05:00",
    end: TimeSpec = "2022-03-05T00:00:00+00:00",
) -> DataFrame:
    """Scan a pickup time range across a table's unpartitioned, daily and hourly layouts."""
    table = (warehouse or Warehouse(spark)).replace_table("taxi.mixed_trips", TRIP)
    trips = read_dataset(spark, inputs, "taxi_trips")
    month = F.col("file_month")
    first_daily_month = "2022-01"
    last_daily_month = "2022-02"
    append(table, trips.where(month < first_daily_month))
    change_partitioning(table, add=[by_day(PICKUP)])
    append(table, trips.where(month.between(first_daily_month, last_daily_month)))
    change_partitioning(table, add=[by_hour(PICKUP)], drop=[by_day(PICKUP)])
    append(table, trips.where(month > last_daily_month))
    return table.scan(TimeRange(PICKUP, start, end)).select(
        "trip_id",
        PICKUP,
        "vendorid",
        "fare_amount",
        F.col(f"{ORIGIN_COLUMN}.time_unit").alias("layout"),
    )


def trip_partition_retention(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    keep_since: TimeSpec = "2022-01-01",
) -> DataFrame:
    """Drop expired partitions without rewriting data; return daily trip counts before and after."""
    warehouse = warehouse or Warehouse(spark)
    trips = read_dataset(spark, inputs, "taxi_trips")
    table = warehouse.save_table("taxi.retained_trips", trips, [by_day(PICKUP)])
    loaded_version = table.head
    delete_time_range(table, TimeRange(PICKUP, end=keep_since))
    partitions = union_with_labels(
        "stage",
        n_before=reports.partitions_report(table, loaded_version),
        n_after=reports.partitions_report(table),
    )
    return (
        partitions.groupBy(utc_day("partition_start").alias("pickup_day"))
        .pivot("stage", ["n_before", "n_after"])
        .sum("n_rows")
        .fillna(0)
    )


def trip_table_maintenance(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    load_file_bytes: int = LOAD_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load trips as small files, compact them, expire old versions, and report stats per stage.

    The file listings before and after compaction are saved alongside the trips table.
    """
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.replace_table("taxi.compacted_trips", TRIP)
    insert_by_position(
        table, read_dataset(spark, inputs, "taxi_trips"), load_file_bytes
    )
    stage_stats = [("loaded", *_collect_table_stats(table))]
    small_files = table.files()

    compact_files(table, target_file_bytes)
    stage_stats.append(("compacted", *_collect_table_stats(table)))
    files = union_with_labels("stage", loaded=small_files, compacted=table.files())
    warehouse.save_table(
        f"{table.name}_files",
        files.select("stage", "file_path", "file_bytes").hint("rebalance"),
    )

    expire_versions(table, retain_last=1)
    stage_stats.append(("expired", *_collect_table_stats(table)))
    return create_dataframe(spark, stage_stats, MAINTENANCE_REPORT_SCHEMA)


def trip_file_statistics(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save file stats for vendor-partitioned trips; aggregate them per vendor and float column."""
    warehouse = warehouse or Warehouse(spark)
    trips = read_dataset(spark, inputs, "taxi_trips")
    table = warehouse.save_table("taxi.vendor_trips", trips, [by_value("vendorid")])
    files = warehouse.save_table(
        f"{table.name}_files", reports.files_report(table)
    ).read()
    float_columns = [field.name for field in table.schema if is_floating(field)]
    return (
        files.select(
            F.col("statistics.vendorid.lower_bound").alias("vendorid"),
            "record_count",
            *[F.col("statistics")[name].alias(name) for name in float_columns],
        )
        .unpivot(["vendorid", "record_count"], float_columns, "column_name", "figures")
        .groupBy("vendorid", "column_name")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("figures.null_count").alias("null_count"),
            F.sum("figures.nan_count").alias("nan_count"),
            F.min("figures.lower_bound").alias("lower_bound"),
            F.max("figures.upper_bound").alias("upper_bound"),
            F.count("*").alias("n_files"),
        )
    )


def trip_clustered_rewrite(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    columns: Sequence[str] = (PICKUP, "pulocationid"),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Z-order trips by pickup time and zone; return each trip with its new file's min/max bounds.

    File reports and estimated lookup costs before and after the rewrite are saved as tables.
    """
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.save_table(
        "taxi.clustered_trips", read_dataset(spark, inputs, "taxi_trips")
    )
    files_before = warehouse.save_table(
        f"{table.name}_files_before", reports.files_report(table)
    ).read()
    zorder_files(table, columns, rows_per_file)
    files_after = warehouse.save_table(
        f"{table.name}_files_after", reports.files_report(table)
    ).read()
    costs_before, costs_after = (
        estimate_lookup_costs(table.read(), files, columns)
        for files in (files_before, files_after)
    )
    warehouse.save_table(
        f"{table.name}_costs",
        union_with_labels("stage", before=costs_before, after=costs_after),
    )

    pickup_stats = F.col("statistics")[PICKUP]
    zone_stats = F.col("statistics.pulocationid")
    bounds = files_after.select(
        "file_path",
        F.col("record_count").alias("file_rows"),
        pickup_stats.lower_bound.alias("min_pickup"),
        pickup_stats.upper_bound.alias("max_pickup"),
        zone_stats.lower_bound.alias("min_zone"),
        zone_stats.upper_bound.alias("max_zone"),
    )
    trips = table.scan().select(
        "trip_id", PICKUP, "pulocationid", f"{ORIGIN_COLUMN}.file_path"
    )
    return lookup_join(trips, bounds, ["file_path"])


def trip_sorted_export(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all trips, latest first, replacing any previous export; return each trip's position.

    Call ``exports.latest_export_folder`` on the ``taxi.trip_export`` table to locate the files.
    """
    export = (warehouse or Warehouse(spark)).ensure_table("taxi.trip_export", TRIP)
    export_sorted(
        export, read_dataset(spark, inputs, "taxi_trips"), latest_pickup_order()
    )
    return read_in_file_order(export).select(
        "trip_id", PICKUP, "position", "file_number"
    )


def _collect_table_stats(table: Table) -> tuple:
    """Return the trip count, fare sum, and counts of live files, stored files and kept versions."""
    n_trips, fare_sum = (
        table.read().agg(F.count("*"), F.sum(finite_or_null("fare_amount"))).first()
    )
    n_files = table.files().count()
    n_stored_files = table.data.stored_files().count()
    return n_trips, fare_sum, n_files, n_stored_files, len(table.log.kept_versions())
