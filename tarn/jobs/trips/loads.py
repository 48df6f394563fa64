"""Jobs that ingest the monthly trip deliveries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import finite_or_null, is_true
from tarn.functions.times import utc_day, utc_month
from tarn.operators.joins import Lookup
from tarn.operators.relational import count_by, filter_equal, union_all
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.files import create_dataframe, read_parquet
from tarn.sources.schemas import DATE, DOUBLE, LONG, TEXT, TRIP, nullable_schema
from tarn.sources.trips import DELIVERY_MONTH, DROPOFF, PICKUP, get_delivery_months
from tarn.tables import Table, Warehouse
from tarn.tables.changes import rewrite_matching_files
from tarn.tables.loading import append_batches, append_by_column_value
from tarn.tables.publishing import publish, staged_version, was_published
from tarn.workspace import checkpoint_with_metrics

MAX_FAULTY_PERCENT = 5

# Revenue is stored unrounded so that incremental merges do not accumulate rounding errors.
DAILY_SUMMARY_SCHEMA = nullable_schema(
    pickup_day=DATE, vendorid=LONG, n_trips=LONG, revenue=DOUBLE, last_file_month=TEXT
)
QUALITY_GATE_REPORT_SCHEMA = (
    "file_month string, n_trips bigint, n_bad_time bigint, n_bad_fare bigint,"
    " n_wrong_month bigint, n_faulty bigint, published boolean, main_trips bigint"
)


def load_trip_batches(
    warehouse: Warehouse, table_name: str, folders: Iterable[str]
) -> Table:
    """Create or replace a table with the trip schema and append each folder as a new version.

    Each batch is read with its own schema, so column order and case may vary and optional
    columns may be missing. Unknown columns and incompatible types are rejected.
    """
    table = warehouse.replace_table(table_name, TRIP)
    append_batches(table, [read_parquet(warehouse.spark, folder) for folder in folders])
    return table


def trip_time_travel(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count trips per day in every table version to show how late data changed the counts."""
    table = (warehouse or Warehouse(spark)).replace_table("taxi.versioned_trips", TRIP)
    snapshots = [table.read().withColumn("as_of_month", F.lit(None).cast("string"))]
    versions = append_by_column_value(
        table, read_dataset(spark, inputs, "taxi_trips"), DELIVERY_MONTH
    )
    for month, version in versions.items():
        snapshots.append(
            table.read(version=version).withColumn("as_of_month", F.lit(month))
        )
    history = union_all(snapshots)
    daily_counts = count_by(
        history, "as_of_month", utc_day(PICKUP).alias("pickup_day"), name="n_trips"
    )
    previous_count = F.lag("n_trips", default=0).over(
        Window.partitionBy("pickup_day").orderBy("as_of_month")
    )
    return daily_counts.withColumn("n_added", F.col("n_trips") - previous_count)


def trip_daily_summary_refresh(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally merge unprocessed deliveries into the table of daily revenue per vendor.

    New deliveries are aggregated in one pass, then each is committed as a separate version that
    marks it as processed.
    """
    summary_table = (warehouse or Warehouse(spark)).ensure_table(
        "taxi.daily_summary", DAILY_SUMMARY_SCHEMA
    )
    processed_months = [
        name.removeprefix("delivery/")
        for name, _ in summary_table.log.marks(summary_table.head)
    ]
    trips = read_dataset(spark, inputs, "taxi_trips").where(
        ~F.col(DELIVERY_MONTH).isin(*processed_months)
    )
    projected = trips.select(
        utc_day(PICKUP),
        "vendorid",
        F.lit(1),
        finite_or_null("total_amount"),
        DELIVERY_MONTH,
    )
    grouped = projected.toDF(*DAILY_SUMMARY_SCHEMA.names).groupBy(
        "pickup_day", "vendorid", "last_file_month"
    )
    totals, metrics = checkpoint_with_metrics(
        grouped.agg(*_sum_exprs()), months=F.collect_set("last_file_month")
    )
    for month in sorted(metrics["months"]):
        increments = filter_equal(totals, "last_file_month", month)
        merge_into_summary(summary_table.once(f"delivery/{month}"), increments)
    return summary_table.read().withColumn("revenue", F.round("revenue", 2))


def merge_into_summary(summary_table: Table, totals: DataFrame) -> int:
    """Upsert one delivery's totals by pickup day and vendor, adding them to any existing totals."""
    updates = Lookup(totals, ["pickup_day", "vendorid"])
    return rewrite_matching_files(
        summary_table,
        updates,
        lambda df: _aggregate_daily_totals(df.unionByName(updates.rows)),
    )


def trip_delivery_audit_gate(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    max_faulty_percent: float = MAX_FAULTY_PERCENT,
) -> DataFrame:
    """Stage and audit each delivery, and publish it in full only if it passes the quality gate.

    A delivery passes if at most ``max_faulty_percent`` percent of its trips are invalid. Returns
    each delivery's violation counts, the audit result, and the cumulative published trip count.
    A rejected delivery stays readable under its audit ID, ``delivery-<month>``. Reruns are
    idempotent: nothing is staged or published twice.
    """
    table = (warehouse or Warehouse(spark)).ensure_table("taxi.audited_trips", TRIP)
    report_rows, n_published = [], 0
    for month in _stage_deliveries(table, read_dataset(spark, inputs, "taxi_trips")):
        audit_id = f"delivery-{month}"
        version = staged_version(table, audit_id)
        metrics = count_quality_violations(table.read_added(version)).first()
        passed = 100 * metrics.n_faulty <= max_faulty_percent * metrics.n_trips
        if passed and was_published(table, audit_id):
            n_published += metrics.n_trips
        elif passed:
            # The table only appends whole loads, so sum the row counts recorded at write time.
            n_published = sum(
                load.n_rows for load in table.log.contents(publish(table, version))
            )
        report_rows.append((month, *metrics, passed, n_published))
    return create_dataframe(spark, report_rows, QUALITY_GATE_REPORT_SCHEMA)


def count_quality_violations(trips: DataFrame) -> DataFrame:
    """Count all trips, those failing each check (time, fare, month), and those failing any."""
    has_invalid_time = ~is_true(F.col(DROPOFF) >= F.col(PICKUP))
    has_invalid_fare = ~is_true(finite_or_null("fare_amount") >= 0)
    has_wrong_month = is_true(utc_month(PICKUP) != F.col("file_month"))
    return trips.agg(
        F.count("*").alias("n_trips"),
        F.count_if(has_invalid_time).alias("n_bad_time"),
        F.count_if(has_invalid_fare).alias("n_bad_fare"),
        F.count_if(has_wrong_month).alias("n_wrong_month"),
        F.count_if(has_invalid_time | has_invalid_fare | has_wrong_month).alias(
            "n_faulty"
        ),
    )


def _stage_deliveries(table: Table, trips: DataFrame) -> list[str]:
    """Stage any unstaged deliveries in a single write and return all delivery months."""
    months = get_delivery_months(trips)
    unstaged_months = [
        month for month in months if table.find_staged(f"delivery-{month}") is None
    ]
    loads = table.write_split(
        trips.where(F.col(DELIVERY_MONTH).isin(*unstaged_months)), DELIVERY_MONTH
    )
    for month, load in loads.items():
        table.staged(f"delivery-{month}").commit("append", [load])
    return months


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_trips", "revenue")]


def _aggregate_daily_totals(totals: DataFrame) -> DataFrame:
    latest_month = F.max("last_file_month").alias("last_file_month")
    return totals.groupBy("pickup_day", "vendorid").agg(*_sum_exprs(), latest_month)
