"""Streaming ingestion jobs: basic loads, recovery, branch writes, maintenance and table sync."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.errors import PublishConflictError, TarnError
from tarn.functions.times import TimeSpec, timestamp_literal, parse_seconds
from tarn.operators.joins import lookup_join
from tarn.operators.relational import count_by, union_with_labels, union_all
from tarn.plans.compaction import TARGET_FILE_BYTES
from tarn.sources.datasets import Inputs, materialize_dataset, read_dataset
from tarn.sources.files import create_dataframe
from tarn.sources.schemas import CLICK, INT, TIME, nullable_schema
from tarn.sources.topics import FileTopic
from tarn.sources.trips import DELIVERY_MONTH, PICKUP
from tarn.streaming.ingest import ingest_clicks, quarantine_table_name
from tarn.streaming.quarantine import replay_quarantine
from tarn.streaming.runner import Batch, await_termination
from tarn.streaming.trip_files import load_trip_files
from tarn.tables import Table, Warehouse, by_day
from tarn.tables.data import ORIGIN_COLUMN
from tarn.tables.exports import DEFAULT_WRITERS
from tarn.tables.following import sync_appends
from tarn.tables.migration import add_column
from tarn.tables.publishing import fast_forward
from tarn.tables.upkeep import compact_and_expire
from tarn.workspace import scratch_folder

CLICKS_TABLE = "web.clicks"
# Jobs that start from an empty table use a dedicated one, so they never drop the live table.
DRILL_CLICKS_TABLE = "web.drill_clicks"
BRANCHED_CLICKS_TABLE = "web.branched_clicks"
MAINTAINED_CLICKS_TABLE = "web.tidied_clicks"
DISTRIBUTED_CLICKS_TABLE = "web.distributed_clicks"
CAMPAIGN_CLICKS_TABLE = "web.campaign_clicks"
LOCATED_TRIPS_TABLE = "taxi.located_trips"

RESTART_AT = "2022-03-21T00:00:00Z"
MIN_MAINTENANCE_BATCHES = 4
TYPED_CLICK_SCHEMA = StructType(
    [*nullable_schema(append_number=INT, click_time=TIME), *CLICK[1:]]
)


class SimulatedCrashError(TarnError):
    """Raised deliberately to test crash recovery."""


def click_stream_ingest(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the click messages into the click table and return its rows.

    Each valid message produces one row, and invalid messages are quarantined. A rerun against
    the same warehouse reads only the message files added since the previous run.
    """
    warehouse = warehouse or Warehouse(spark)
    topic = FileTopic(materialize_dataset(spark, inputs, "click_messages"))
    return catch_up(warehouse, topic, CLICKS_TABLE).read()


def click_stream_restart(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    restart_at: TimeSpec = RESTART_AT,
) -> DataFrame:
    """Test crash recovery of click ingestion and return totals by event after each run.

    Run 1 ingests the messages received before ``restart_at``. Run 2 ingests the rest, crashes
    between writing a batch and checkpointing it, and is restarted. Run 3 finds no new messages.
    The totals for runs 2 and 3 must match those of a single uninterrupted run.
    """
    warehouse = _drop_table_if_exists(DRILL_CLICKS_TABLE, warehouse or Warehouse(spark))
    messages = read_dataset(spark, inputs, "click_messages")
    is_before_restart = F.col("received_at") < timestamp_literal(restart_at)
    with scratch_folder(spark, "topic") as folder:
        topic = FileTopic(folder)
        ingest = partial(catch_up, warehouse, topic, DRILL_CLICKS_TABLE)
        topic.replay(messages.where(is_before_restart))
        snapshots = [ingest().read()]
        topic.replay(messages.where(~is_before_restart))
        with suppress(SimulatedCrashError):
            ingest(after_batch=_simulate_crash)
        snapshots += [ingest().read(), ingest().read()]
    return union_all(
        aggregate_click_totals(snapshot, "event").select(
            F.lit(run_number).alias("run"), "*"
        )
        for run_number, snapshot in enumerate(snapshots, start=1)
    )


def click_stream_to_branch(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    branch: str = "landing",
) -> DataFrame:
    """Ingest the click stream into a table branch, validate its row count and publish it.

    Returns click counts per site on main before publishing, on the branch, and on main afterwards.
    """
    warehouse = _drop_table_if_exists(
        BRANCHED_CLICKS_TABLE, warehouse or Warehouse(spark)
    )
    table = warehouse.save_table(
        BRANCHED_CLICKS_TABLE, read_dataset(spark, inputs, "click_history")
    )
    topic = FileTopic(materialize_dataset(spark, inputs, "click_messages"))
    catch_up(warehouse, topic, table.name, branch=branch)

    main_before = table.read()
    branch_clicks = table.on_branch(branch).read()
    n_valid = (
        topic.read(spark).count()
        - warehouse.table(quarantine_table_name(table.name)).read().count()
    )
    n_added = branch_clicks.count() - main_before.count()
    if n_added != n_valid:
        raise PublishConflictError(
            f"{branch} grew by {n_added} rows for {n_valid} valid messages"
        )
    fast_forward(table, branch)
    stages = union_with_labels(
        "stage", main_before=main_before, branch=branch_clicks, main_after=table.read()
    )
    return count_by(stages, "stage", "site_id", name="n_clicks")


def stream_ingest_with_upkeep(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Ingest clicks, compacting files and expiring versions every two batches and at the end.

    Returns the table's totals by site and event, which maintenance must not change.
    """
    warehouse = _drop_table_if_exists(
        MAINTAINED_CLICKS_TABLE, warehouse or Warehouse(spark)
    )
    maintenance_options = {"upkeep_batches": 2, "target_file_bytes": target_file_bytes}
    with scratch_folder(spark, "topic") as folder:
        topic = _build_batched_topic(
            read_dataset(spark, inputs, "click_messages"), folder
        )
        table = catch_up(
            warehouse, topic, MAINTAINED_CLICKS_TABLE, **maintenance_options
        )
    for name in (table.name, quarantine_table_name(table.name)):
        compact_and_expire(warehouse.table(name), target_file_bytes)
    return aggregate_click_totals(table.read(), "site_id", "event")


def stream_distributed_ingest(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    n_writers: int = DEFAULT_WRITERS,
) -> DataFrame:
    """Ingest clicks with ``n_writers`` writers and return each with its batch, writer and file."""
    topic = FileTopic(materialize_dataset(spark, inputs, "click_messages"))
    table = catch_up(
        warehouse or Warehouse(spark),
        topic,
        DISTRIBUTED_CLICKS_TABLE,
        n_writers=n_writers,
    )
    load_batch_ids = [
        (load.name, batch_id)
        for version in table.log.kept_versions()
        for load in version.added
        for batch_id in version.marks.values()
    ]
    clicks = table.scan().select(
        *CLICK.names, f"{ORIGIN_COLUMN}.load", f"{ORIGIN_COLUMN}.file_path"
    )
    clicks = lookup_join(
        clicks,
        create_dataframe(spark, load_batch_ids, "load string, batch_id long"),
        ["load"],
        "left",
    )
    # Spark names each part file after the partition index of the task that wrote it.
    writer_id = (
        F.regexp_extract("file_path", r"/part-([0-9]+)[^/]*\z", 1)
        .cast("int")
        .alias("writer")
    )
    return clicks.select(*CLICK.names, "batch_id", writer_id, "file_path")


def click_quarantine_replay(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    column: str = "campaign",
) -> DataFrame:
    """Ingest clicks, add a string column and replay quarantined messages that match the new schema."""
    warehouse = warehouse or Warehouse(spark)
    topic = FileTopic(materialize_dataset(spark, inputs, "click_messages"))
    table = catch_up(warehouse, topic, CAMPAIGN_CLICKS_TABLE)
    if column not in table.schema.names:
        add_column(table, column, "string")
    replay_quarantine(table, warehouse.table(quarantine_table_name(table.name)))
    return table.read()


def sync_clicks(warehouse: Warehouse, source: str, target: str) -> Table:
    """Incrementally sync a click table to a day-partitioned target with parsed timestamps.

    ``append_number`` is the source table version that appended the row.
    """

    def to_typed_clicks(clicks: DataFrame, version: int) -> DataFrame:
        new_columns = {
            "append_number": F.lit(version),
            "click_time": parse_seconds("timestamp"),
        }
        return clicks.withColumns(new_columns).select(TYPED_CLICK_SCHEMA.names)

    target_table = warehouse.ensure_table(
        target, TYPED_CLICK_SCHEMA, [by_day("click_time")]
    )
    sync_appends(warehouse.table(source), target_table, to_typed_clicks)
    return target_table


def stream_trip_file_load(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load trip deliveries from a watched folder, restarting the stream after the first one.

    Returns each trip once, with the borough and name of its pickup zone.
    """
    warehouse = warehouse or Warehouse(spark)
    warehouse.drop_table(LOCATED_TRIPS_TABLE)
    zones = read_dataset(spark, inputs, "taxi_zones")
    source_trips = read_dataset(spark, inputs, "taxi_trips")
    is_first_delivery = F.col(DELIVERY_MONTH).eqNullSafe(
        source_trips.agg(F.min(DELIVERY_MONTH)).first()[0]
    )
    with scratch_folder(spark, "inbox") as input_folder:
        for delivery_filter in (is_first_delivery, ~is_first_delivery):
            source_trips.where(delivery_filter).write.mode("append").parquet(
                input_folder
            )
            await_termination(
                load_trip_files(input_folder, zones, warehouse, LOCATED_TRIPS_TABLE)
            )
    trips = warehouse.table(LOCATED_TRIPS_TABLE).read()
    return trips.select(
        "trip_id", "file_month", PICKUP, "total_amount", "pickup_borough", "pickup_zone"
    )


def catch_up(
    warehouse: Warehouse, topic: FileTopic, name: str, **options: object
) -> Table:
    """Ingest a topic's backlog and stop. By default, rows are written without repartitioning."""
    options = {"checkpoint_interval_ms": None, "n_writers": None, **options}
    await_termination(ingest_clicks(warehouse, topic, *name.split("."), **options))
    return warehouse.table(name)


def aggregate_click_totals(clicks: DataFrame, *keys: str) -> DataFrame:
    """Return the click count and total seconds on site, grouped by ``keys``."""
    return clicks.groupBy(*keys).agg(
        F.count("*").alias("n_clicks"), F.sum("on_site_seconds").alias("seconds_sum")
    )


def _drop_table_if_exists(name: str, warehouse: Warehouse) -> Warehouse:
    warehouse.drop_table(name)
    warehouse.drop_table(quarantine_table_name(name))
    return warehouse


def _simulate_crash(table: Table, batch: Batch) -> None:
    raise SimulatedCrashError(
        f"batch {batch.number} is in {table.name}, but its progress is not saved"
    )


def _build_batched_topic(messages: DataFrame, folder: str) -> FileTopic:
    """Build a topic with at least ``MIN_MAINTENANCE_BATCHES`` batches, given enough messages."""
    records_per_file = max(messages.count() // MIN_MAINTENANCE_BATCHES, 1)
    messages.write.option("maxRecordsPerFile", records_per_file).mode("append").parquet(
        folder
    )
    n_files = len(FileTopic(folder).read(messages.sparkSession).inputFiles())
    return FileTopic(folder, files_per_batch=max(n_files // MIN_MAINTENANCE_BATCHES, 1))
