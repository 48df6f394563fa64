"""Jobs that load the API events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import is_true
from tarn.operators.relational import with_uuid
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.schemas import INT, TEXT, USER_EVENT, nullable_schema
from tarn.tables import Warehouse, migration
from tarn.tables.loading import commit_staged_files, append
from tarn.tables.reports import describe_table

IMPORTED_EVENT_SCHEMA = nullable_schema(
    event_id=TEXT,
    given_event_id=TEXT,
    username=TEXT,
    userid=INT,
    api_version=TEXT,
    command=TEXT,
)


def user_event_file_import(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fill missing event ids with UUIDs, stage all events as files, and add them in one commit."""
    table = (warehouse or Warehouse(spark)).replace_table(
        "app.imported_events", IMPORTED_EVENT_SCHEMA
    )
    events = read_dataset(spark, inputs, "user_events")
    events_with_ids = with_uuid(
        events.withColumn("given_event_id", F.col("event_id")), "event_id"
    )
    commit_staged_files(table, table.write(events_with_ids))
    return table.read()


def user_event_schema_migration(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load API 1.x events, migrate the schema, append the remaining events, and return the table.

    The migration renames ``username`` to ``login``, widens ``userid`` to bigint, and drops and
    re-adds ``command``, discarding its old values. The new schema is saved to a companion table.
    """
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.replace_table("app.migrated_events", USER_EVENT)
    events = read_dataset(spark, inputs, "user_events")
    is_v1 = is_true(F.col("api_version").startswith("1."))
    append(table, events.where(is_v1))

    migration.rename_column(table, "username", "login")
    migration.comment_column(
        table, "login", "The name with which the caller signed in."
    )
    migration.widen_column(table, "userid", "bigint")
    migration.move_column(table, "userid", after="event_id")
    migration.drop_column(table, "command")
    migration.add_column(table, "command", "string")
    warehouse.save_table(f"{table.name}_columns", describe_table(table).coalesce(1))

    append(table, events.where(~is_v1).withColumnRenamed("username", "login"))
    return table.read()
