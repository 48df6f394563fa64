"""Jobs that ingest downloaded permits into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.ordering import with_previous, with_row_number
from tarn.operators.relational import filter_equal, filter_not_null, last_per_key
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.documents import (
    get_malformed_documents,
    explode_records,
    infer_columns,
    parse_documents,
    read_json_files,
    with_keys,
    write_json_files,
)
from tarn.sources.schemas import PERMIT
from tarn.tables import Table, Warehouse
from tarn.tables.changes import upsert
from tarn.workspace import checkpoint, scratch_folder

# Sort keys for arrival order. Together they are unique, so there are no ties.
RECORD_ORDER = ["fetched_at", "document_id", "place"]


def permit_json_load(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid documents as JSON files and load them into a table with inferred columns.

    Malformed documents are quarantined in full. Returns the loaded table's permit columns.
    """
    warehouse = warehouse or Warehouse(spark)
    documents = checkpoint(with_keys(read_dataset(spark, inputs, "permit_feed")))
    rejects = filter_equal(documents, "keys", None).drop("keys")
    warehouse.save_table("city.downloads_rejects", rejects)
    with scratch_folder(spark, "permit-files") as folder:
        write_json_files(filter_not_null(documents, "keys"), folder)
        permits = read_json_files(spark, folder, infer_columns(documents, PERMIT.names))
        return (
            warehouse.save_table("city.downloads", permits).read().select(PERMIT.names)
        )


def permit_feed_upsert(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each permit's latest feed record into the archive and return the archive.

    Malformed documents and records with a null ``eventid`` are quarantined.
    """
    warehouse = warehouse or Warehouse(spark)
    archive = warehouse.save_table(
        "city.archive", read_dataset(spark, inputs, "film_permits")
    )
    documents = _read_parsed_feed(spark, inputs)
    documents = checkpoint(
        documents.withColumn("body", F.when(F.isnull("records"), F.col("body")))
    )
    records = explode_records(documents)
    warehouse.save_table(
        "city.archive_bad_documents", get_malformed_documents(documents)
    )
    warehouse.save_table(
        "city.archive_unnumbered", filter_equal(records, "eventid", None)
    )
    upsert_latest_records(archive, records)
    return archive.read()


def upsert_latest_records(archive: Table, records: DataFrame) -> int:
    """Upsert the latest record per ``eventid``, replacing all matching rows in the archive."""
    latest = last_per_key(
        filter_not_null(records, "eventid"), ["eventid"], RECORD_ORDER
    )
    return upsert(archive, latest.select(PERMIT.names), ["eventid"])


def permit_change_history(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return the SCD Type 2 history of each permit in the feed."""
    records = filter_not_null(read_feed_records(spark, inputs), "eventid")
    history = build_revision_history(checkpoint(records))
    return (
        (warehouse or Warehouse(spark))
        .save_table("city.permit_history", history)
        .read()
    )


def build_revision_history(records: DataFrame) -> DataFrame:
    """Drop consecutive duplicates per permit and add revision numbers and validity intervals.

    Ordering and change detection use a SHA-256 digest in place of the full record, so the long
    street lists are shuffled at most once.
    """
    digest = F.sha2(F.to_json(F.array(*PERMIT.names)), 256).alias("digest")
    lagged = with_previous(
        records.select("eventid", *RECORD_ORDER, digest),
        ["eventid"],
        RECORD_ORDER,
        ["digest"],
    )
    changes = lagged.where(~F.col("digest").eqNullSafe(F.col("previous.digest")))
    revisions = with_row_number(
        changes.select("eventid", *RECORD_ORDER), ["eventid"], RECORD_ORDER, "revision"
    )
    end_times = revisions.select(
        "eventid",
        (F.col("revision") - 1).alias("revision"),
        F.col("fetched_at").alias("valid_to"),
    )
    intervals = revisions.join(end_times, ["eventid", "revision"], "left")
    return records.join(intervals, ["eventid", *RECORD_ORDER]).select(
        *PERMIT.names,
        F.col("revision").cast("int"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def read_feed_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read all records from the feed's valid documents, including duplicates."""
    return explode_records(_read_parsed_feed(spark, inputs))


def _read_parsed_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return parse_documents(read_dataset(spark, inputs, "permit_feed"), PERMIT.names)
