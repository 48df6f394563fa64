"""Ingest valid click messages into an append-only table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tarn.errors import InvalidMessageError
from tarn.operators.joins import join_null_safe
from tarn.plans.compaction import TARGET_FILE_BYTES
from tarn.session import session_settings
from tarn.sources.click_messages import (
    decode_clicks,
    get_rejected_messages,
    get_valid_clicks,
    clear_valid_payloads,
)
from tarn.sources.clicks import CLICK_KEY_COLUMNS
from tarn.sources.schemas import CLICK, MESSAGE, TEXT
from tarn.sources.topics import Topic
from tarn.streaming.runner import Batch, start_stream
from tarn.tables import MAIN, Table, Warehouse
from tarn.tables.exports import DEFAULT_WRITERS, writer_id_for
from tarn.tables.publishing import ensure_branch
from tarn.tables.upkeep import compact_and_expire

CHECKPOINT_INTERVAL_MS = 10_000
REJECTED_MESSAGE_SCHEMA = StructType([*MESSAGE, StructField("reason", TEXT)])

_CACHE_COMPRESSION_CONF = "spark.sql.inMemoryColumnarStorage.compressed"


def ingest_clicks(
    warehouse: Warehouse,
    source: Topic,
    database: str,
    table: str,
    branch: str = MAIN,
    checkpoint_interval_ms: int | None = CHECKPOINT_INTERVAL_MS,
    strict: bool = False,
    distribute_by: Sequence[str] = CLICK_KEY_COLUMNS,
    n_writers: int | None = DEFAULT_WRITERS,
    upkeep_batches: int | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    after_batch: Callable[[Table, Batch], None] | None = None,
) -> StreamingQuery:
    """Stream ``source`` into ``database.table``, resuming after the branch's last committed batch.

    The table and branch are created if missing. Late and duplicate clicks are kept. Invalid
    messages go to ``<table>_rejects``; with ``strict``, they fail the job before their batch is
    written. Each trigger commits a version and checkpoints progress. If ``checkpoint_interval_ms``
    is ``None``, the job processes the available data and stops. ``after_batch`` runs after a batch
    is committed and before it is checkpointed.

    Each batch is hash-partitioned on ``distribute_by`` across ``n_writers`` tasks, which write one
    file each. The default keys spread a high-volume user across all tasks. With ``n_writers=None``,
    there is no shuffle and each input task writes a file, which suits a large backlog. Every
    ``upkeep_batches`` batches, the click and quarantine tables are compacted and all but their
    latest versions are expired.
    """
    table_name = f"{database}.{table}"
    clicks = ensure_branch(warehouse.ensure_table(table_name, CLICK), branch)
    quarantine = warehouse.ensure_table(
        quarantine_table_name(table_name), REJECTED_MESSAGE_SCHEMA
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        if n_writers is None:
            return df
        return df.repartitionById(n_writers, writer_id_for(distribute_by, n_writers))

    def process_batch(batch: Batch) -> None:
        if strict or not _is_batch_committed(batch, clicks, quarantine):
            _ingest_batch(batch, clicks, quarantine, strict, repartition_for_write)
        if upkeep_batches and (batch.number + 1) % upkeep_batches == 0:
            compact_and_expire(clicks, target_file_bytes)
            compact_and_expire(quarantine, target_file_bytes)
        if after_batch is not None:
            after_batch(clicks, batch)

    decoded = clear_valid_payloads(decode_clicks(source.stream(warehouse.spark)))
    return start_stream(decoded, clicks, process_batch, checkpoint_interval_ms)


def read_click_stream(spark: SparkSession, source: Topic) -> DataFrame:
    """Stream a topic's valid clicks with their ``msg_offset``, for use by derived tables."""
    return get_valid_clicks(decode_clicks(source.stream(spark)), "msg_offset")


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table for ``table_name``."""
    return f"{table_name}_rejects"


def _is_batch_committed(batch: Batch, clicks: Table, quarantine: Table) -> bool:
    """Return whether the batch is committed to both tables, so a replay can skip reading it.

    Checking only the click table is not enough: a run may have crashed between the two commits.
    """
    return not (batch.once(clicks) or batch.once(quarantine))


def _ingest_batch(
    batch: Batch,
    clicks: Table,
    quarantine: Table,
    strict: bool,
    repartition_for_write: Callable[[DataFrame], DataFrame],
) -> None:
    # Cache to decode once for both writes. The cache is too short-lived to be worth compressing.
    with session_settings(batch.rows.sparkSession, {_CACHE_COMPRESSION_CONF: "false"}):
        decoded = batch.rows.persist()
    try:
        rejected = get_rejected_messages(decoded)
        reason, min_offset, max_offset = rejected.agg(
            F.min_by("reason", "msg_offset"), F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if strict and reason:
            raise InvalidMessageError(f"message {min_offset} is invalid: {reason}")
        if target := batch.once(clicks):
            target.commit_on_latest(
                "append",
                [target.write(repartition_for_write(get_valid_clicks(decoded)))],
            )
        if reason:
            _quarantine_messages(batch, quarantine, rejected, min_offset, max_offset)
    finally:
        decoded.unpersist()


def _quarantine_messages(
    batch: Batch,
    quarantine: Table,
    rejected: DataFrame,
    min_offset: int,
    max_offset: int,
) -> None:
    """Append rejected messages to the quarantine table, skipping any already there.

    All branches share the table, so another branch's stream may have written the same messages.
    """
    quarantine.log.catch_up()
    if target := batch.once(quarantine):
        if any(
            source != batch.stream
            for source, _ in quarantine.log.marks(quarantine.head)
        ):
            existing = quarantine.read().where(
                F.col("msg_offset").between(min_offset, max_offset)
            )
            rejected = join_null_safe(
                rejected, existing.drop("reason"), MESSAGE.names, "left_anti"
            )
        target.commit_on_latest("append", [target.write(rejected.hint("rebalance"))])
