"""Write a stream to a table in micro-batches, checkpointing under the table's location."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarn.errors import ResumeError, TarnError
from tarn.session import session_settings
from tarn.streaming.progress import get_resume_point
from tarn.tables import Table

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Batch(NamedTuple):
    """A micro-batch. After a crash, it is replayed with the same rows and ``number``."""

    rows: DataFrame
    stream: str
    number: int

    def once(self, table: Table) -> Table | None:
        """Return a handle for committing this batch to a table, or ``None`` if already committed."""
        return table.once(self.stream, self.number)


def start_stream(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[Batch], None],
    interval_ms: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes a micro-batch to ``process_batch`` every ``interval_ms``.

    Without an interval, the query processes the available data and stops. It resumes after the
    last batch committed to the table's branch, so ``process_batch`` must commit every batch through
    ``Batch.once``. Other jobs may modify the table between batches.
    """
    stream_name, first_batch_id = get_resume_point(table)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.log.catch_up()
        if batch_id > first_batch_id and table.once(stream_name, batch_id - 1):
            raise ResumeError(f"{table.name} was rolled back; start its stream again")
        # Stateful streams disable AQE, but the batch jobs inside foreachBatch can still use it.
        with session_settings(
            batch_df.sparkSession,
            {_AQE_ENABLED_CONF: table.spark.conf.get(_AQE_ENABLED_CONF)},
        ):
            process_batch(Batch(batch_df, stream_name, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if interval_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    with session_settings(table.spark, _state_store_defaults(table.spark)):
        return writer.option(
            "checkpointLocation", f"{table.location}/{stream_name}"
        ).start()


def start_idempotent_stream(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[Table, DataFrame], object],
    interval_ms: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit each batch as one version with ``write_batch``, skipping already committed batches."""

    def process_batch(batch: Batch) -> None:
        if target := batch.once(table):
            write_batch(target, batch.rows)
        else:
            # Spark commits a batch's state store updates only if the batch is evaluated.
            batch.rows.write.format("noop").mode("append").save()

    return start_stream(stream, table, process_batch, interval_ms, output_mode)


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, re-raising a batch's ``TarnError`` with its original type.

    Spark propagates only the text of a batch error, so the type is parsed from the message.
    """
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        for error_class in TarnError.__subclasses__():
            if match := re.search(rf"\.{error_class.__name__}: (.*)", str(exc)):
                raise error_class(match[1]) from exc
        raise


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset configs: RocksDB to keep state off the heap, one store per core."""
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
