"""Message topics backed by a Parquet directory or by Kafka, with a common schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.filesystem import FileSystem
from tarn.sources.schemas import MESSAGE

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
OFFSETS_PER_PARTITION = 10**15


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, oldest first.

    Unless ``files_per_batch`` is set, micro-batches are limited to one input split per core.
    """
    # By default, Spark ignores new files that are over a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not FileSystem(spark, path).is_file(path):
        return reader.parquet(path)
    # The file source requires a directory or a glob, so match a single file with a glob.
    directory, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{directory}{separator}{{{file_name}}}")


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files, such as a message archive."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return read_file_stream(spark, self.path, MESSAGE, self.files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value`` pairs with offsets above the current maximum."""
        offset = F.monotonically_increasing_id() + self._next_offset(
            messages.sparkSession
        )
        with_metadata = messages.withColumns(
            {"msg_offset": offset, "received_at": F.now()}
        )
        self.replay(with_metadata)

    def replay(self, messages: DataFrame) -> None:
        """Append archived messages, preserving their offsets and arrival times."""
        messages.select(MESSAGE.names).write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not FileSystem(spark, self.path).exists(self.path):
            return 0
        return self.read(spark).agg(F.zeroifnull(F.max("msg_offset") + 1)).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    messages_per_batch: int = 10_000_000

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options for reading from the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        reader = spark.readStream.format("kafka").options(**self.reader_options())
        return kafka_records_to_messages(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Send ``msg_key`` and ``msg_value`` pairs to the topic."""
        writer = (
            messages.select("msg_key", "msg_value")
            .toDF("key", "value")
            .write.format("kafka")
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``msg_offset`` encodes the Kafka partition followed by a 15-digit offset.
    """
    offset = F.col("partition") * OFFSETS_PER_PARTITION + F.col("offset")
    return records.select(offset, "timestamp", "key", "value").toDF(*MESSAGE.names)


Topic = FileTopic | KafkaTopic
