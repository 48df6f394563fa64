"""Low-level Spark writes and scans of a table's data folder, used by all table operations."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tarn.filesystem import FileSystem
from tarn.session import session_settings
from tarn.sources.schemas import BYTES, LONG, TEXT, TIME, nullable_schema
from tarn.tables.columns import quoted_col
from tarn.tables.layout import Layout
from tarn.tables.log import Contents, Load

# Metadata struct column holding the storage location of a row or file.
ORIGIN_COLUMN = "_origin"

_LOAD_COLUMN = "tarn_load"
_SCAN_CACHE_SIZE = 16
# The schema of Spark's binary file source, which lists files without opening them.
_FILE_LISTING_SCHEMA = nullable_schema(
    path=TEXT, modificationTime=TIME, length=LONG, content=BYTES
)

# On a mounted file system, Hadoop writes a checksum file next to each data file by default.
# Parquet pages have their own checksums, so this only doubles the number of files created.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Load folders written by this process, which are the only ones it may delete.
_WRITTEN_BY_THIS_PROCESS: set[str] = set()

# Maps each load to its selected files. ``None`` selects all files in the load.
FileSelection = Mapping[Load, Iterable[str] | None]


def write_settings(
    spark: SparkSession, is_partitioned: bool
) -> AbstractContextManager[None]:
    """Return a context manager that applies the Spark settings for writing loads."""
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    if is_partitioned:
        # File open overhead dominates for small partitions, so spread the write across all cores.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
    return session_settings(spark, settings)


class DataFolder:
    """Storage for a table generation's loads, each in ``tarn_load=<name>/<partition folders>/``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._spark = spark
        self._filesystem = FileSystem(spark, root)
        # Loads are immutable, so a scan's file listing can be cached.
        self._open = lru_cache(_SCAN_CACHE_SIZE)(self._open_paths)

    def folder(self, load_name: str) -> str:
        """Return the path of a load's folder."""
        return f"{self.root}/{_LOAD_COLUMN}={load_name}"

    def write(
        self,
        df: DataFrame,
        layout: Layout,
        rows_per_file: int | None = None,
        shuffle: bool = True,
    ) -> Load:
        """Write a DataFrame as a new load.

        With ``shuffle``, a partitioned write first rebalances by the partition columns to reduce
        the file count. Spark splits partitions that are too large for one task while rebalancing.
        """
        name = uuid.uuid4().hex
        observation = Observation()
        df, partition_cols = _prepare_for_write(df, layout, shuffle)
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        _write_parquet(observed_df, self.folder(name), partition_cols, rows_per_file)
        _WRITTEN_BY_THIS_PROCESS.add(self.folder(name))
        return Load(name, layout, observation.get["n_rows"])

    def write_split(
        self, df: DataFrame, layout: Layout, column: str
    ) -> dict[str, Load]:
        """Create one load per value of a low-cardinality string column, in a single write."""
        batch_id = uuid.uuid4().hex
        df = df.withColumn(
            _LOAD_COLUMN, F.concat_ws("-", F.lit(batch_id), F.md5(quoted_col(column)))
        )
        row_counts = df.groupBy(quoted_col(column), _LOAD_COLUMN).count().collect()
        staging_path = f"{self.root}/_draft-{batch_id}"
        df, partition_cols = _prepare_for_write(df, layout, True, _LOAD_COLUMN)
        _write_parquet(df, staging_path, partition_cols)
        for _, name, _ in row_counts:
            self._filesystem.move(
                f"{staging_path}/{_LOAD_COLUMN}={name}", self.folder(name)
            )
            _WRITTEN_BY_THIS_PROCESS.add(self.folder(name))
        self._filesystem.delete(staging_path)
        return {
            value: Load(name, layout, n_rows)
            for value, name, n_rows in sorted(row_counts)
        }

    def without_empty(self, loads: Iterable[Load]) -> list[Load]:
        """Return non-empty loads and delete the rest, as Spark writes a file even for zero rows."""
        non_empty = []
        for load in loads:
            if load.n_rows:
                non_empty.append(load)
            else:
                self.remove(load)
        return non_empty

    def select(self, contents: Contents) -> FileSelection:
        """Select each load's live files. Only loads with dropped files require a file listing."""
        return {
            load: self.file_names(load) - dropped if dropped else None
            for load, dropped in contents.items()
        }

    def scans(
        self, selection: FileSelection, schema: StructType
    ) -> dict[Layout, DataFrame]:
        """Return one scan of the selected files per layout, with partition and origin columns."""
        return self._by_layout(selection, "parquet", schema)

    def listings(self, selection: FileSelection) -> dict[Layout, DataFrame]:
        """Like ``scans``, but with one row per file. No file is opened."""
        return self._by_layout(selection, "binaryFile", _FILE_LISTING_SCHEMA)

    def file_names(self, load: Load) -> set[str]:
        """Return the paths of a load's files, relative to its folder."""
        (listing_df,) = self.listings({load: None}).values()
        return {
            path.rpartition(f"={load.name}/")[2] for path in listing_df.inputFiles()
        }

    def stored_files(self) -> DataFrame:
        """List ``file_path`` and ``file_bytes`` for all data files, including unreferenced ones."""
        self._filesystem.make_folder(self.root)
        with self._listing_settings():
            reader = self._spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            listing_df = reader.load(self.root)
        return listing_df.select(
            "_metadata.file_path", F.col("length").alias("file_bytes")
        )

    def remove(self, load: Load, files: Iterable[str] | None = None) -> bool:
        """Delete a load, or some of its files, if this process wrote it. Return whether it did.

        Loads from earlier runs are known only from the log, which is not trusted for deletion.
        """
        folder = self.folder(load.name)
        if folder not in _WRITTEN_BY_THIS_PROCESS:
            return False
        if files is None:
            self._filesystem.delete(folder)
            _WRITTEN_BY_THIS_PROCESS.remove(folder)
        else:
            for name in self.file_names(load).intersection(files):
                self._filesystem.delete(f"{folder}/{name}")
            self._open.cache_clear()
        return True

    def _by_layout(
        self, selection: FileSelection, file_format: str, schema: StructType
    ) -> dict[Layout, DataFrame]:
        paths_by_layout: dict[Layout, list[str]] = {}
        for load, files in selection.items():
            folder = self.folder(load.name)
            paths = (
                [folder] if files is None else [f"{folder}/{name}" for name in files]
            )
            if paths:
                paths_by_layout.setdefault(load.layout, []).extend(paths)
        return {
            layout: self._open(file_format, schema.json(), layout, tuple(sorted(paths)))
            for layout, paths in (paths_by_layout or {(): []}).items()
        }

    def _open_paths(
        self, file_format: str, schema_json: str, layout: Layout, paths: tuple[str, ...]
    ) -> DataFrame:
        partition_fields = [
            StructField(_LOAD_COLUMN, TEXT),
            *[field.helper for field in layout],
        ]
        schema = StructType(
            [*StructType.fromJson(json.loads(schema_json)), *partition_fields]
        )
        reader = self._spark.read.format("parquet").schema(schema)
        if paths:
            reader = reader.format(file_format).option("basePath", self.root)
        origin_cols = _origin_fields(layout)
        if file_format == "parquet":
            origin_cols.append(F.col("_metadata.row_index").alias("row_index"))
        with self._listing_settings():
            return reader.load(list(paths)).withColumn(
                ORIGIN_COLUMN, F.struct(origin_cols)
            )

    def _listing_settings(self) -> AbstractContextManager[None]:
        """Limit partition discovery to one task per core. Spark defaults to one per folder."""
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        return session_settings(
            self._spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        )


def _prepare_for_write(
    df: DataFrame, layout: Layout, shuffle: bool, *leading_cols: str
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with derived partition columns, and all partition column names."""
    derived_cols = {
        field.helper.name: field.folder_value(quoted_col(field.column))
        for field in layout
    }
    df = df.withColumns(derived_cols)
    return df.hint("rebalance", *derived_cols) if layout and shuffle else df, [
        *leading_cols,
        *derived_cols,
    ]


def _write_parquet(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    rows_per_file: int | None = None,
) -> None:
    writer = df.write.options(**_NO_CHECKSUM_OPTIONS)
    if rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    with write_settings(df.sparkSession, bool(partition_cols)):
        writer.partitionBy(partition_cols).parquet(path)


def _origin_fields(layout: Layout) -> list[Column]:
    time_field = next((field for field in layout if field.is_time), None)
    path_segments = [
        F.concat_ws("=", F.lit(field.helper.name), F.col(field.helper.name))
        for field in layout
    ]
    start = F.timestamp_seconds(
        time_field.period_start() if time_field else F.lit(None).cast("long")
    )
    return [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col(_LOAD_COLUMN).alias("load"),
        F.concat_ws("/", *path_segments).alias("partition"),
        F.lit(time_field.unit if time_field else "none").alias("time_unit"),
        start.alias("partition_start"),
    ]
