"""Run vectorized functions on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import tarn
from tarn.filesystem import FileSystem
from tarn.workspace import new_folder

# At this slice size, arrays with several values per input byte still fit in the CPU cache.
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches to produce columns matching ``schema``."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_bytes`` of ``text``."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, slice_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray | list], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns one result per text. Other columns stay in the JVM."""
    _ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        results = [pa.array(func(chunk["text"]), arrow_type) for chunk in slices]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not copy it into filters and evaluate it twice.
    return F.arrow_udf(process_texts, result_type).asNondeterministic()


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the numeric ``key`` column and apply ``func``. The caller must bound group sizes.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for group_batches in group_sorted_batches(batches, key):
            yield from func(pa.concat_batches(list(group_batches)))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices that exceed ``slice_bytes`` of ``text`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in _split_on_label_change(
            batch, (np.cumsum(sizes) - sizes) // slice_bytes
        ):
            yield chunk
            # Arrow's memory pool would otherwise retain the peak allocation of the largest slice.
            pa.default_memory_pool().release_unused()


def group_sorted_batches(batches: Batches, key: str) -> Iterator[Batches]:
    """Return an iterator of slices per ``key`` value. Input must be sorted by this numeric column."""
    slices = (
        chunk
        for batch in batches
        for chunk in _split_on_label_change(batch, batch[key].to_numpy())
    )
    return (group for _, group in groupby(slices, lambda chunk: chunk[key][0].as_py()))


def _split_on_label_change(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    for start, stop in pairwise([0, *boundaries, len(labels)]):
        if stop > start:
            yield batch.slice(start, stop - start)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors so they need not install it."""
    package_dir = Path(tarn.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, so --py-files has already distributed it.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    archive_path = f"{new_folder(spark, 'code')}.zip"
    FileSystem(spark, archive_path).create(archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
