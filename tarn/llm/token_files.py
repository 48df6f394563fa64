"""Store the token ids of a corpus as compressed bit or byte planes, sorted by ``doc_id``.

A *frame* holds the token ids for a few megabytes of whole documents. It is split into fixed-size
blocks, each block is transposed into planes, and each plane is compressed as one zstandard *chunk*.
The frame's chunk index stores every chunk's offset, so readers decompress only the blocks they need.

The output folder contains two tables. Spark writes both, so task retries leave no orphaned files.

- ``frames``: one row per frame, with its documents, chunk index and chunks (``payload``).
  Each write task produces one partition (``part``), and ``offset`` is the frame's token offset
  within that partition.
- ``parts``: the global token offset of each partition (``part_start``).

Edge cases: null text is treated as empty and produces only the end-of-document token. Every row is
a document: null ids sort first and duplicate ids are ordered by text. Other columns are ignored.
Empty input produces a folder that reads back empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.arrays import RaggedArray
from tarn.llm.tasks import Batches, Columns, map_batches, slice_text_batches
from tarn.llm.tokenizing import (
    SLICE_BYTES,
    broadcast_tokenizer_definition,
    library_encoder,
)
from tarn.operators.joins import lookup_join
from tarn.operators.ordering import running_totals

BLOCK_IDS = 1 << 16

_FRAME_SCHEMA = (
    "offset long, doc_ids array<long>, doc_sizes array<long>, n_ids long, "
    "block_ids int, plane_bits int, n_planes int, chunk_offsets array<long>, payload binary"
)
# Rows are large and already compressed. Small row groups keep read batches small.
_FRAME_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_PARTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Frame:
    """``n_ids`` packed token ids. Chunk ``b * n_planes + p`` is plane ``p`` of block ``b``."""

    n_ids: int
    block_ids: int
    plane_bits: int
    n_planes: int
    chunk_offsets: list[int]
    payload: bytes

    @classmethod
    def pack(
        cls, ids: np.ndarray, block_ids: int = BLOCK_IDS, plane_bits: int = 8
    ) -> Frame:
        """Pack ids into as many planes as the largest id needs, least significant bits first."""
        shifts = range(0, int(ids.max(initial=1)).bit_length(), plane_bits)
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        chunks = []
        for start in range(0, len(ids), block_ids):
            for shift in shifts:
                plane = (ids[start : start + block_ids] >> shift).astype(np.uint8)
                plane = np.packbits(plane & 1) if plane_bits == 1 else plane
                chunks.append(compressor.compress(plane.tobytes()))
        offsets = np.cumsum([0, *map(len, chunks)]).tolist()
        return cls(
            len(ids), block_ids, plane_bits, len(shifts), offsets, b"".join(chunks)
        )

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decompressing only the required blocks."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        first_block, offset = divmod(start, self.block_ids)
        blocks = [
            self._block(i) for i in range(first_block, -(-stop // self.block_ids))
        ]
        return np.concatenate([np.zeros(0, np.int32), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        ids = np.zeros(
            min(self.block_ids, self.n_ids - block_idx * self.block_ids), np.int32
        )
        offsets = self.chunk_offsets[
            block_idx * self.n_planes : (block_idx + 1) * self.n_planes + 1
        ]
        for plane_idx, (start, stop) in enumerate(pairwise(offsets)):
            plane = np.frombuffer(
                zstandard.decompress(self.payload[start:stop]), np.uint8
            )
            plane = (
                np.unpackbits(plane, count=len(ids)) if self.plane_bits == 1 else plane
            )
            ids |= plane.astype(np.int32) << plane_idx * self.plane_bits
        return ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    block_ids: int = BLOCK_IDS,
    plane_bits: int = 8,
) -> None:
    """Tokenize each ``text``, append ``eos_id`` and write all token ids to a new ``folder``."""
    if plane_bits not in (1, 8) or eos_id < 0:
        raise ValueError("planes have 1 or 8 bits, and ids are not negative")
    spark = docs.sparkSession
    definition = broadcast_tokenizer_definition(spark, tokenizer_path)

    def pack_frames(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids = library_encoder(definition.value).encode(batch["text"])
            frame = Frame.pack(
                np.insert(ids.values, ids.bounds[1:], eos_id), block_ids, plane_bits
            )
            row = [
                offset,
                batch["doc_id"].to_pylist(),
                ids.sizes + 1,
                *vars(frame).values(),
            ]
            yield [[value] for value in row]
            offset += frame.n_ids

    texts = docs.select("doc_id", "text").repartitionByRange("doc_id")
    frames = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_frames, _FRAME_SCHEMA
    )
    frames = frames.withColumn("part", F.spark_partition_id())
    frames.write.options(**_FRAME_FILE_OPTIONS).parquet(f"{folder}/frames")

    part_sizes = (
        _read_frames(spark, folder).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    block = F.floor(F.col("part") / _PARTS_PER_BLOCK)
    end_offsets = running_totals(
        part_sizes, [], ["part"], {"end": F.col("n_ids")}, block
    )
    end_offsets.selectExpr("part", "end - n_ids AS part_start").write.parquet(
        f"{folder}/parts"
    )


def read_documents(
    spark: SparkSession,
    folder: str,
    convert: Callable[[RaggedArray], pa.Array | list] = RaggedArray.to_lists,
    column_ddl: str = "ids array<int>",
) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids``.

    If the full ids are not needed, pass ``convert`` and ``column_ddl`` to replace them with a
    derived column while they are still in task memory.
    """

    def unpack_documents(batches: Batches) -> Iterator[Columns]:
        for row, frame in _iter_frames(batches):
            ids = RaggedArray.of_sizes(frame.unpack(), row["doc_sizes"])
            yield [
                row["doc_ids"],
                row["start"] + ids.bounds[:-1],
                ids.sizes,
                convert(ids),
            ]

    schema = f"doc_id long, start long, n_tokens long, {column_ddl}"
    return map_batches(
        _read_frames_with_offsets(spark, folder), unpack_documents, schema
    )


def read_id_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read token positions ``[start, stop)`` as one row of ``start`` and ``ids`` per frame."""

    def unpack_range(batches: Batches) -> Iterator[Columns]:
        for row, frame in _iter_frames(batches):
            overlap_start = max(start, row["start"])
            yield [
                [overlap_start],
                [frame.unpack(overlap_start - row["start"], stop - row["start"])],
            ]

    parts = _read_parts(spark, folder)
    part_bounds = [
        F.max(F.when(parts.part_start <= pos, parts.part)) for pos in (start, stop)
    ]
    # This predicate is pushed down to the scan, which skips the files of all other partitions.
    part_filter = F.col("part").between(
        *parts.agg(*map(F.zeroifnull, part_bounds)).first()
    )
    overlap_end = F.least(F.col("start") + F.col("n_ids"), F.lit(stop))
    overlaps = F.greatest("start", F.lit(start)) < overlap_end
    frames = _read_frames_with_offsets(spark, folder).where(part_filter & overlaps)
    return map_batches(
        frames.drop("doc_ids", "doc_sizes"), unpack_range, "start long, ids array<int>"
    )


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_FRAME_SCHEMA}, part int").parquet(f"{folder}/frames")


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")


def _read_frames_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    frames = lookup_join(
        _read_frames(spark, folder), _read_parts(spark, folder), ["part"]
    )
    return frames.withColumn("start", F.col("part_start") + F.col("offset"))


def _iter_frames(batches: Batches) -> Iterator[tuple[dict, Frame]]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (row,) = batch.slice(row_idx, 1).to_pylist()
            yield row, Frame(*(row[field.name] for field in fields(Frame)))
