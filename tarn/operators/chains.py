"""Resolve link chains of any depth without loading a whole chain into a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import Lookup, lookup_join
from tarn.session import session_settings
from tarn.workspace import checkpoint_with_metrics, materialize_to_parquet

BATCH_ROWS_SETTING = "spark.tarn.chainBatchRows"
DEFAULT_BATCH_ROWS = 250_000

# Pointer jumping self-joins its result, so materialize periodically to reset the size estimate.
STEPS_PER_CHECKPOINT = 4


def resolve_chains(
    links: DataFrame, sum_cols: Sequence[str], locality_cols: Sequence[str]
) -> DataFrame:
    """Return each ``node`` with its terminal ``target`` and ``sum_cols`` summed along the path.

    A target is terminal if it is not itself a node. Nodes must be unique, targets non-null, links
    acyclic and ``sum_cols`` integer-valued.

    Links are sorted by ``locality_cols`` and split into batches of bounded size, and paths are
    compressed within each batch. Only the nodes where chains enter a batch need pointer jumping,
    which takes one join per doubling of path length. Choose columns that co-locate linked nodes
    for best performance; the choice does not affect the result.
    """
    sorted_links = (
        links.repartitionByRange(*locality_cols, "node")
        .sortWithinPartitions(*locality_cols, "node")
        .select("node", "target", *[F.col(name).cast("long") for name in sum_cols])
    )
    compressed, is_resolved = _compress_paths_in_batch(sorted_links)
    if is_resolved:
        return compressed
    target_nodes = compressed.select(F.col("target").alias("node")).distinct()
    entry_links = lookup_join(compressed, target_nodes, ["node"], "left_semi").hint(
        "rebalance"
    )
    return _extend_links(
        compressed, _run_pointer_jumping(entry_links, sum_cols), sum_cols
    )


def _run_pointer_jumping(links: DataFrame, sum_cols: Sequence[str]) -> Lookup:
    """Run pointer jumping until all targets are terminal, and return the links as a lookup."""
    for step in count(1):
        links, is_resolved = _compress_paths_in_batch(links)
        successors = Lookup(
            links.toDF("target", *[f"next_{name}" for name in ("target", *sum_cols)]),
            ["target"],
        )
        if is_resolved or successors.join(links, "left_semi").isEmpty():
            return successors
        if 2 ** (step - 1) > successors.n_rows:
            raise ValueError("the links form a cycle")
        links = _extend_links(links, successors, sum_cols)
        if step % STEPS_PER_CHECKPOINT == 0:
            links = materialize_to_parquet(links, "chain-entries")


def _extend_links(
    links: DataFrame, successors: Lookup, sum_cols: Sequence[str]
) -> DataFrame:
    """Extend each link with its target's link in ``successors``, if there is one."""
    return successors.join(links, "left").select(
        "node",
        F.coalesce("next_target", "target").alias("target"),
        *[
            (F.col(name) + F.zeroifnull(f"next_{name}")).alias(name)
            for name in sum_cols
        ],
    )


def _compress_paths_in_batch(links: DataFrame) -> tuple[DataFrame, bool]:
    """Point every link at the first target on its chain that lies outside the link's batch.

    Also returns whether all links fit in one batch, in which case every chain is fully resolved.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, targets, *amounts = batch.columns
            next_idx = (
                pc.index_in(targets, value_set=nodes).fill_null(-1).to_numpy().copy()
            )
            last_idx = np.arange(batch.num_rows)
            totals = [amount.to_numpy().copy() for amount in amounts]
            for _ in range(batch.num_rows.bit_length()):
                active = np.flatnonzero(next_idx >= 0)
                successors = next_idx[active]
                for total in totals:
                    total[active] += total[successors]
                last_idx[active], next_idx[active] = (
                    last_idx[successors],
                    next_idx[successors],
                )
            # With duplicate nodes, a self-loop may have been resolved through the other copy.
            if (next_idx >= 0).any() or pc.any(pc.equal(nodes, targets)).as_py():
                raise ValueError("the links form a cycle")
            compressed = pa.record_batch(
                [nodes, targets.take(last_idx), *totals], schema=batch.schema
            )
            yield compressed.append_column(
                "is_first", pa.array(np.arange(batch.num_rows) == 0)
            )

    spark = links.sparkSession
    batch_size = spark.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        flagged = links.mapInArrow(
            compress_paths, links.withColumn("is_first", F.lit(True)).schema
        )
        flagged, metrics = checkpoint_with_metrics(
            flagged, n_batches=F.count_if("is_first")
        )
    return flagged.drop("is_first"), metrics["n_batches"] <= 1
