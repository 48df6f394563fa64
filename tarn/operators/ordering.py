"""Window computations over groups that may be too large for one task.

A standard window sends a whole group to one task. These operators split each group into consecutive
blocks, run the window within each block, and combine the results in a second pass over one or two
rows per block. ``block`` optionally defines the split and must be non-decreasing along ``order``.
By default rows are sorted and split by count, which balances any distribution at the cost of an
extra shuffle. Spark may warn about an unpartitioned window; this is the second pass, which
processes only one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarn.workspace import checkpoint

Order = Sequence[Column | str]

# Automatically assigned blocks hold at most 2**17 rows.
_BLOCK_BITS = 17
_BLOCK = "_block"
_BLOCK_NUMBER = f"{_BLOCK}._number"
_POSITION = "_place"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``measures``."""
    blocked = _assign_blocks(df, keys, order, block)
    offset_window = (
        Window.partitionBy(*[f"{_BLOCK}.{key}" for key in keys])
        .orderBy(_BLOCK_NUMBER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in measures
    ]
    offsets = (
        blocked.groupBy(_BLOCK)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(_BLOCK, F.struct(*offset_cols).alias("_offset"))
    )
    running_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("_offset")[name] + F.zeroifnull(F.sum(measure).over(running_window))
        for name, measure in measures.items()
    }
    return blocked.join(offsets, _BLOCK).withColumns(totals).drop(_BLOCK, "_offset")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Number each group's rows from 1. Without keys the whole table is one group."""
    return running_totals(df, keys, order, {name: F.lit(1)}, block)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null on a group's first row."""
    if block is None:
        return _lag_across_sized_blocks(df, keys, order, columns)
    return _lag_across_explicit_blocks(df, keys, order, columns, block)


def top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    if not keys:
        df = df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).where(F.col(name) <= k)


def _lag_across_sized_blocks(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Compute the lag using blocks that overlap by one row.

    Each block's first row is copied to the end of the previous block and gets its lag there, so the
    second pass has one row per block, however many small groups the block contains.
    """
    indexed = _with_sort_position(df, keys, order)
    blocked = indexed.withColumn(_BLOCK, F.shiftright(_POSITION, _BLOCK_BITS))
    is_block_start = F.col(_POSITION) == F.shiftleft(_BLOCK, _BLOCK_BITS)
    previous_block = F.lag(_BLOCK, default=-1).over(Window.orderBy(_POSITION))
    overlapping = blocked.union(
        blocked.where(is_block_start).withColumn(_BLOCK, previous_block)
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(_POSITION)
    lagged = overlapping.withColumn("previous", _lag_columns(columns, block_window))
    return lagged.where(~is_block_start).drop(_POSITION, _BLOCK)


def _lag_across_explicit_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    block: Column,
) -> DataFrame:
    """Lag within each block, then fill its first row from the previous block's last row."""
    # Both passes reuse this shuffle, which contains only the input columns.
    blocked = df.repartition(*keys, block).withColumn(_BLOCK, block)
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    flagged = blocked.withColumns(
        {
            "_is_first": F.lag(F.lit(False), default=True).over(block_window),
            "_is_last": F.lead(F.lit(False), default=True).over(block_window),
        }
    )
    boundary_window = Window.partitionBy(*keys).orderBy(_BLOCK, F.desc("_is_first"))
    block_starts = (
        flagged.where(F.col("_is_first") | F.col("_is_last"))
        .withColumn("previous", _lag_columns(columns, boundary_window))
        .where("_is_first")
        .select(*df.columns, "previous")
    )
    lagged = blocked.select(
        *df.columns, _lag_columns(columns, block_window).alias("previous")
    )
    return lagged.where(F.col("previous").isNotNull()).union(block_starts)


def _lag_columns(columns: Sequence[str], window: WindowSpec) -> Column:
    """Lag columns individually, since lagging a struct makes Spark build and shuffle it too."""
    values = [F.lag(name).over(window).alias(name) for name in columns]
    return F.when(F.lag(F.lit(True)).over(window), F.struct(*values))


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Order, block: Column | None
) -> DataFrame:
    """Add a struct of the keys and block number. Structs with null fields still match in joins."""
    if block is not None:
        return df.withColumn(_BLOCK, F.struct(*keys, block.alias("_number")))
    block_number = F.shiftright(_POSITION, _BLOCK_BITS).alias("_number")
    indexed = _with_sort_position(df, keys, order)
    return indexed.select(*df.columns, F.struct(*keys, block_number).alias(_BLOCK))


def _with_sort_position(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Sort the rows and assign increasing IDs. Each partition starts on a block boundary."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across reads.
    return checkpoint(sorted_df.withColumn(_POSITION, F.monotonically_increasing_id()))
