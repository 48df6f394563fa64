"""Z-order clustering to improve data skipping for filters on any of several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.ordering import running_totals
from tarn.operators.relational import filter_not_null, union_all
from tarn.tables.table import Table

ROWS_PER_FILE = 100_000
# With fewer files, value ranges would be too wide for effective data skipping on two columns.
MIN_FILES = 64

_RANK_BITS = 10


def zorder_files(
    table: Table,
    columns: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
    min_files: int = MIN_FILES,
) -> int:
    """Z-order the whole table by up to six numeric or timestamp columns, in a single commit.

    Values are first mapped to quantile ranks so that outliers and skew do not distort the order.
    Rows with equal values are spread across as many files as needed.
    """
    if not 0 < len(columns) * _RANK_BITS < 64:
        raise ValueError("one to six columns can be clustered on")
    df, n_ranks = table.read(), 2**_RANK_BITS
    probabilities = F.expr(
        f"array({', '.join(f'{n / n_ranks}D' for n in range(1, n_ranks))})"
    )
    numeric_columns = [F.col(name).cast("double") for name in columns]
    quantile_exprs = [
        F.percentile_approx(column, probabilities) for column in numeric_columns
    ]
    n_rows, *quantiles = df.agg(F.count("*"), *quantile_exprs).first()

    ranked = df.withColumn("_z", F.lit(0).cast("long"))
    for column_index, (column, bounds) in enumerate(zip(numeric_columns, quantiles)):
        bounds = F.split(F.lit(" ".join(map(str, bounds or [0]))), " ").cast(
            "array<double>"
        )
        ranked = ranked.withColumn("_rank", F.lit(0))
        # Each step of the binary search over the quantiles yields one bit of the Z-value.
        for bit in reversed(range(_RANK_BITS)):
            is_above = F.when(
                column > F.get(bounds, F.col("_rank") + 2**bit - 1), 1
            ).otherwise(0)
            z = F.col("_z") + is_above * 2 ** (bit * len(columns) + column_index)
            ranked = ranked.withColumns(
                {"_rank": F.col("_rank") + is_above * 2**bit, "_z": z}
            )
    n_files = max(min_files, n_rows // rows_per_file)
    partitioned = ranked.repartitionByRange(n_files, "_z", F.xxhash64(*df.columns))
    load = table.write(
        partitioned.sortWithinPartitions("_z").drop("_z", "_rank"), shuffle=False
    )
    return table.commit("replace", [load], table.selection())


def estimate_lookup_costs(
    df: DataFrame, file_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``mean_cost`` of a point lookup on a random row's value, per ``column_name``.

    The cost is the fraction of all rows stored in files whose min/max bounds in ``file_stats``
    include the value. A single sweep-line pass over bounds and values avoids a range join.
    """
    n_rows = file_stats.agg(F.sum("record_count")).first()[0]
    events = []
    for name in columns:
        bounds = F.col("statistics")[name]
        record_count = F.col("record_count")
        value_counts = filter_not_null(df, name).groupBy(name).count()
        for source, value, event_order, row_delta, n_lookups in (
            (file_stats, bounds.lower_bound, 0, record_count, F.lit(0)),
            (value_counts, F.col(name), 1, F.lit(0), "count"),
            (file_stats, bounds.upper_bound, 2, -record_count, F.lit(0)),
        ):
            events.append(
                source.select(
                    F.lit(name),
                    value.cast("double"),
                    F.lit(event_order),
                    row_delta,
                    n_lookups,
                )
            )
    events = union_all(events).toDF(
        "column_name", "value", "turn", "opens", "n_lookups"
    )
    cumulative = running_totals(
        events, ["column_name"], ["value", "turn"], {"n_read": F.col("opens")}
    )
    total_cost = F.sum(F.col("n_read") / F.lit(n_rows) * F.col("n_lookups"))
    return cumulative.groupBy("column_name").agg(
        F.try_divide(total_cost, F.sum("n_lookups")).alias("mean_cost")
    )
