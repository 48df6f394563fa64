"""Many-to-one joins that check size before broadcasting and salt hot keys to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tarn.session import get_shuffle_partitions
from tarn.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tarn.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Any further keys hold under 0.4% of the rows each, which adaptive query execution can split.
MAX_SALTED_KEYS = 256
HOT_KEY_SAMPLE_FRACTION = 0.01

# Lookups are read repeatedly, so coalesce small ones to avoid one task per shuffle partition.
MIN_TASK_BYTES = 256 * 1024

_SALT = "_salt"


class Lookup:
    """A lookup table with unique keys, checkpointed and measured once for joins to larger tables.

    A small lookup is broadcast to avoid shuffling the large side. Otherwise both sides are
    shuffled, with the large side's hot keys salted across all tasks. Joins are null-safe.
    Aggregate ``metrics`` are computed in the same pass as the size.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **metrics: Column) -> None:
        self.keys = list(keys)
        df, self.metrics = checkpoint_with_metrics(
            df,
            n_rows=F.count("*"),
            n_bytes=F.sum(_estimate_row_bytes(df.schema)),
            **metrics,
        )
        self.n_rows = self.metrics["n_rows"]
        self.n_bytes = self.metrics["n_bytes"] or 0
        self.rows = df.coalesce(self.n_bytes // MIN_TASK_BYTES + 2)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to the lookup: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.n_bytes <= _get_broadcast_limit(facts.sparkSession):
            return join_null_safe(facts, F.broadcast(self.rows), self.keys, how)
        return self.shuffle_join(facts, how)

    def shuffle_join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join without broadcasting, for lookups that grow with the fact table."""
        return salted_join(facts, self.rows, self.keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``facts`` to ``lookup``, salting hot keys.

    Use this instead of ``Lookup`` when the table is already materialized and needs no checkpoint.
    """
    n_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot = F.xxhash64(*keys).isin(_find_hot_key_hashes(facts, keys, n_salts))
    # The input partition ID is stable across task retries and requires no extra column reads.
    fact_salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    # Equal keys only produce the same hash if their types match on both sides.
    aligned = lookup.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    return join_null_safe(
        facts.withColumn(_SALT, fact_salt),
        aligned.withColumn(_SALT, lookup_salts).hint("merge"),
        [*keys, _SALT],
        how,
    ).drop(_SALT)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a table with one row per key. See ``Lookup``."""
    return Lookup(lookup, keys).join(facts, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the join keys from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or -1 if the session has disabled auto-broadcast."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: a fixed-width slot per field plus variable-length data."""
    lengths = [
        F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
        for field in schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    return sum(lengths, F.lit(8 * (len(schema) + 1)).cast("long"))


def _find_hot_key_hashes(
    facts: DataFrame, keys: Sequence[str], n_partitions: int
) -> list[int]:
    """Return the hashes of keys estimated to exceed half an average partition.

    The hashes only control salting and do not affect the join result.
    """
    sampled = facts.select(F.xxhash64(*keys).alias("hash")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts, metrics = checkpoint_with_metrics(
        sampled.groupBy("hash").count(), n=F.sum("count")
    )
    hot_keys = counts.where(F.col("count") * 2 * n_partitions > (metrics["n"] or 0))
    return [row.hash for row in hot_keys.orderBy(F.desc("count")).take(MAX_SALTED_KEYS)]
