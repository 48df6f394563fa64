"""Hidden partitioning and filters that support partition pruning.

Partition folders are named after a value derived from a source column. The source column stays in
the data files, so the transform need not be reversible and is transparent to readers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from tarn.functions.times import (
    DAY,
    HOUR,
    TimeSpec,
    epoch_micros,
    timestamp_literal,
    period_index,
)

PERIOD_SECONDS = {"day": DAY, "hour": HOUR}

_SAFE_FOLDER_NAME_PATTERN = "-?[A-Za-z0-9][A-Za-z0-9_.-]{0,63}"


class PartitionField(NamedTuple):
    """Partition by a column's ``value``, or by the UTC ``day`` or ``hour`` of a timestamp."""

    column: str
    unit: str

    @property
    def is_time(self) -> bool:
        return self.unit in PERIOD_SECONDS

    @property
    def source_types(self) -> tuple[type[DataType], ...]:
        """The supported source types. Each value must have exactly one string representation."""
        if self.is_time:
            return (TimestampType,)
        return (StringType, IntegralType, BooleanType, DateType)

    @property
    def helper(self) -> StructField:
        """The derived partition column used in this field's folder names."""
        name = re.sub("[^A-Za-z0-9]", "_", self.column)
        return StructField(
            f"{name}__{self.unit}", LongType() if self.is_time else StringType()
        )

    def folder_value(self, value: Column) -> Column:
        """Return the partition value: an epoch day or hour, or a string (hashed if path-unsafe)."""
        if self.is_time:
            return period_index(value, PERIOD_SECONDS[self.unit])
        text = value.cast("string")
        hashed = F.concat(F.lit("~"), F.md5(text))
        return F.when(text.rlike(rf"\A{_SAFE_FOLDER_NAME_PATTERN}\z"), text).otherwise(
            hashed
        )

    def period_start(self) -> Column:
        """Return the start of a row's day or hour partition in epoch seconds."""
        return F.col(self.helper.name) * PERIOD_SECONDS[self.unit]


Layout = tuple[PartitionField, ...]


def by_value(column: str) -> PartitionField:
    """Partition by the value of a column."""
    return PartitionField(column, "value")


def by_day(column: str) -> PartitionField:
    """Partition by the UTC day of a timestamp column."""
    return PartitionField(column, "day")


def by_hour(column: str) -> PartitionField:
    """Partition by the UTC hour of a timestamp column."""
    return PartitionField(column, "hour")


@dataclass(frozen=True)
class TimeRange:
    """A filter on the half-open time range ``[start, end)``. Either bound may be omitted."""

    column: str
    start: TimeSpec | None = None
    end: TimeSpec | None = None

    def rows(self) -> Column:
        """Return the row predicate. Null timestamps never match."""
        timestamp = F.col(self.column)
        condition = timestamp.isNotNull()
        if self.start is not None:
            condition &= timestamp >= timestamp_literal(self.start)
        if self.end is not None:
            condition &= timestamp < timestamp_literal(self.end)
        return condition

    def partitions(self, field: PartitionField, data_type: DataType) -> Column:
        """Return a predicate for partitions that overlap the range."""
        return self._periods(field, whole=False) if field.is_time else F.lit(True)

    def covered_partitions(self, field: PartitionField) -> Column:
        """Return a predicate for partitions fully contained in the range."""
        return self._periods(field, whole=True) if field.is_time else F.lit(False)

    def _periods(self, field: PartitionField, whole: bool) -> Column:
        period = F.col(field.helper.name)
        period_us = PERIOD_SECONDS[field.unit] * 1_000_000
        condition = period.isNotNull()
        if self.start is not None:
            start_period = (
                epoch_micros(self.start) + (period_us - 1 if whole else 0)
            ) // period_us
            condition &= period >= start_period
        if self.end is not None:
            end_period = (
                epoch_micros(self.end) + (0 if whole else period_us - 1)
            ) // period_us
            condition &= period < end_period
        return condition


@dataclass(frozen=True)
class OnDays:
    """A filter for timestamps on the given UTC days, expressed as days since the Unix epoch."""

    column: str
    days: Sequence[int]

    def rows(self) -> Column:
        return period_index(self.column, DAY).isin(*self.days)

    def partitions(self, field: PartitionField, data_type: DataType) -> Column:
        if not field.is_time:
            return F.lit(True)
        return F.floor(field.period_start() / DAY).isin(*self.days)


@dataclass(frozen=True)
class OneOf:
    """A filter equivalent to ``column IN (values)``."""

    column: str
    values: Sequence

    def rows(self) -> Column:
        return F.col(self.column).isin(*self.values)

    def partitions(self, field: PartitionField, data_type: DataType) -> Column:
        def to_partition_value(value: object) -> Column | str:
            is_string = isinstance(data_type, StringType) and isinstance(value, str)
            if is_string and re.fullmatch(_SAFE_FOLDER_NAME_PATTERN, value):
                return value
            return field.folder_value(F.lit(value).try_cast(data_type))

        return F.col(field.helper.name).isin(*map(to_partition_value, self.values))


# A filter with both a row predicate (``rows``) and a partition pruning predicate (``partitions``).
Scope = TimeRange | OnDays | OneOf
