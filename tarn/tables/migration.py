"""Schema and partition evolution. All changes are metadata-only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, StructField, StructType

from tarn.errors import AlreadyExistsError, SchemaMismatchError
from tarn.tables.columns import (
    COMMENT_KEY,
    PHYSICAL_NAME_KEY,
    WIDER_TYPES,
    find_field,
    stored_name,
)
from tarn.tables.layout import PartitionField
from tarn.tables.table import Table, stored_layout


def add_column(
    table: Table, name: str, data_type: str, after: str | None = None
) -> None:
    """Add a nullable column at the end or ``after`` another column. It is null in existing rows.

    It gets a unique physical name, so data from a dropped column of the same name never reappears.
    """
    _require_unused_column_name(table, name)
    metadata = {PHYSICAL_NAME_KEY: f"{name}__{table.log.position}"}
    field = StructField(name, DataType.fromDDL(data_type), metadata=metadata)
    _record_schema(
        table,
        _insert_field(table.schema.fields, field, after or table.schema.names[-1]),
    )


def drop_column(table: Table, name: str) -> None:
    """Drop a column. It must not be used for partitioning or be the table's only column."""
    if table.fields_on(name, table.log.layout) or len(table.schema) == 1:
        raise SchemaMismatchError(f"{table.name} cannot do without {name}")
    _record_schema(table, _fields_except(table, name))


def rename_column(table: Table, name: str, new_name: str) -> None:
    """Change a column's logical name for both existing and future rows."""
    field = find_field(table.schema, name)
    if new_name.lower() != name.lower():
        _require_unused_column_name(table, new_name)
    _update_field(
        table,
        field,
        name=new_name,
        metadata={**field.metadata, PHYSICAL_NAME_KEY: stored_name(field)},
    )


def widen_column(table: Table, name: str, data_type: str) -> None:
    """Widen int to bigint or float to double. Other changes are rejected as potentially lossy."""
    field = find_field(table.schema, name)
    target_type = DataType.fromDDL(data_type)
    old_type_name = field.dataType.simpleString()
    new_type_name = target_type.simpleString()
    if new_type_name == old_type_name:
        return
    if new_type_name not in WIDER_TYPES.get(old_type_name, []):
        raise SchemaMismatchError(
            f"{name} cannot change from {old_type_name} to {new_type_name}"
        )
    _update_field(table, field, dataType=target_type)


def move_column(table: Table, name: str, after: str | None) -> None:
    """Move a column after another, or to the first position if ``after`` is ``None``."""
    _record_schema(
        table,
        _insert_field(
            _fields_except(table, name), find_field(table.schema, name), after
        ),
    )


def comment_column(table: Table, name: str, comment: str) -> None:
    """Set a column comment, shown in the table description and in the column metadata on read."""
    field = find_field(table.schema, name)
    _update_field(table, field, metadata={**field.metadata, COMMENT_KEY: comment})


def change_partitioning(
    table: Table,
    add: Sequence[PartitionField] = (),
    drop: Sequence[PartitionField] = (),
) -> None:
    """Change the partitioning of future writes. Old and new files are read as one table."""
    dropped = stored_layout(table.schema, drop)
    if unknown := set(dropped) - set(table.log.layout):
        raise SchemaMismatchError(
            f"{table.name} is not partitioned by {sorted(unknown)}"
        )
    remaining = [field for field in table.log.layout if field not in dropped]
    table.log.record(
        layout=list(dict.fromkeys([*remaining, *stored_layout(table.schema, add)]))
    )


def _require_unused_column_name(table: Table, name: str) -> None:
    if name.lower() in [existing.lower() for existing in table.schema.names]:
        raise AlreadyExistsError(f"{table.name} has a column {name}")


def _fields_except(table: Table, name: str) -> list[StructField]:
    field = find_field(table.schema, name)
    return [other for other in table.schema if other is not field]


def _insert_field(
    fields: list[StructField], field: StructField, after: str | None
) -> list[StructField]:
    index = (
        0 if after is None else fields.index(find_field(StructType(fields), after)) + 1
    )
    return [*fields[:index], field, *fields[index:]]


def _update_field(table: Table, field: StructField, **changes: object) -> None:
    updated = StructField(**{**vars(field), **changes})
    _record_schema(
        table, [updated if other is field else other for other in table.schema]
    )


def _record_schema(table: Table, fields: list[StructField]) -> None:
    table.log.record(schema=StructType(fields).jsonValue())
