"""Column mapping and schema enforcement for tables.

Each column has an immutable physical name, stored in its field metadata, that is mapped to its
logical name on read. Renaming, reordering or dropping a column therefore rewrites no data files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tarn.errors import NotFoundError, SchemaMismatchError

PHYSICAL_NAME_KEY = "stored_as"
COMMENT_KEY = "comment"

# Allowed type widenings. Spark can read existing files as the wider type.
WIDER_TYPES = {"int": ["bigint"], "float": ["double"]}

# Implicit casts allowed on write, from source type to target column types.
ASSIGNABLE_TYPES = {
    "tinyint": ["smallint", "int", "bigint", "float", "double"],
    "smallint": ["int", "bigint", "float", "double"],
    "int": ["bigint", "double"],
    "bigint": ["double"],
    "float": ["double"],
    "timestamp_ntz": ["timestamp"],
}


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return a column reference that treats ``name`` as a single identifier."""
    return F.col(quote_identifier(name))


def stored_name(field: StructField) -> str:
    """Return the column's physical name in the data files."""
    return field.metadata.get(PHYSICAL_NAME_KEY, field.name)


def find_field(schema: StructType, name: str) -> StructField:
    """Look up a field by case-insensitive name."""
    for field in schema:
        if field.name.lower() == name.lower():
            return field
    raise NotFoundError(f"no column {name!r} among {schema.names}")


def physical_schema(schema: StructType) -> StructType:
    """Return the schema used to read the data files."""
    return StructType(
        [StructField(stored_name(f), f.dataType) for f in schema]
    ).toNullable()


def to_logical_columns(
    physical_df: DataFrame, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Apply logical names and comments to scanned columns, keeping ``extra_cols`` at the end."""
    df = physical_df.select(
        *[quote_identifier(stored_name(field)) for field in schema], *extra_cols
    )
    df = df.toDF(*schema.names, *extra_cols)
    commented_cols = {
        field.name: quoted_col(field.name).alias(
            field.name, metadata={COMMENT_KEY: comment}
        )
        for field in schema
        if (comment := field.metadata.get(COMMENT_KEY))
    }
    if not commented_cols:
        return df
    return df.select(
        [commented_cols.get(name, quote_identifier(name)) for name in df.columns]
    )


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a batch to ``schema``, matching columns by case-insensitive name.

    Missing nullable columns are filled with nulls. Other mismatches raise ``SchemaMismatchError``.
    """
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.columns):
        raise SchemaMismatchError(f"the batch has a column twice: {df.columns}")
    if unknown := source_fields.keys() - {name.lower() for name in schema.names}:
        raise SchemaMismatchError(f"the table has no column {sorted(unknown)}")
    return df.select(
        [
            _cast_to_field(source_fields.get(field.name.lower()), field)
            for field in schema
        ]
    )


def align_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename a batch's columns by position to match ``schema``."""
    if len(df.columns) != len(schema):
        raise SchemaMismatchError(
            f"expected {len(schema)} columns but got {len(df.columns)}"
        )
    return df.toDF(*schema.names)


def has_not_null_constraints(schema: StructType) -> bool:
    """Return whether any column is non-nullable or is an array of non-nullable elements."""
    return any(
        not field.nullable or _requires_non_null_elements(field) for field in schema
    )


def first_constraint_violation(schema: StructType) -> Column:
    """Return a message for each row's first NOT NULL violation, or null if the row is valid."""
    violations = [F.lit(None).cast("string")]
    for field in schema:
        value = quoted_col(field.name)
        if not field.nullable:
            violations.append(F.when(value.isNull(), f"{field.name} is null"))
        if _requires_non_null_elements(field):
            violations.append(
                F.when(F.exists(value, F.isnull), f"{field.name} holds a null")
            )
    return F.coalesce(*violations)


def to_physical_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Map a batch to physical column names. Writing it fails on the first constraint violation."""
    df = align_by_name(df, schema)
    if has_not_null_constraints(schema):
        violation = first_constraint_violation(schema)
        df = df.where(F.assert_true(violation.isNull(), violation).isNull())
    return df.toDF(*map(stored_name, schema))


def _requires_non_null_elements(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType) and not field.dataType.containsNull


def _cast_to_field(source: StructField | None, target: StructField) -> Column:
    target_type = StructType([target]).toNullable()[0].dataType
    if source is None:
        if not target.nullable:
            raise SchemaMismatchError(
                f"the batch lacks the required column {target.name}"
            )
        return F.lit(None).cast(target_type).alias(target.name)
    if not _is_assignable(source.dataType, target_type):
        raise SchemaMismatchError(
            f"{target.name} is {target_type.simpleString()}, not {source.dataType.simpleString()}"
        )
    value = quoted_col(source.name)
    if (source.dataType, target_type) == (TimestampNTZType(), TimestampType()):
        # A plain cast would interpret the timestamp in the session time zone instead of UTC.
        value = F.concat(value.cast("string"), F.lit("Z"))
    return value.cast(target_type).alias(target.name)


def _is_assignable(source: DataType, target: DataType) -> bool:
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _is_assignable(source.elementType, target.elementType)
    allowed_types = [
        source.simpleString(),
        *ASSIGNABLE_TYPES.get(source.simpleString(), []),
    ]
    return isinstance(source, NullType) or target.simpleString() in allowed_types
