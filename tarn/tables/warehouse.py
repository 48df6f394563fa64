"""A file-based warehouse of databases and tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarn.errors import AlreadyExistsError, NotFoundError
from tarn.filesystem import FileSystem
from tarn.tables.columns import to_physical_columns
from tarn.tables.data import DataFolder
from tarn.tables.layout import PartitionField
from tarn.tables.log import MAIN, Clock, RunLog, Version, wall_clock
from tarn.tables.retention import free_files, freed_paths
from tarn.tables.table import Table, stored_layout
from tarn.workspace import new_folder

_TABLE_NAME_PATTERN = re.compile(r"(\w+)\.(\w+)", re.ASCII)


class Warehouse:
    """A catalog of the tables stored under ``root``, addressed as ``database.table``.

    ``root`` defaults to a new folder inside the cluster's shared folder. ``clock`` supplies
    commit timestamps and the current time for version expiration.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, clock: Clock = wall_clock
    ) -> None:
        self.spark = spark
        self.clock = clock
        self.root = (
            new_folder(spark, "warehouse") if root is None else str(root).rstrip("/")
        )
        self._tables: dict[str, Table] = {}

    def exists(self, name: str) -> bool:
        """Return whether the table currently exists."""
        return self._handle(name).log.schema is not None

    def table(self, name: str) -> Table:
        """Return an existing table, refreshed to its latest state."""
        if not self.exists(name):
            raise NotFoundError(f"no table {name}")
        return self._tables[name]

    def create_database(self, database: str) -> None:
        """Create the database folder if it does not exist."""
        FileSystem(self.spark, self.root).make_folder(f"{self.root}/{database}")

    def create_table(
        self, name: str, schema: StructType, layout: Sequence[PartitionField] = ()
    ) -> Table:
        """Create an empty table, creating its database if needed."""
        if self.exists(name):
            raise AlreadyExistsError(f"table {name} exists")
        return self.replace_table(name, schema, layout)

    def ensure_table(
        self, name: str, schema: StructType, layout: Sequence[PartitionField] = ()
    ) -> Table:
        """Return the table unchanged if it exists, otherwise create an empty one."""
        return (
            self._tables[name]
            if self.exists(name)
            else self.replace_table(name, schema, layout)
        )

    def replace_table(
        self, name: str, schema: StructType, layout: Sequence[PartitionField] = ()
    ) -> Table:
        """Create an empty table, atomically replacing any existing table with this name."""
        self.create_database(_parse_table_name(name)[0])
        table = self._handle(name)
        _reset_table(table, **_initial_metadata(schema, layout), moves={MAIN: None})
        return table

    def save_table(
        self, name: str, df: DataFrame, layout: Sequence[PartitionField] = ()
    ) -> Table:
        """Write ``df`` as version 1 of a new table with the same schema.

        Any existing table with this name is replaced only after the write succeeds.
        """
        self.create_database(_parse_table_name(name)[0])
        table = self._handle(name)
        schema = df.schema.toNullable()
        data_folder = table.data_of_generation(table.log.position + 1)
        load = data_folder.write(
            to_physical_columns(df, schema), stored_layout(schema, layout)
        )
        version = Version(
            1, None, "append", self.clock(), added=data_folder.without_empty([load])
        )
        _reset_table(
            table, **_initial_metadata(schema, layout), version=version, moves={MAIN: 1}
        )
        return table

    def drop_table(self, name: str) -> None:
        """Drop a table and all its versions if it exists, releasing files as expiration does."""
        if self.exists(name):
            _reset_table(self._tables[name])

    def freed_paths(self, name: str) -> DataFrame:
        """Return the paths released by the current and any previous tables with this name."""
        return freed_paths(self._handle(name))

    def _handle(self, name: str) -> Table:
        if name not in self._tables:
            folder = "/".join([self.root, *_parse_table_name(name)])
            log = RunLog(self.spark, f"{folder}/log", self.clock)
            get_data_folder = lru_cache(2)(
                lambda generation: DataFolder(self.spark, f"{folder}/data/{generation}")
            )
            self._tables[name] = Table(self.spark, name, folder, log, get_data_folder)
        self._tables[name].log.catch_up()
        return self._tables[name]


def _parse_table_name(name: str) -> tuple[str, str]:
    match = _TABLE_NAME_PATTERN.fullmatch(name)
    if match is None:
        raise ValueError(f"a table name has the form database.table, unlike {name!r}")
    return match[1], match[2]


def _reset_table(table: Table, **changes: Any) -> None:
    data_folder = table.data
    previously_used = table.log.used_by()
    table.log.record(reset=True, **changes)
    free_files(table, data_folder, previously_used)


def _initial_metadata(
    schema: StructType, layout: Sequence[PartitionField]
) -> dict[str, Any]:
    return {"schema": schema.jsonValue(), "layout": stored_layout(schema, layout)}
