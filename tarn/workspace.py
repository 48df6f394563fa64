"""Intermediate results, kept in the cluster's shared folder so that they outlive executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tarn.errors import TarnError
from tarn.filesystem import FileSystem
from tarn.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_stored_folders: ContextVar[dict[str, SparkSession]] = ContextVar("stored_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach.

    A local session without one gets a temporary folder. A cluster has to name its own.
    """
    context = spark.sparkContext
    in_use = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or in_use
    if folder is None:
        if not context.master.startswith("local"):
            raise TarnError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tarn-")
    if in_use is None or urlparse(folder).path not in in_use:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path inside the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new, empty folder inside the shared folder that is deleted when the block ends."""
    folder = new_folder(spark, label)
    filesystem = FileSystem(spark, folder)
    filesystem.make_folder(folder)
    try:
        yield folder
    finally:
        filesystem.delete(folder)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete an action's shuffle files when it ends, and not when garbage is next collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {setting: "true"})


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder and cut their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and take the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    named = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *named)), observation.get


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet in the shared folder and read them back.

    A checkpoint keeps the size estimate of the plan behind it, and a loop that joins a result
    with itself squares that estimate on every turn. Written files tell their true size.
    """
    folder = new_folder(rows.sparkSession, label)
    _stored_folders.get({})[folder] = rows.sparkSession
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make an operator store its result, and then delete the tables that it stored on the way."""

    @wraps(operator)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        stored: dict[str, SparkSession] = {}
        outer = _stored_folders.set(stored)
        try:
            result = materialize_to_parquet(
                operator(*args, **kwargs), operator.__name__
            )
            result_folder, spark = stored.popitem()
        finally:
            _stored_folders.reset(outer)
            for folder, session in stored.items():
                FileSystem(session, folder).delete(folder)
        _stored_folders.get({})[result_folder] = spark
        return result

    return run
