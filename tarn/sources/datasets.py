"""Input dataset registry and readers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tarn.errors import NotFoundError
from tarn.sources import schemas
from tarn.workspace import new_folder

# A directory with one ``<name>.parquet`` file or directory per dataset, or DataFrames by name.
Inputs = str | Mapping[str, DataFrame]

DATASETS = {
    "app_logs": schemas.RAW_LOG,
    "click_history": schemas.CLICK,
    "click_messages": schemas.MESSAGE,
    "commit_files": schemas.COMMIT_FILE,
    "film_permits": schemas.PERMIT,
    "gateway_clicks": schemas.CLICK,
    "permit_feed": schemas.DOCUMENT,
    "ref_moves": schemas.REF_MOVE,
    "service_logs": schemas.SERVICE_LOG,
    "storage_files": schemas.STORAGE_FILE,
    "table_commits": schemas.COMMIT,
    "taxi_trips": schemas.TRIP,
    "taxi_zones": schemas.ZONE,
    "trip_corrections": schemas.TRIP_CORRECTION,
    "user_challenges": schemas.CHALLENGE,
    "user_events": schemas.USER_EVENT,
}


def read_dataset(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding schema inference from file footers."""
    if isinstance(inputs, Mapping):
        if name not in inputs:
            raise NotFoundError(f"the job needs the data set {name}")
        return inputs[name].to(DATASETS[name])
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(inputs, name))


def materialize_dataset(spark: SparkSession, inputs: Inputs, name: str) -> str:
    """Return a dataset's path for file-based jobs, first writing a DataFrame input to Parquet."""
    if not isinstance(inputs, Mapping):
        return dataset_path(inputs, name)
    output_dir = new_folder(spark, name)
    read_dataset(spark, inputs, name).write.parquet(output_dir)
    return output_dir


def dataset_path(base_dir: str, name: str) -> str:
    """Return the path of dataset ``name`` under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"
