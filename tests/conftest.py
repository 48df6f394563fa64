from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tarn.operators.chains import BATCH_ROWS_SETTING
from tarn.session import build_session, session_settings
from tarn.sources.datasets import DATASETS
from tarn.tables import Warehouse
from tests.inputs import make_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(DATASETS, [])
    )


@pytest.fixture
def data_of(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given datasets and returns their folder."""
    return lambda **datasets: write_datasets(tmp_path, **datasets)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-input code paths: small batches, no broadcast joins, no partition coalescing."""
    settings = {
        BATCH_ROWS_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
