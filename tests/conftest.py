"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from flagfall.session import session_builder
from flagfall.sources.files import StagingFolder
from flagfall.workspace import BROADCAST_BYTES_CONF, SLICE_ROWS_CONF, settings
from tests.awkward import write_edge_case_dataset
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Duser.timezone=UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Configure the session to force large-table code paths and use a time zone with DST."""
    large_table_conf = {
        SLICE_ROWS_CONF: "4",
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, large_table_conf):
        yield spark


@pytest.fixture
def stages(monkeypatch: pytest.MonkeyPatch) -> list[Path]:
    """Record the paths of staging folders created during the test."""
    created_paths = []
    original_init = StagingFolder.__init__

    def init_and_record(folder: StagingFolder, *args: object) -> None:
        original_init(folder, *args)
        created_paths.append(Path(folder.path.removeprefix("file:")))

    monkeypatch.setattr(StagingFolder, "__init__", init_and_record)
    return created_paths


@pytest.fixture
def database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded, in-memory Derby database with logging disabled."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:db{uuid4().hex};create=true"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"Set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
