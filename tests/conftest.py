"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from formtrace import settings
from formtrace.session import get_session
from formtrace.sources.files import Location
from formtrace.sources.scratch import CHECKPOINT_DIR
from tests.odd_data import write_edge_case_folder

# Force small datasets through the large-scale code paths, in a non-UTC session time zone.
LARGE_SCALE_CONF = {
    settings.CHUNK_MILLIS: "1700",
    settings.TASK_ROWS: "60",
    settings.BROADCAST_BYTES: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@contextmanager
def configured(spark, conf: dict[str, str]):
    """Temporarily override the Spark configuration, restoring it on exit."""
    original_conf = spark.conf.getAll
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key in conf:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


@contextmanager
def unreadable(files: list[Path]):
    """Temporarily corrupt the given files. They must not be replaced inside the block."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in files:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Reduce planning and compilation overhead, which dominates runtime on small datasets.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
            settings.RUN_BUCKETS: "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["default", "as_if_huge"])
def both_scales(request, spark):
    with configured(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


def data_folder(name: str) -> str:
    """One of the generated data sets; a test that needs it is skipped without them."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR does not name the folder with the generated data sets"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def hundred_runs() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def thousand_runs() -> str:
    return data_folder("sf0.1")
