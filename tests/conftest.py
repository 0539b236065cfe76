"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import tiny_size_limits, write_data_folder
from wardbook.sources.database import Database
from wardbook.sources.files import Folder

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest provided dataset."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a provided dataset large enough to evaluate estimates and models."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory with edge cases: nulls, ties, duplicates and extreme values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize the test over the small data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark, tmp_path):
    """Create an empty database."""
    return Database(spark, str(tmp_path / "database"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def settings(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(spark):
    """Run the test with :func:`tiny_size_limits`."""
    with tiny_size_limits(spark):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run the test with the default size limits, then with tiny limits to simulate large input."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that injects and expects a failure between write and publish."""

    def raise_interrupted(*args):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "add", raise_interrupted)
            yield

    return inject_failure
