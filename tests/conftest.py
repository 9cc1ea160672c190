"""Shared pytest fixtures for the Spark session, test data and failure injection."""

import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from ridelake.operators import numbering, tuning
from ridelake.runtime.session import build_session
from ridelake.sources.tables import VersionStore, Warehouse
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder of TEST_DATA_DIR whose tables the queries are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a small session in a daylight saving time zone, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root folder of the sample datasets, or skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples, pytestconfig) -> str:
    """Return the sample data folder selected by ``--sample``."""
    return str(samples / pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a data folder of small edge-case tables with every kind of data quality issue."""
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse whose path contains glob and URI special characters."""
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def apply(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure, monkeypatch):
    """Keep small shuffles spread over several partitions, as they would be at scale."""
    monkeypatch.setattr(numbering, "MIN_SLICE_ROWS", 1)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def no_broadcasts(configure, monkeypatch, many_partitions):
    """Disable size-based broadcast joins, as if every table were too large to broadcast."""
    monkeypatch.setattr(tuning, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(
    params=["many_partitions", "no_broadcasts"], ids=["broadcast", "shuffle"]
)
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    request.getfixturevalue(request.param)


@pytest.fixture
def stop_before():
    """Inject and expect a failure after a table's files are written but before publishing."""
    return partial(_fail_on_publish, once_published=False)


@pytest.fixture
def stop_after():
    """Inject and expect a failure after a table is published but before the job records it."""
    return partial(_fail_on_publish, once_published=True)


@contextmanager
def _fail_on_publish(table: str, once_published: bool):
    original_publish = VersionStore.publish

    def publish_with_failure(store, version):
        should_fail = f"/{table}/" in version.uri
        if once_published or not should_fail:
            original_publish(store, version)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionStore, "publish", publish_with_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
