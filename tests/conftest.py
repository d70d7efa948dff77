import os
from pathlib import Path

import pytest

from ordermill.session import build_session
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Location
from tests import rough_rows, shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST skips midnight in this zone, which checks that results are time zone independent.
            "spark.sql.session.timeZone": "America/Havana",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Return a folder containing the smallest extracts with edge-case rows added."""
    return rough_rows.write(data_root / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def sample(spark):
    return shop.make_inputs(spark)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs: shuffle joins and no partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def crash_once(monkeypatch):
    """Patch a method to raise `InterruptedError` on the first call that satisfies `when`."""

    def inject_failure(target, method: str, when=lambda *args: True) -> None:
        original, crashed = getattr(target, method), []

        def fail_once(*args, **kwargs):
            if not crashed and when(*args):
                crashed.append(True)
                raise InterruptedError("stopped by the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(target, method, fail_once)

    return inject_failure
