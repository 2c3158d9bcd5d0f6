"""Shared fixtures for the Spark session and the landing folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.frames import CLUSTER_LIKE_CONF
from tickerfold.session import build_session, settings
from tickerfold.sources.store import Store

pytest.register_assert_rewrite("tests.support.compare")


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward1",
        help="landing folders to run the queries on: in TEST_DATA_DIR, or the generated 'awkward<seed>' and 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("--tables").split(","), scope="session"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH", "")]
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def landing_folder(tables, tmp_path_factory):
    if not tables.startswith(("awkward", "empty")):
        return get_test_data_path(tables)
    folder = tmp_path_factory.mktemp(tables)
    awkward.write_tables(
        folder,
        (
            {}
            if tables == "empty"
            else awkward.make_tables(int(tables.removeprefix("awkward")))
        ),
    )
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tables, landing_folder):
    """Yield each landing folder. For the edge-case ("awkward") data, force the query plans used for large tables."""
    if not tables.startswith("awkward"):
        yield landing_folder
        return
    with settings(spark, CLUSTER_LIKE_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr("tickerfold.operators.keys.LARGE_TABLE_BYTES", 0)
        yield landing_folder


@pytest.fixture(scope="session")
def sample_dir():
    """Return a landing folder with enough data to measure model accuracy."""
    return get_test_data_path("sf0.1")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
