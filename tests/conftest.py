"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickmart.session import CHECKPOINT_SETTING, build_session
from tests.awkward import generate_edge_case_tables
from tests.folders import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset to expose results that depend on its time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Thousands of distinct query plans exhaust the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("clickmart-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic sample, edge-case and empty data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_all() -> Iterator[Callable[..., dict[Hashable, Future]]]:
    """Provide a helper that runs ``fn(case)`` concurrently and returns futures keyed by case.

    Query planning dominates on small tables, so running cases concurrently saves most of the time.
    """
    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda fn, cases: {case: pool.submit(fn, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct values of the ``name`` parameter across this module's selected tests."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    param_sets = (
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    )
    return list(
        dict.fromkeys(params["name"] for params in param_sets if "name" in params)
    )


@pytest.fixture
def folder_of(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes a data folder from rows by table name. Other tables are empty."""
    counter = count()
    return lambda **tables: write_folder(tmp_path / f"data-{next(counter)}", tables)
