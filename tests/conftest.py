"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from diurnal.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from diurnal.session import get_spark
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # On tiny tables, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_spark("diurnal tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Make every lookup behave as if it were too large to broadcast and had skewed join keys."""
    configure(BROADCAST_BYTES_SETTING, 0)
    configure(ROWS_PER_SALT_SETTING, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def outcomes() -> dict[tuple, Future]:
    return {}


@pytest.fixture
def run_query(
    request: pytest.FixtureRequest, spark: SparkSession, outcomes: dict
) -> Callable[..., pa.Table]:
    """Return a function that gets the result of the `query` a test is parametrized with.

    On tiny tables, runtime is dominated by single-threaded query planning. The first case of a test therefore runs
    the queries of all its selected cases concurrently, and each case then gets its own cached result or exception.
    """

    def get_result(query: Callable, data_dir: str) -> pa.Table:
        if (request.function, query) not in outcomes:
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is request.function
            ]
            with ThreadPoolExecutor(max_workers=5) as pool:
                for case_query in (case.callspec.params["query"] for case in cases):
                    outcomes[request.function, case_query] = pool.submit(
                        lambda q: q(spark, data_dir).toArrow(), case_query
                    )
        return outcomes[request.function, query].result()

    return get_result


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sf0.001 dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)
