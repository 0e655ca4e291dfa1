"""Shared fixtures for Spark sessions and test datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.shops import generate_edge_case_tables, write_shop
from tillwise.session import build_session
from tillwise.storage import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    # Test queries are too short to benefit from the optimizing JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.stream.error.file={base_dir / 'derby.log'}",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Create a session without auto-broadcast joins or partition coalescing, so small data shuffles as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    """Return the path to a sample dataset with enough customers to test a model."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Return the path to a sample dataset large enough that sketches become approximate."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case dataset with nulls, duplicates, boundary values and hot keys."""
    return write_shop(
        tmp_path_factory.mktemp("odd"),
        **generate_edge_case_tables(customers=4000, hot_rows=2000),
    )


@pytest.fixture(scope="session")
def empty_shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset that is empty except for one product."""
    return write_shop(
        tmp_path_factory.mktemp("empty"), raw_products=[(1, None, None, None)]
    )


@pytest.fixture
def make_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes the given raw table rows to a new data directory."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    """Return a warehouse path that does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def stop_before() -> Callable[[str], AbstractContextManager]:
    """``stop_before(table)`` injects and expects a failure after the table's files are written but before commit."""
    return partial(_inject_write_failure, shown=False)


@pytest.fixture
def stop_after() -> Callable[[str], AbstractContextManager]:
    """``stop_after(table)`` injects and expects a failure right after the write to the table is committed."""
    return partial(_inject_write_failure, shown=True)


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data sets")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@contextmanager
def _inject_write_failure(table: str, shown: bool) -> Iterator[None]:
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_fail = Path(folder.path).parent.name == table
        if shown or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise OSError("stopped on purpose")

    with patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
