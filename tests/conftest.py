import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotabook.session import create_session
from quotabook.sources.store import Store
from tests.building import RowsByTable, write_tables
from tests.settings import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS, applied
from tests.unruly import generate_dirty_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("quotabook tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with applied(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def far_from_utc(spark: SparkSession) -> Iterator[None]:
    with applied(spark, NON_UTC_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unruly() -> RowsByTable:
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def unruly_folder(unruly: RowsByTable, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("unruly"), unruly)


@pytest.fixture
def store_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[RowsByTable], Store]:
    return lambda rows_by_table: Store(
        spark, write_tables(tmp_path_factory.mktemp("store"), rows_by_table)
    )
