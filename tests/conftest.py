import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchform.operators.slicing import MIN_SLICE_ROWS_SETTING
from matchform.session import get_session
from tests.made_up import generate_dirty_inputs, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Path to the smallest generated dataset."""
    return get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    """Path to a generated dataset with more than 10,000 training games."""
    return get_test_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to synthetic inputs with many nulls, duplicates, ties and outliers, and a hot team key."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **generate_dirty_inputs())


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slicing threshold so that even small groups exercise the sliced plans."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
