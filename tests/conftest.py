import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from callsift.session import MAX_GROUP_ROWS_KEY, build_session, temporary_setting
from callsift.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_setting(spark, name, str(value))
        )


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, configure) -> None:
    """Run a test twice: with the default group size limit, and with one so low that small groups count as skewed."""
    if request.param == "split groups":
        configure(MAX_GROUP_ROWS_KEY, 2)
