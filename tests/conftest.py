import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feeline import build_session
from tests.hostile import generate_adversarial_tables
from tests.settings import LARGE_SCALE_CONF, settings
from tests.tables import write_inputs

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(settings(spark, {key: value}))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield
