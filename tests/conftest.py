import os

import pytest

from buyerlens.session import build_session
from tests.support import LARGE_DATA_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    session = build_session("local[*]", {**settings, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty("derby.system.home", str(warehouse_dir))
    return session


def generated_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny_dir():
    """Directory of generated tables with about 200 customers."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated tables with about 2,000 customers."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of generated tables with about 20,000 customers."""
    return generated_data_dir("sf0.1")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield
