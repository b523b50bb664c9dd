import os
import uuid
from pathlib import Path

import pytest

from stitchplan.session import build_session
from tests.support.messy import generate_messy_tables
from tests.support.settings import SMALL_TASK_SETTINGS, changed_settings
from tests.support.tables import write_erp


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_tasks(spark):
    with changed_settings(spark, SMALL_TASK_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def in_memory_url(spark) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in Spark's JVM (no open port)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_erp(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1))


@pytest.fixture(params=["messy", "sample"])
def messy_or_sample(request, messy, data_dir) -> str:
    return messy if request.param == "messy" else str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_erp(tmp_path_factory.mktemp("empty"))
