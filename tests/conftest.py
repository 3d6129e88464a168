import os
from functools import partial
from pathlib import Path

import pytest

from tallymeans.operators import skew
from tallymeans.session import create_session_builder
from tallymeans.sources.tables import small_table
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a daylight saving time zone; results must not depend on the time zone."""
    session = (
        create_session_builder("tallymeans-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Directory of generated tables at a scale factor small enough to verify by brute force."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables with edge-case rows."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of tables that are empty, except for the predefined centres and anchors."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), made_up_tables.make_empty_tables()
    )


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def filled_dir(request):
    """Parametrize over the non-empty dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    """Parametrize over all dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Factory that creates a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Lower the hot-key threshold to 30 rows so small inputs exercise skew handling."""
    monkeypatch.setattr(skew, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(skew, "HOT_ROWS", 30)
