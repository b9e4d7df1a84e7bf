"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from hangarcast.session import create_local_session
from hangarcast.sources.lake import Lake
from tests.lakes import (
    generate_edge_case_tables,
    generate_degradation_tables,
    write_lake,
)


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, settings={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_lake(spark):
    return Lake(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_lake(spark):
    return Lake(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def make_lake(spark, tmp_path_factory):
    """Return a factory that writes the given rows as a lake; omitted tables are empty."""
    return lambda **tables: Lake(
        spark, write_lake(tmp_path_factory.mktemp("lake"), **tables)
    )


@pytest.fixture(scope="session")
def awkward_lake(make_lake):
    return make_lake(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def wearing_lake(make_lake):
    return make_lake(**generate_degradation_tables())


@pytest.fixture(scope="session")
def empty_lake(make_lake):
    return make_lake()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
