"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cohortcast.session import build_session
from tests.odd_census import make_edge_case_census, write_census


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_census(tmp_path_factory.mktemp("odd"), make_edge_case_census())


@pytest.fixture(scope="session", params=["medium_folder", "odd_folder"])
def folder(request):
    """Parametrize a test over the realistic dataset and the small edge-case dataset."""
    return request.getfixturevalue(request.param)
