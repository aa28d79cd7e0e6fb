from __future__ import annotations

import os

import pytest

from tests.hostile_feeds import generate_fuzzed_logs
from tests.support import write_logs
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the generated feeds for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def generated_feeds(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def hostile_feeds(tmp_path_factory) -> str:
    return write_logs(
        tmp_path_factory.mktemp("hostile"), **generate_fuzzed_logs(seed=7)
    )


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory) -> str:
    return write_logs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="session", params=["generated_feeds", "hostile_feeds", "empty_feeds"]
)
def any_feeds(request) -> str:
    return request.getfixturevalue(request.param)
