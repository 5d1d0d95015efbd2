import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return d


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    from spindle.session import build_session

    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[8]", app_name="spindle-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ck, "spark.sql.ansi.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ck)
    yield s
    s.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
