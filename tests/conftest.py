import os

import pytest

from sitelake.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="sitelake-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        import tempfile
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sitelake-tests-"))
    yield session
