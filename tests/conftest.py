import os
import tempfile

import pytest

from bizlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bizlens-tests-")
    session = build_session(
        master="local[*]",
        app_name="bizlens-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": scratch + "/checkpoints",
            "spark.bizlens.output.dir": scratch + "/tables",
            "spark.driver.memory": "4g",
            # Plans are searched for table paths, which must not be cut short.
            "spark.sql.maxMetadataStringLength": "10000",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")
