import os
import tempfile

import pytest

from shoplake import config


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shoplake-test-")
    session = config.build_session(
        "local[4]", app_name="shoplake-tests", shuffle_partitions=4,
        extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tables_dir(tmp_path):
    return str(tmp_path)
