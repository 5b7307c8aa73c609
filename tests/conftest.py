import os
import tempfile

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-tests-")
    session = build_session(
        master="local[8]",
        app_name="eventide-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def shuffle_files(spark):
    """Names of the shuffle files that the session holds on disk at the time of the call."""
    def names():
        files = spark._jsparkSession.sparkContext().env().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {os.path.basename(f) for f in files if os.path.basename(f).startswith("shuffle_")}

    return names
