import os
import tempfile

import pytest

from mercatus.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="mercatus-test-ckpt-")
    session = build_session("local[4]", app_name="mercatus-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": ckpt,
                                        "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]
