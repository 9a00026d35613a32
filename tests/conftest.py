import os
import tempfile

import pytest

from testtrail.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, app="testtrail-tests", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        d = tempfile.mkdtemp(prefix="testtrail-test-ckpt-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="testtrail-")
