import os
import tempfile

import pytest

from callscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="callscope-tests-")
    session = build_session(
        "local[*]",
        app="callscope-tests",
        extra={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
