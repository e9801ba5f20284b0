import os
import tempfile

import pytest

from stellate.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stellate-test-")
    session = build_session(
        "local[8]", app_name="stellate-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="stellate-out-")
