import os

import pytest

from spendscope.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="spendscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
