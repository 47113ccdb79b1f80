import os

import pytest

from newsweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="newsweave-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
