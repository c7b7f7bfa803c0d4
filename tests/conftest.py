import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = __import__("tabsight.session", fromlist=["build_session"]).build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8, app_name="tabsight-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
