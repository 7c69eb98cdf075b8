import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from kestrel.session import build_session

    session = build_session("local[4]", 4, "kestrel-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_blocks():
    """Force many tiny blocks so every prefix scan crosses block boundaries."""
    from kestrel.operators import ordering

    saved = ordering.BLOCK_ROWS
    ordering.BLOCK_ROWS = 13
    yield
    ordering.BLOCK_ROWS = saved
