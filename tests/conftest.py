"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the odd-rows sample
comes from the TEST_DATA_DIR environment variable.
"""

import os
import tempfile

import pytest

from givingscope.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="givingscope-tests-")
    session = build_session(
        "local[4]",
        app_name="givingscope-tests",
        spark__sql__shuffle__partitions=4,
        spark__sql__warehouse__dir=f"{scratch}/warehouse",
        spark__default__parallelism=4,
    )
    yield session
    session.stop()
