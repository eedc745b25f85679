"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the scale folders ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy of the tables with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from comparison import tables_folder


@pytest.fixture(scope="session")
def data_dir() -> str:
    return tables_folder()


@pytest.fixture(scope="session")
def spark():
    from corpuskit.session import local_session

    session = local_session(cores=4, partitions=8, app="corpuskit-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="corpuskit-tests-"))
    yield session
    session.stop()
